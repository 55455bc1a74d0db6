"""Split a stream into on-time rows and a side output for the rest.

Lateness is measured against each row's `ingested_at` rather than the watermark, so it doesn't
depend on batch boundaries, and a far-future timestamp can't advance the watermark past valid rows.
When rows arrive in `ingested_at` order, an on-time row is never behind the watermark.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwater.functions.time import to_interval_string, to_micros, micros_between
from tillwater.storage.lake import Lake, Table
from tillwater.streaming.runner import start_append

MAX_DELAY = timedelta(hours=24)


def is_on_time() -> Column:
    """Return whether the ingestion delay is non-negative and less than `MAX_DELAY`. Never null."""
    delay = micros_between("event_ts", "ingested_at")
    return delay.isNotNull() & (delay >= 0) & (delay < to_micros(MAX_DELAY))


def filter_on_time(events: DataFrame) -> DataFrame:
    """Keep on-time rows and set a watermark so that older state can be evicted."""
    return events.where(is_on_time()).withWatermark(
        "event_ts", to_interval_string(MAX_DELAY)
    )


def side_output_table(lake: Lake, job_name: str) -> Table:
    """Return the table that stores a job's rejected rows, so none are silently dropped."""
    return lake.table("live", f"{job_name}_set_aside")


def start_side_output(
    events: DataFrame, lake: Lake, job_name: str, interval: timedelta | None
) -> StreamingQuery:
    """Append the rows that `filter_on_time` rejects to the job's side output table."""
    return start_append(
        events.where(~is_on_time()), side_output_table(lake, job_name), interval
    )
