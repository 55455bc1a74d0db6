"""Streaming event deduplication, either with bounded state or across both ingest paths."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillwater.layers.silver import DEDUP_ORDER, rejection_reason, with_parsed_timestamp
from tillwater.schema import EVENT_FIELDS
from tillwater.sources import archive
from tillwater.sources.replay import replay_events, replay_together
from tillwater.storage.lake import Lake, Table
from tillwater.streaming.first_arrivals import deduplicate_batch, mark_duplicates
from tillwater.streaming.on_time import is_on_time, filter_on_time, side_output_table
from tillwater.streaming.runner import await_queries, start_append, start_foreach_batch


def recent_events_table(lake: Lake) -> Table:
    """Return the table of deduplicated on-time events from the real-time path."""
    return lake.table("live", "events")


def unified_silver_table(lake: Lake) -> Table:
    """Return the table of deduplicated valid events from both paths, with their first `source`."""
    return lake.table("silver", "unified_events")


def start_bounded_dedup(
    bronze: DataFrame, lake: Lake, interval: timedelta | None = None
) -> list[StreamingQuery]:
    """Append on-time events deduplicated by id and timestamp, keeping only 24 hours of state.

    A duplicate arriving after that is rejected as late, so state eviction is safe. Rows that are
    not on time, or lack an id or a parseable timestamp, go unchanged to a side output table.
    """
    table = recent_events_table(lake)
    parsed = with_parsed_timestamp(bronze.withColumn("raw", struct("*")))
    has_id = col("event_id").isNotNull()
    accepted = filter_on_time(parsed.where(has_id)).drop("raw")
    rejected = parsed.where(~(has_id & is_on_time())).select("raw.*")
    order_by = ["ingested_at", *DEDUP_ORDER]
    return [
        _start_deduplication(
            accepted, ["event_id", "event_ts"], order_by, table, interval
        ),
        start_append(rejected, side_output_table(lake, table.name), interval),
    ]


def start_unified_silver(
    file_path: DataFrame,
    stream_path: DataFrame,
    lake: Lake,
    interval: timedelta | None = None,
) -> list[StreamingQuery]:
    """Merge both Bronze streams into one Silver table, keeping each event's first valid record.

    Ties on ingestion time go to the file source. Event ids are kept in state indefinitely.
    """
    combined = file_path.withColumn("source", lit("file")).unionByName(
        stream_path.withColumn("source", lit("stream"))
    )
    valid = with_parsed_timestamp(combined).where(
        col("event_id").isNotNull() & rejection_reason().isNull()
    )
    order_by = ["ingested_at", "source", *DEDUP_ORDER]
    return [
        _start_deduplication(
            valid, ["event_id"], order_by, unified_silver_table(lake), interval
        )
    ]


def _start_deduplication(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    table: Table,
    interval: timedelta | None,
) -> StreamingQuery:
    table.ensure(events.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_batch(deduplicate_batch(batch_df, keys, order_by), batch_id)

    return start_foreach_batch(
        mark_duplicates(events, keys), write_batch, table, interval
    )


def stream_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the real-time Bronze table and return its deduplicated on-time events."""
    lake = Lake.scratch(spark)
    for bronze in replay_events(archive.bronze_stream_events(spark, data_dir)):
        await_queries(start_bounded_dedup(bronze, lake))
    return recent_events_table(lake).read().select(*EVENT_FIELDS)


def stream_unified_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both archived Bronze tables in sync and return the unified Silver events."""
    lake = Lake.scratch(spark)
    sources = [
        archive.bronze_events(spark, data_dir),
        archive.bronze_stream_events(spark, data_dir),
    ]
    for file_events, stream_events in replay_together(sources):
        await_queries(start_unified_silver(file_events, stream_events, lake))
    return unified_silver_table(lake).read()
