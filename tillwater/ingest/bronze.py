"""Exactly-once ingestion of JSON landing files into Bronze."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwater.ingest.recalls import without_recalled
from tillwater.monitoring.hop_times import timed
from tillwater.schema import EVENT_SCHEMA
from tillwater.session import preferring
from tillwater.sources import archive
from tillwater.sources.folders import estimate_batch_bytes, small_file_settings
from tillwater.sources.landing import parse_lines, stream_landing, write_landing
from tillwater.sources.replay import delivery_periods, replay_landing
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import temporary_folder
from tillwater.streaming.runner import await_queries, running, start_foreach_batch

log = logging.getLogger(__name__)

POLL_INTERVAL = timedelta(seconds=10)

# Producers added these two event fields. Bronze includes them from the cutover time below.
MARKETING_SCHEMA = (
    StructType(list(EVENT_SCHEMA)).add("channel", "string").add("discount", "double")
)
MARKETING_FIELDS_SINCE = datetime(2026, 6, 8, tzinfo=UTC)


def start_bronze_load(
    source: str,
    bronze: Table,
    schema: StructType = EVENT_SCHEMA,
    interval: timedelta | None = POLL_INTERVAL,
    batch_bytes: int | None = None,
    times: Table | None = None,
) -> StreamingQuery:
    """Start a stream that parses new files in `source` with `schema` and appends them to Bronze.

    To add event fields, restart with an extended schema. The new columns are null for existing
    rows, and ingested files are not reprocessed. Recalled files are excluded. Each row keeps its
    `source_file`, and batch timings are recorded in `times` if provided.
    """
    spark = bronze.spark
    lines = stream_landing(
        spark, source, batch_bytes or estimate_batch_bytes(spark, interval)
    )
    bronze.ensure_for_changes(
        parse_lines(lines.drop("written_at"), schema).schema, "ingest_date"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        events = parse_lines(without_recalled(batch.drop("written_at"), bronze), schema)
        bronze.append_batch(events, batch_id, "ingest_date")

    return start_foreach_batch(
        lines, timed(write_batch, times) if times else write_batch, bronze, interval
    )


def load_bronze(
    source: str,
    bronze: Table,
    schema: StructType = EVENT_SCHEMA,
    batch_bytes: int | None = None,
    times: Table | None = None,
) -> int:
    """Ingest the files added since the last run, then stop and return the table's row count."""
    # The file source reads the caller's session config on every batch, not just at startup.
    with preferring(bronze.spark, small_file_settings(bronze.spark)):
        await_queries(
            [start_bronze_load(source, bronze, schema, None, batch_bytes, times)]
        )
    row_count = bronze.read().count()
    log.info("%s holds %d rows", bronze.full_name, row_count)
    return row_count


def bronze_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived landing files in three incremental runs and return Bronze."""
    bronze = Lake.scratch(spark).table("bronze", "events")
    for source in replay_landing(archive.landing_lines(spark, data_dir), deliveries=3):
        load_bronze(source, bronze)
    return bronze.read().drop("source_file")


def bronze_continuous_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they land and return row and distinct ID counts per day and event type."""
    lines = archive.landing_lines(spark, data_dir)
    bronze = Lake.scratch(spark).table("bronze", "events")
    with temporary_folder(spark, "landing") as source:
        query = start_bronze_load(source, bronze, interval=timedelta(milliseconds=250))
        with running([query]):
            for period in delivery_periods(lines, "landed_at"):
                write_landing(lines.where(period), source)
                query.processAllAvailable()
        # A poll that started before the last files landed can report no new data, so catch up.
        load_bronze(source, bronze)
    per_day_and_type = bronze.read().groupBy("ingest_date", "event_type")
    return per_day_and_type.agg(
        count("*").alias("row_count"), count_distinct("event_id").alias("event_ids")
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart ingestion midway with the marketing fields added and return Bronze."""
    lines = archive.landing_lines(spark, data_dir)
    bronze = Lake.scratch(spark).table("bronze", "events")
    pre_cutover = col("landed_at") < MARKETING_FIELDS_SINCE
    with temporary_folder(spark, "landing") as source:
        for period, schema in (
            (pre_cutover, EVENT_SCHEMA),
            (~pre_cutover, MARKETING_SCHEMA),
        ):
            write_landing(lines.where(period), source)
            load_bronze(source, bronze, schema)
    return bronze.read().drop("source_file")
