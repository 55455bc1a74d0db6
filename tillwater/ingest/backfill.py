"""Backfill Bronze from the landing zone for a date range."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructType

from tillwater.functions.numbers import money_sum
from tillwater.functions.time import utc_date
from tillwater.ingest.recalls import without_recalled
from tillwater.schema import EVENT_FIELDS, EVENT_SCHEMA
from tillwater.sources import archive
from tillwater.sources.landing import parse_lines, read_landing
from tillwater.sources.replay import landed
from tillwater.storage.lake import Lake, Table
from tillwater.storage.upserts import UpsertTarget


def backfill_bronze(
    source: str,
    bronze: Table,
    start: date,
    end: date,
    schema: StructType = EVENT_SCHEMA,
) -> None:
    """Overwrite the partitions from `start` to `end` (inclusive) with the current landing data.

    Only folders and partitions in the range are touched. Dates with no lines end up empty, and
    recalled files are excluded. Let the incremental load catch up first, or it will ingest the
    files it has not yet processed a second time.
    """
    if end < start:
        raise ValueError(f"the range from {start} to {end} holds no date")
    dates = [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
    lines = read_landing(bronze.spark, source, dates).select(
        "line", "source_file", "ingest_date"
    )
    events = parse_lines(without_recalled(lines, bronze), schema)
    target = UpsertTarget(bronze, events.schema, "ingest_date")
    target.rewrite(events, may_empty=[day.isoformat() for day in dates])


def bronze_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two overlapping backfills and return daily row counts, ID counts and amount totals."""
    bronze = Lake.scratch(spark).table("bronze", "events")
    events = archive.bronze_events(spark, data_dir)
    with_date = events.select(
        *EVENT_FIELDS, utc_date("ingested_at").alias("ingest_date")
    )
    bronze.replace_partitions(with_date, "ingest_date")

    with landed(archive.landing_lines(spark, data_dir)) as source:
        backfill_bronze(source, bronze, date(2026, 6, 1), date(2026, 6, 9))
        backfill_bronze(source, bronze, date(2026, 6, 6), date(2026, 6, 14))
    per_day = bronze.read().groupBy("ingest_date")
    return per_day.agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("event_ids"),
        money_sum("amount").alias("amount_sum"),
    )
