"""Freshness checks based on the age of the latest event in each layer.

Checks use event timestamps rather than job runs, because a job can succeed even when its source
has stopped sending data.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_seconds, when
from pyspark.sql.types import StringType

from tillwater.errors import StaleDataError
from tillwater.functions.numbers import rounded_ratio
from tillwater.functions.time import HOUR, SECOND
from tillwater.layers.silver import with_parsed_timestamp
from tillwater.operators.joins import union_all
from tillwater.sources import archive
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import cached

STALE = "STALE"


@dataclass(frozen=True)
class FreshnessLimits:
    """Inclusive age thresholds, in hours, for the OK and WARNING statuses."""

    ok_hours: float
    warning_hours: float

    def status(self, age_hours: Column) -> Column:
        """Classify an age as OK, WARNING or STALE. A table with no events is STALE."""
        return (
            when(age_hours <= self.ok_hours, "OK")
            .when(age_hours <= self.warning_hours, "WARNING")
            .otherwise(STALE)
        )


TABLE_LIMITS = FreshnessLimits(ok_hours=14 * 24, warning_hours=30 * 24)
SEGMENT_LIMITS = FreshnessLimits(ok_hours=24, warning_hours=48)


@dataclass(frozen=True)
class MonitoredTable:
    """A table to check for freshness. Its `event_ts` may be a string or a timestamp."""

    layer: str
    table_name: str
    rows: DataFrame


def history_table(lake: Lake) -> Table:
    """Return the append-only freshness history table, with one row per check and layer."""
    return lake.table("monitoring", "data_freshness")


def with_freshness_status(
    metrics: DataFrame, limits: FreshnessLimits = TABLE_LIMITS
) -> DataFrame:
    """Add `hours_since_last_event`, rounded to 2 decimals, and a `status` based on that value."""
    age_seconds = unix_seconds("checked_at") - unix_seconds("last_event_ts")
    with_age = metrics.withColumn(
        "hours_since_last_event", rounded_ratio(age_seconds, HOUR // SECOND)
    )
    return with_age.withColumn("status", limits.status(col("hours_since_last_event")))


def check_freshness(
    tables: Sequence[MonitoredTable],
    history: Table,
    checked_at: datetime | None = None,
    limits: FreshnessLimits = TABLE_LIMITS,
) -> None:
    """Append one row per table to the history, then raise `StaleDataError` if any layer is stale."""
    check_time = checked_at or datetime.now(UTC)
    metrics = union_all(_measure_freshness(table) for table in tables)
    with cached(
        with_freshness_status(metrics.withColumn("checked_at", lit(check_time)), limits)
    ) as results:
        history.append(results)
        stale_layers = [
            layer
            for (layer,) in results.where(results.status == STALE)
            .select("layer")
            .collect()
        ]
    if stale_layers:
        raise StaleDataError(stale_layers)


def _measure_freshness(table: MonitoredTable) -> DataFrame:
    is_string_ts = isinstance(table.rows.schema["event_ts"].dataType, StringType)
    events = with_parsed_timestamp(table.rows) if is_string_ts else table.rows
    return events.agg(
        lit(table.layer).alias("layer"),
        lit(table.table_name).alias("table_name"),
        count("*").alias("row_count"),
        F.max("event_ts").alias("last_event_ts"),
    )


def segment_freshness(
    bronze: DataFrame, checked_at: datetime, limits: FreshnessLimits = SEGMENT_LIMITS
) -> DataFrame:
    """Compute freshness per country and device.

    Future-dated events are counted separately so they cannot mask a stale feed.
    """
    is_future = col("event_ts") > checked_at
    per_segment = with_parsed_timestamp(bronze).groupBy("country", "device_type")
    metrics = per_segment.agg(
        count("*").alias("row_count"),
        count_if(is_future).alias("future_rows"),
        F.max(when(~is_future, col("event_ts"))).alias("last_event_ts"),
        lit(checked_at).alias("checked_at"),
    )
    return with_freshness_status(metrics, limits).drop("checked_at")


def freshness_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three checks on the archived layers and return the history, including failed checks."""
    history = history_table(Lake.scratch(spark))
    tables = [
        MonitoredTable(
            "Bronze", "bronze_events", archive.bronze_events(spark, data_dir)
        ),
        MonitoredTable(
            "Silver", "silver_history", archive.silver_history(spark, data_dir)
        ),
    ]
    for day in (1, 10, 20):
        with suppress(StaleDataError):
            check_freshness(tables, history, datetime(2026, 6, day, tzinfo=UTC))
    return history.read()


def freshness_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of archived Bronze data per country and device as of 1 June 2026."""
    checked_at = datetime(2026, 6, 1, tzinfo=UTC)
    return segment_freshness(archive.bronze_events(spark, data_dir), checked_at)
