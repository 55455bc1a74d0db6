"""Reports on the history of freshness checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    max_by,
    regr_slope,
    struct,
    unix_micros,
    when,
)

from tillwater.functions.time import DAY, HOUR, to_micros, micros_between
from tillwater.monitoring.freshness import (
    STALE,
    TABLE_LIMITS,
    FreshnessLimits,
    with_freshness_status,
)
from tillwater.operators.ordered import MinFromHere, Previous, add_window_measures
from tillwater.sources import archive
from tillwater.storage.scratch import materialize


def compute_status_history(
    checks: DataFrame, limits: FreshnessLimits = TABLE_LIMITS
) -> DataFrame:
    """Return each check's status, the previous status and the rows added between the two."""
    previous_check = Previous(struct("status", "row_count"))
    return add_window_measures(
        _classify_checks(checks, limits),
        ["table_name"],
        ["checked_at"],
        before=previous_check,
    ).select(
        "table_name",
        "checked_at",
        "layer",
        "row_count",
        "hours_since_last_event",
        "status",
        col("before.status").alias("previous_status"),
        (col("row_count") - col("before.row_count")).alias("rows_added"),
    )


def find_stale_episodes(
    checks: DataFrame, limits: FreshnessLimits = TABLE_LIMITS
) -> DataFrame:
    """Group each table's consecutive stale checks into episodes, keyed by recovery time."""
    is_stale = col("status") == STALE
    recovery_time = MinFromHere(when(~is_stale, col("checked_at")))
    return (
        add_window_measures(
            _classify_checks(checks, limits),
            ["table_name"],
            ["checked_at"],
            recovered_at=recovery_time,
        )
        .where(is_stale)
        .groupBy("table_name", "recovered_at")
        .agg(
            F.min("checked_at").alias("started_at"),
            F.max("checked_at").alias("last_stale_at"),
            count("*").alias("checks"),
            F.max("hours_since_last_event").alias("worst_hours"),
        )
        .select(
            "table_name",
            "started_at",
            "last_stale_at",
            "checks",
            "worst_hours",
            "recovered_at",
        )
    )


def lag_trend(checks: DataFrame) -> DataFrame:
    """Compute each table's mean and latest freshness lag, and its slope in hours per day."""
    # Integer microseconds avoid rounding error, so a constant lag has a slope of exactly 0.
    lag = micros_between("last_event_ts", "checked_at")
    slope = regr_slope(lag, unix_micros("checked_at")) * (DAY / HOUR)
    per_table = (
        checks.where(col("last_event_ts").isNotNull()).distinct().groupBy("table_name")
    )
    return per_table.agg(
        count("*").alias("checks"),
        (avg(lag) / to_micros(HOUR)).alias("mean_lag_hours"),
        (max_by(lag, "checked_at") / to_micros(HOUR)).alias("latest_lag_hours"),
        slope.alias("slope_hours_per_day"),
    )


def _classify_checks(checks: DataFrame, limits: FreshnessLimits) -> DataFrame:
    return materialize(with_freshness_status(checks.distinct(), limits))


def freshness_history_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each archived freshness check and compare it with the previous one."""
    return compute_status_history(archive.freshness_checks(spark, data_dir))


def freshness_stale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stale episodes in the archived freshness checks, with start and recovery times."""
    return find_stale_episodes(archive.freshness_checks(spark, data_dir))


def freshness_lag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag trends in the archived freshness checks to show which tables are falling behind."""
    return lag_trend(archive.freshness_checks(spark, data_dir))
