"""Ingestion latency and volume metrics for Bronze events."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwater.functions.events import is_order
from tillwater.functions.numbers import zero_if_null
from tillwater.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_timestamp,
    to_micros,
    seconds_between,
    utc_date,
)
from tillwater.layers.silver import with_parsed_timestamp
from tillwater.operators.joins import union_all
from tillwater.operators.quantiles import nearest_rank, values_at_ranks
from tillwater.sources import archive
from tillwater.storage.scratch import materialize

PERCENTILES = (50, 95, 99)
BASELINE_DAYS = 7
HORIZONS = (MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY, 3 * DAY, 7 * DAY, 30 * DAY)


def lateness_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Report unparseable, early and late rows and exact delay percentiles by source and load date."""
    group_keys = ["source", "ingest_date"]
    delays = materialize(
        _union_with_parsed_time(sources).select(
            "source",
            utc_date("ingested_at").alias("ingest_date"),
            seconds_between("event_ts", "ingested_at").alias("delay"),
        )
    )
    delay = col("delay")
    counts = delays.groupBy(group_keys).agg(
        F.count("*").alias("row_count"),
        count_if(delay.isNull()).alias("unreadable_rows"),
        count_if(delay < 0).alias("early_rows"),
        count_if(delay >= DAY.total_seconds()).alias("late_rows"),
    )
    quantiles = {
        f"p{percent}_seconds": Fraction(percent, 100) for percent in PERCENTILES
    }
    ranks = {name: nearest_rank(quantile) for name, quantile in quantiles.items()}
    percentiles = values_at_ranks(
        delays.where(delay >= 0),
        group_keys,
        "delay",
        **ranks,
        max_seconds=lambda count: count,
    )
    return counts.join(percentiles.drop("value_count"), group_keys, "left")


def horizon_costs(
    sources: Mapping[str, DataFrame], horizons: Sequence[timedelta] = HORIZONS
) -> DataFrame:
    """Estimate the late events dropped and duplicates missed at each watermark horizon.

    Per source and horizon, counts the events and orders that first arrived too late, and the
    events redelivered at least one horizon after their first arrival. Among parseable duplicates
    in the same load, the earliest event time counts as first, with orders winning ties.
    """
    valid_rows = _union_with_parsed_time(sources).dropna(
        subset=["event_id", "event_ts"]
    )
    is_non_order = (~is_order().eqNullSafe(True)).alias("is_other")
    first_arrival = F.min(struct("ingested_at", "event_ts", is_non_order))
    events = valid_rows.groupBy("source", "event_id").agg(
        (~first_arrival["is_other"]).alias("is_order"),
        seconds_between(first_arrival["event_ts"], first_arrival["ingested_at"]).alias(
            "delay"
        ),
        seconds_between(first_arrival["ingested_at"], F.max("ingested_at")).alias(
            "resent_after"
        ),
    )

    def aggregate_costs(horizon_seconds: int) -> Column:
        is_late = col("delay") >= horizon_seconds
        return struct(
            lit(horizon_seconds).cast("long").alias("horizon_seconds"),
            F.count("*").alias("events"),
            count_if(is_late).alias("late_events"),
            count_if(is_late & col("is_order")).alias("late_orders"),
            count_if(col("resent_after") >= horizon_seconds).alias("resent_events"),
        )

    costs = array([aggregate_costs(horizon // SECOND) for horizon in horizons]).alias(
        "costs"
    )
    return events.groupBy("source").agg(costs).select("source", inline("costs"))


def _union_with_parsed_time(sources: Mapping[str, DataFrame]) -> DataFrame:
    combined = union_all(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    return with_parsed_timestamp(combined)


def detect_volume_anomalies(bronze: DataFrame) -> DataFrame:
    """Compare hourly row counts with the median for the same hour over the previous seven days."""
    hour = unix_micros(floor_timestamp("ingested_at", HOUR)).alias("hour")
    observed_counts = bronze.groupBy(hour).count()
    hour_range = sequence(F.min("hour"), F.max("hour"), lit(to_micros(HOUR)))
    hour_spine = observed_counts.agg(hour_range.alias("hours")).select(
        explode("hours").alias("hour")
    )
    hourly_counts = hour_spine.join(observed_counts, "hour", "left").withColumn(
        "row_count", zero_if_null("count")
    )

    hour_of_day_window = Window.partitionBy(pmod("hour", lit(to_micros(DAY)))).orderBy(
        "hour"
    )
    baseline = collect_list("row_count").over(
        hour_of_day_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    median = get(sort_array(baseline), BASELINE_DAYS // 2)
    actual = col("row_count")
    expected = col("expected_rows")
    status = (
        when(zero_if_null(expected) == 0, "unknown")
        .when(actual == 0, "silent")
        .when(actual * 2 < expected, "low")
        .when(actual > expected * 2, "high")
        .otherwise("normal")
    )
    return hourly_counts.select(
        timestamp_micros("hour").alias("hour_start"),
        actual,
        when(size(baseline) == BASELINE_DAYS, median).alias("expected_rows"),
    ).withColumn("status", status)


def ingest_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the Bronze ingestion latency of archived events on the file and real-time paths."""
    return lateness_profile(archive.bronze_by_source(spark, data_dir))


def stream_horizon_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived events that each candidate watermark would drop or fail to deduplicate."""
    return horizon_costs(archive.bronze_by_source(spark, data_dir))


def ingest_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with zero, unusually low or unusually high volume in archived Bronze data."""
    return detect_volume_anomalies(archive.bronze_events(spark, data_dir))
