"""Audit the real-time log for shard load and per-user event ordering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, struct, when

from tillwater.functions.events import sum_columns
from tillwater.functions.text import digest
from tillwater.functions.time import HOUR, SECOND, floor_timestamp, seconds_between
from tillwater.layers.silver import with_parsed_timestamp
from tillwater.operators.ordered import MaxSoFar, add_window_measures
from tillwater.sources import archive
from tillwater.sources.log import with_event_fields
from tillwater.storage.scratch import materialize


def deduplicate_records(deliveries: DataFrame, *derived_cols: Column) -> DataFrame:
    """Return one row per record with its `deliveries` count and any `derived_cols`.

    Redeliveries of a record differ only in `batch_id`.
    """
    payload_hash = digest("data").alias("payload")
    dedup_keys = [
        "shard_id",
        "partition_key",
        "sequence_number",
        "arrived_at",
        payload_hash,
    ]
    records = deliveries.groupBy(*dedup_keys, *derived_cols).agg(
        count("*").alias("deliveries")
    )
    return records.drop("payload")


def summarize_shard_load(deliveries: DataFrame) -> DataFrame:
    """Summarize volume, redeliveries, peak rate and the hottest key per shard and hour."""
    records = deduplicate_records(
        deliveries, length("data").alias("data_chars")
    ).withColumns(
        {
            "hour_start": floor_timestamp("arrived_at", HOUR),
            "second": floor_timestamp("arrived_at", SECOND),
        }
    )
    keys = ["shard_id", "hour_start"]
    subtotals = records.groupingSets(
        [[*keys, "partition_key"], [*keys, "second"]], *keys, "partition_key", "second"
    ).agg(count("*").alias("records"), *sum_columns("deliveries", "data_chars"))

    is_key_total = col("second").isNull()
    totals = [
        F.sum(when(is_key_total, col(name))).alias(name)
        for name in ("deliveries", "records", "data_chars")
    ]
    top_key = F.min(
        when(is_key_total, struct(-col("records"), "partition_key", "records"))
    )
    return subtotals.groupBy(keys).agg(
        *totals,
        F.max(when(~is_key_total, col("records"))).alias("peak_per_second"),
        top_key["partition_key"].alias("top_key"),
        top_key["records"].alias("top_key_records"),
    )


def audit_event_ordering(deliveries: DataFrame) -> DataFrame:
    """Return the out-of-order record count and maximum event-time lag per shard and key."""
    keys = ["shard_id", "partition_key"]
    events = with_parsed_timestamp(with_event_fields(deliveries, "event_ts"))
    records = deduplicate_records(
        events.where(col("event_ts").isNotNull()), col("event_ts")
    )
    # Break sequence number ties by event time, so tied records don't make each other look late.
    order_by = ["sequence_number", "event_ts"]
    event_times = materialize(records.select(*keys, *order_by))
    with_max_ts = add_window_measures(
        event_times, keys, order_by, newest=MaxSoFar("event_ts")
    )
    lag = seconds_between("event_ts", "newest")
    return with_max_ts.groupBy(keys).agg(
        count("*").alias("records"),
        count_if(lag > 0).alias("out_of_order"),
        F.max(lag).alias("max_lag_seconds"),
    )


def log_shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly load per shard of the archived log."""
    return summarize_shard_load(archive.log_records(spark, data_dir))


def log_user_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each user's events reached the archived log in event-time order."""
    return audit_event_ordering(archive.log_records(spark, data_dir))
