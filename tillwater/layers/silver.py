"""Silver layer: one typed, validated row per event."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwater.functions.evaluation import evaluate_once
from tillwater.functions.time import parse_timestamp
from tillwater.operators.ranking import first_per_key
from tillwater.schema import EVENT_FIELDS, EVENT_TYPES
from tillwater.sources import archive
from tillwater.storage.lake import Lake, Table

log = logging.getLogger(__name__)

PARTITION = "event_type"

# Deduplication keeps the earliest record, breaking ties by the other fields in ascending order.
DEDUP_ORDER = (
    "event_ts",
    *(name for name in EVENT_FIELDS if name not in ("event_id", "event_ts")),
)


def with_parsed_timestamp(bronze_df: DataFrame) -> DataFrame:
    """Parse the `event_ts` string into a timestamp. Unparseable values become null."""
    return evaluate_once(bronze_df, "event_ts", parse_timestamp("event_ts"))


def rejection_reason() -> Column:
    """Return a row's first validation failure, or null if valid. Expects a parsed `event_ts`."""
    is_known_type = col("event_type").isin(*EVENT_TYPES).eqNullSafe(True)
    return (
        when(col("event_ts").isNull(), "bad_time")
        .when(~is_known_type, "unknown_type")
        .when(col("user_id").isNull(), "no_user")
    )


def clean_events(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate events by `event_id`, then drop invalid rows.

    Deduplication runs first, so an invalid record can displace a valid duplicate. Null ids are
    treated as a single key.
    """
    events_df = with_parsed_timestamp(bronze_df.select(*EVENT_FIELDS))
    return first_per_key(events_df, ["event_id"], DEDUP_ORDER).where(
        rejection_reason().isNull()
    )


def refresh_silver(bronze_df: DataFrame, silver_table: Table) -> int:
    """Overwrite the Silver table's data and schema, and return its row count.

    Partitioning by event type needs no shuffle and lets order and cart reports prune page views.
    """
    silver_table.replace(clean_events(bronze_df), PARTITION)
    row_count = silver_table.read().count()
    log.info("%s holds %d rows", silver_table.full_name, row_count)
    return row_count


def silver_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from the archived Bronze events and return its rows."""
    silver_table = Lake.scratch(spark).table("silver", "events")
    refresh_silver(archive.bronze_events(spark, data_dir), silver_table)
    return silver_table.read().select(*EVENT_FIELDS)
