"""Incrementally update per-user conversion metrics from a Silver stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillwater.functions.events import funnel_count_aggs, is_order
from tillwater.sources import archive
from tillwater.sources.replay import replay_events
from tillwater.storage.lake import Lake, Table
from tillwater.storage.upserts import RunningTotals, merge_totals
from tillwater.streaming.runner import await_queries, start_foreach_batch

_COUNTS = ("nb_page_views", "nb_add_to_cart", "nb_orders")
_MERGE = {
    **dict.fromkeys(_COUNTS, F.sum),
    "first_order_at": F.min,
    "last_seen_at": F.max,
}


def start_conversion_upsert(
    silver: DataFrame, lake: Lake, interval: timedelta | None = None
) -> list[StreamingQuery]:
    """Add each micro-batch's per-user totals to the conversion table, the stream's only state."""
    table = conversion_table(lake)
    running_totals = RunningTotals(table, _user_totals(silver).schema, _MERGE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        running_totals.add(_user_totals(batch_df), batch_id)

    # Prune columns here: Spark reads every column of a stream passed to foreachBatch.
    events = silver.select("user_id", "event_type", "event_ts")
    return [start_foreach_batch(events, write_batch, table, interval)]


def live_conversion(lake: Lake) -> DataFrame:
    """Return each user's funnel counts, conversion flag, first order time and last seen time."""
    converted = (col("nb_orders") > 0).alias("a_converti")
    user_totals = merge_totals(conversion_table(lake).read(), _MERGE)
    return user_totals.select(
        "user_id", *_COUNTS, converted, "first_order_at", "last_seen_at"
    )


def conversion_table(lake: Lake) -> Table:
    """Return the totals table, which has one row per user and batch since the last compaction."""
    return lake.table("gold", "live_conversion")


def _user_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(
        *funnel_count_aggs(*_COUNTS),
        F.min(when(is_order(), col("event_ts"))).alias("first_order_at"),
        F.max("event_ts").alias("last_seen_at"),
    )


def gold_conversion_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived Silver over at least three runs and return the conversion metrics."""
    lake = Lake.scratch(spark)
    for silver in replay_events(archive.silver_history(spark, data_dir), at_least=3):
        await_queries(start_conversion_upsert(silver, lake))
    return live_conversion(lake)
