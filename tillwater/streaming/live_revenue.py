"""Aggregate revenue per country in five-minute windows, directly from the real-time log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillwater.functions.events import is_order
from tillwater.functions.numbers import (
    add_subtotals,
    subtotal_to_double,
    money_subtotal,
)
from tillwater.functions.time import floor_timestamp
from tillwater.layers.silver import with_parsed_timestamp
from tillwater.sources import archive
from tillwater.sources.log import stream_log, with_event_fields
from tillwater.sources.replay import replay_log
from tillwater.storage.lake import Lake, Table
from tillwater.storage.upserts import RunningTotals, merge_totals
from tillwater.streaming.first_arrivals import new_keys
from tillwater.streaming.runner import await_queries, start_foreach_batch

REVENUE_WINDOW = timedelta(minutes=5)
_ORDER_DEDUP_KEYS = ("event_id", "event_ts", "country", "amount")
_MERGE = {"orders": F.sum, "revenue": add_subtotals}


def start_live_revenue(
    records: DataFrame, lake: Lake, interval: timedelta | None = None
) -> list[StreamingQuery]:
    """Deduplicate orders and add each to its event-time window, however late it arrives."""
    events = with_parsed_timestamp(
        with_event_fields(records, "event_type", *_ORDER_DEDUP_KEYS)
    )
    is_paid = is_order() & (col("amount") > 0)
    orders = events.where(is_paid).dropna(subset=["event_id", "event_ts"])
    table = _revenue_table(lake)
    running_totals = RunningTotals(table, _window_totals(orders).schema, _MERGE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        running_totals.add(_window_totals(batch_df), batch_id)

    return [
        start_foreach_batch(
            new_keys(orders, _ORDER_DEDUP_KEYS), write_batch, table, interval
        )
    ]


def live_revenue(lake: Lake) -> DataFrame:
    """Return the current order count and revenue per window and country."""
    window_totals = merge_totals(_revenue_table(lake).read(), _MERGE)
    return window_totals.withColumn("revenue", subtotal_to_double("revenue"))


def _revenue_table(lake: Lake) -> Table:
    return lake.table("live", "revenue")


def _window_totals(orders: DataFrame) -> DataFrame:
    window_start = floor_timestamp("event_ts", REVENUE_WINDOW).alias("window_start")
    aggs = count("*").alias("orders"), money_subtotal("amount").alias("revenue")
    return orders.groupBy(window_start, "country").agg(*aggs)


def stream_live_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return revenue per window and country."""
    lake = Lake.scratch(spark)
    for source in replay_log(archive.log_records(spark, data_dir)):
        await_queries(start_live_revenue(stream_log(spark, source), lake))
    return live_revenue(lake)
