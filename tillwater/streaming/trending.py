"""Rank products by add-to-cart count over 24-hour windows that slide every six hours."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, window
from pyspark.sql.streaming import StreamingQuery

from tillwater.functions.events import is_cart
from tillwater.functions.time import week_start
from tillwater.operators.ranking import top_per_key
from tillwater.sources import archive
from tillwater.sources.replay import replay_events
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import cached
from tillwater.storage.upserts import UpsertTarget
from tillwater.streaming.on_time import filter_on_time, start_side_output
from tillwater.streaming.runner import await_queries, start_foreach_batch

TOP_COUNT = 10


def trending_table(lake: Lake) -> Table:
    """Return the table of top products per window, including windows that are still open."""
    return lake.table("live", "trending_products")


def start_trending(
    silver: DataFrame, lake: Lake, interval: timedelta | None = None
) -> list[StreamingQuery]:
    """Upsert each window's top products, evicting its counts from state once it closes.

    Counts only increase, so a window's new top products are among its stored top products and
    those updated in the batch. Taking the maximum count makes batch retries idempotent.
    """
    carts = filter_on_time(silver).where(is_cart() & col("product_id").isNotNull())
    counts = (
        carts.groupBy(window("event_ts", "24 hours", "6 hours"), "product_id")
        .agg(count("*").alias("carts"))
        .select(col("window.start").alias("window_start"), "product_id", "carts")
        .withColumn("week", week_start("window_start"))
    )
    table = trending_table(lake)
    target = UpsertTarget(table, counts.withColumn("position", lit(0)).schema, "week")

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(_top_products(batch_df)) as updates:
            weeks = target.partitions_of(updates)
            if weeks:
                candidates = target.stored(weeks).unionByName(updates)
                per_product = candidates.groupBy("week", "window_start", "product_id")
                target.rewrite(
                    _top_products(per_product.agg(F.max("carts").alias("carts")))
                )

    return [
        start_foreach_batch(counts, write_batch, table, interval),
        start_side_output(silver, lake, table.name, interval),
    ]


def _top_products(counts: DataFrame) -> DataFrame:
    return top_per_key(
        counts, ["window_start"], [desc("carts"), "product_id"], TOP_COUNT
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Silver and return the top ten products per window."""
    lake = Lake.scratch(spark)
    for silver in replay_events(archive.silver_history(spark, data_dir)):
        await_queries(start_trending(silver, lake))
    return (
        trending_table(lake)
        .read()
        .select("window_start", "position", "product_id", "carts")
    )
