"""Product analytics: cart rankings, revenue contribution and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    get,
    lit,
    struct,
    when,
)

from tillwater.analytics.sessions import SESSION_KEYS, filter_session_events
from tillwater.functions.events import (
    funnel_count_aggs,
    is_cart,
    is_order,
    is_view,
    order_amount,
)
from tillwater.functions.numbers import money_sum, zero_if_null, ratio
from tillwater.functions.time import week_start
from tillwater.operators.cooccurrence import (
    find_frequent_itemsets,
    top_cooccurring_items,
)
from tillwater.operators.joins import join_null_safe
from tillwater.operators.ordered import SumSoFar, Total, add_window_measures
from tillwater.sources import archive
from tillwater.storage.scratch import materialize


def rank_products_weekly(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most carted products per country and week, with their previous week's rank."""
    week_keys = ["country", "week_start"]
    cart_events = silver.where(is_cart() & col("product_id").isNotNull())
    grouped = cart_events.groupBy(
        "country", week_start("event_ts").alias("week_start"), "product_id"
    )
    ranked = add_window_measures(
        materialize(grouped.agg(count("*").alias("carts"))).withColumn(
            "rarity", -col("carts")
        ),
        week_keys,
        ["rarity", "product_id"],
        position=SumSoFar(lit(1)),
        all_carts=Total("carts"),
    ).withColumn("position", col("position").cast("int"))
    previous_ranks = ranked.select(
        "country",
        date_add("week_start", 7).alias("week_start"),
        "product_id",
        col("position").alias("previous_position"),
    )
    top_products = ranked.where(col("position") <= top_n).select(
        *week_keys,
        "position",
        "product_id",
        "carts",
        ratio("carts", "all_carts").alias("share"),
    )
    return join_null_safe(
        top_products, previous_ranks, [*week_keys, "product_id"], "left"
    )


def product_funnels(silver: DataFrame) -> DataFrame:
    """Return each product's funnel metrics, revenue, revenue rank and cumulative revenue share."""
    products = materialize(
        silver.where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            *funnel_count_aggs(),
            count_distinct(when(is_order(), col("user_id"))).alias("buyers"),
            zero_if_null(money_sum(when(col("amount") > 0, order_amount()))).alias(
                "revenue"
            ),
        )
    )
    # Normalize by max revenue so values fit in decimals and the cumulative share ends at exactly 1.
    weight = ratio("revenue", products.agg(F.max("revenue")).scalar()).cast(
        "decimal(38, 20)"
    )
    ranked = add_window_measures(
        products.withColumns({"shortfall": -col("revenue"), "weight": weight}),
        [],
        ["shortfall", "product_id"],
        position=SumSoFar(lit(1)),
        weight_so_far=SumSoFar("weight"),
        all_weight=Total("weight"),
    )
    return ranked.select(
        "product_id",
        "views",
        "carts",
        "orders",
        "buyers",
        ratio("carts", "views").alias("cart_rate"),
        ratio("orders", "carts").alias("order_rate"),
        "revenue",
        "position",
        ratio("weight_so_far", "all_weight").alias("cumulative_share"),
    )


def find_co_viewed_products(
    silver: DataFrame, top_n: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Return the products most often viewed in the same session as each product, with lift."""
    views = _build_session_baskets(silver, is_view())
    total_sessions = views.select("basket").distinct().count()
    sessions_per_item = materialize(views.groupBy("item").count())
    lift_denominator = col("item_sessions").cast("double") * col("partner_sessions")
    return (
        top_cooccurring_items(views, top_n, min_sessions)
        .join(sessions_per_item.toDF("item", "item_sessions"), "item")
        .join(sessions_per_item.toDF("partner", "partner_sessions"), "partner")
        .select(
            col("item").alias("product_id"),
            "position",
            col("partner").alias("other_product_id"),
            col("together").alias("sessions_together"),
            (col("together") * float(total_sessions) / lift_denominator).alias("lift"),
        )
    )


def find_frequent_cart_itemsets(
    silver: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Find frequent itemsets in session carts as candidates for product bundles."""
    cart_items = _build_session_baskets(silver, is_cart())
    basket_count = cart_items.select("basket").distinct().count()
    itemsets = find_frequent_itemsets(
        cart_items, max_size, max(min_baskets, math.ceil(basket_count * min_support))
    )
    return itemsets.select(
        *[
            get("items", index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ],
        col("together").alias("baskets"),
        ratio("together", lit(basket_count)).alias("support"),
    )


def _build_session_baskets(silver: DataFrame, event_filter: Column) -> DataFrame:
    """Build a basket of distinct products per session from events matching `event_filter`."""
    events = filter_session_events(silver).where(
        event_filter & col("product_id").isNotNull()
    )
    basket_items = events.select(struct(*SESSION_KEYS), "product_id").toDF(
        "basket", "item"
    )
    return materialize(basket_items.distinct())


def weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most carted products per country and week in the Silver archive."""
    return rank_products_weekly(archive.silver_history(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel metrics and revenue for each product in the Silver archive."""
    return product_funnels(archive.silver_history(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs often viewed in the same session in the Silver archive."""
    return find_co_viewed_products(archive.silver_history(spark, data_dir))


def frequent_cart_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products from session carts in the Silver archive."""
    return find_frequent_cart_itemsets(archive.silver_history(spark, data_dir))
