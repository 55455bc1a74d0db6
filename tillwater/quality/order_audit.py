"""Audits for orders that pass every quality rule but still distort revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct, when

from tillwater.functions.events import is_order
from tillwater.functions.numbers import (
    money,
    zero_if_null,
    outsized,
    ratio,
    combine_amount_totals,
)
from tillwater.operators.joins import join_aggregate
from tillwater.operators.quantiles import compute_medians
from tillwater.sources import archive


def conflicting_orders(silver: DataFrame) -> DataFrame:
    """Find order ids used by multiple events, with the revenue added by all but the first event.

    `kind` is shared (multiple users), resubmitted (same amount) or changed.
    """
    orders = silver.where(is_order() & col("order_id").isNotNull())
    first_event = F.min(struct("event_ts", "event_id", "amount"))
    user_count = count_distinct("user_id")
    amount_count = count("amount")
    same_amount = (amount_count == 0) | (
        (amount_count == count("*")) & (F.min("amount") == F.max("amount"))
    )
    kind = (
        when(user_count > 1, "shared")
        .when(same_amount, "resubmitted")
        .otherwise("changed")
    )
    extra_amounts = [
        zero_if_null(F.sum(component("amount")))
        - zero_if_null(component(first_event["amount"]))
        for component in (money, outsized)
    ]
    per_order = orders.groupBy("order_id").agg(
        count("*").alias("events"),
        user_count.alias("users"),
        first_event["event_id"].alias("first_event_id"),
        kind.alias("kind"),
        combine_amount_totals(*extra_amounts).alias("extra_amount"),
    )
    return per_order.where(col("events") > 1)


def amount_outliers(
    silver: DataFrame, factor: int = 5, min_orders: int = 5
) -> DataFrame:
    """Find orders more than `factor` times above or below their product's median amount."""
    priced = silver.where(
        is_order() & col("product_id").isNotNull() & (col("amount") > 0)
    )
    orders = priced.select("event_id", "product_id", "amount")
    medians = compute_medians(orders, ["product_id"], "amount").where(
        col("value_count") >= min_orders
    )

    def is_outlier(amount: Column, median: Column) -> Column:
        return (amount > median * factor) | (amount * factor < median)

    # Compare as decimals, falling back to doubles for amounts that overflow the decimal type.
    exact_median = (money("lower") + money("upper")) / 2
    is_exact_outlier = is_outlier(money("amount"), exact_median)
    median = coalesce(exact_median.cast("double"), "median")
    return (
        join_aggregate(orders, medians, ["product_id"])
        .where(coalesce(is_exact_outlier, is_outlier(col("amount"), median)))
        .select(
            *orders.columns,
            median.alias("median_amount"),
            col("value_count").alias("product_orders"),
            ratio("amount", median).alias("ratio"),
        )
    )


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reused order ids in archived Silver, which deduplication by event id misses."""
    return conflicting_orders(archive.silver_history(spark, data_dir))


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders in archived Silver whose amount is an outlier for their product."""
    return amount_outliers(archive.silver_history(spark, data_dir))
