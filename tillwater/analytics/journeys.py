"""User journey analytics: conversion funnels, cart abandonment and order attribution."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, some, struct, when

from tillwater.functions.events import funnel_step, is_cart, is_order, is_view
from tillwater.functions.time import DAY, seconds_between
from tillwater.operators.lookback import add_lookback_metrics
from tillwater.operators.ordered import (
    MaxSoFar,
    WindowMeasure,
    MinFromHere,
    add_window_measures,
)
from tillwater.sources import archive


def funnel_progress(silver: DataFrame) -> DataFrame:
    """Return when each user first reached view, cart addition and order, in that sequence."""
    enriched = _with_funnel_measures(
        silver,
        ["user_id"],
        has_viewed=MaxSoFar(is_view()),
        next_order=MinFromHere(_event_time_when(is_order())),
    )
    is_cart_after_view = is_cart() & col("has_viewed")
    steps = {
        "viewed_at": F.min(_event_time_when(is_view())),
        "carted_at": F.min(_event_time_when(is_cart_after_view)),
        "ordered_at": F.min(when(is_cart_after_view, col("next_order"))),
    }
    return enriched.groupBy("user_id").agg(
        *[step.alias(name) for name, step in steps.items()],
        sum(step.isNotNull().cast("int") for step in steps.values()).alias("stage"),
        seconds_between(steps["viewed_at"], steps["ordered_at"]).alias(
            "seconds_to_order"
        ),
    )


def abandoned_carts(
    silver: DataFrame, as_of: datetime, grace_period: timedelta = DAY
) -> DataFrame:
    """Return user-product pairs whose last cart addition was not followed by an order.

    The last addition must have occurred at least `grace_period` before `as_of`.
    """
    keys = ["user_id", "product_id"]
    enriched = _with_funnel_measures(
        silver.where(col("product_id").isNotNull()),
        keys,
        next_cart=MinFromHere(_event_time_when(is_cart())),
        next_order=MinFromHere(_event_time_when(is_order())),
    )
    is_open = is_cart() & col("next_order").isNull()
    carts = enriched.groupBy(keys).agg(
        count_if(is_open).alias("open_carts"),
        F.min(_event_time_when(is_open)).alias("first_carted_at"),
        F.max(_event_time_when(is_open)).alias("last_carted_at"),
        count_if(is_view() & col("next_cart").isNull()).alias("views_since"),
        some(is_order()).alias("ordered_before"),
    )
    return carts.where(col("last_carted_at") <= as_of - grace_period)


def attribute_orders(silver: DataFrame, lookback: timedelta = 7 * DAY) -> DataFrame:
    """Apply last-touch attribution to each order.

    Return the user's view count and latest view of the ordered product within `lookback`.
    """
    events = silver.select(
        "event_id",
        "event_type",
        "event_ts",
        "user_id",
        "product_id",
        "device_type",
        "amount",
    )
    orders = add_lookback_metrics(
        events,
        ["user_id", "product_id"],
        # A view exactly `lookback` before the order still counts.
        lookback + timedelta(microseconds=1),
        looks=is_order(),
        counts=is_view() & col("product_id").isNotNull(),
        sums={"touches": lit(1)},
        latest={"view": struct("event_id", "device_type", "event_ts")},
    )
    return orders.select(
        "event_id",
        "user_id",
        "product_id",
        "amount",
        "touches",
        col("view.event_id").alias("view_event_id"),
        col("view.device_type").alias("view_device_type"),
        seconds_between("view.event_ts", "event_ts").alias("seconds_since_view"),
    )


def _with_funnel_measures(
    events: DataFrame, keys: list[str], **measures: WindowMeasure
) -> DataFrame:
    """Add window measures in event-time order, breaking ties by funnel step: view, cart, order."""
    # Events tied on time and step are interchangeable; the hash only lets large ties be split.
    with_sort_keys = events.withColumns(
        {"step": funnel_step(), "spread": F.hash("event_id")}
    )
    return add_window_measures(
        with_sort_keys, keys, ["event_ts", "step", "spread"], **measures
    )


def _event_time_when(condition: Column) -> Column:
    return when(condition, col("event_ts"))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's progress through the ordered view-cart-order funnel in the Silver archive."""
    return funnel_progress(archive.silver_history(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandoned carts in the Silver archive as of 4 May 2026."""
    as_of = datetime(2026, 5, 4, tzinfo=UTC)
    return abandoned_carts(archive.silver_history(spark, data_dir), as_of)


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order in the Silver archive to the user's last view of the product."""
    return attribute_orders(archive.silver_history(spark, data_dir))
