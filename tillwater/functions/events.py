"""Predicates and aggregate expressions over event columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tillwater.schema import CART, ORDER, VIEW


def is_view() -> Column:
    return col("event_type") == VIEW


def is_cart() -> Column:
    return col("event_type") == CART


def is_order() -> Column:
    return col("event_type") == ORDER


def funnel_step() -> Column:
    """Return the funnel step: 1 for a view, 2 for an add-to-cart and 3 for an order."""
    return when(is_view(), 1).when(is_cart(), 2).when(is_order(), 3)


def order_amount() -> Column:
    """Return the amount for orders, and null for other events even if they have an amount."""
    return when(is_order(), col("amount"))


def funnel_count_aggs(
    views_alias: str = "views", carts_alias: str = "carts", orders_alias: str = "orders"
) -> list[Column]:
    """Return aggregates that count view, add-to-cart and order events, with the given aliases."""
    return [
        count_if(is_view()).alias(views_alias),
        count_if(is_cart()).alias(carts_alias),
        count_if(is_order()).alias(orders_alias),
    ]


def sum_columns(*col_names: str) -> list[Column]:
    """Return aggregates that sum partial totals, preserving the column names."""
    return [F.sum(name).alias(name) for name in col_names]
