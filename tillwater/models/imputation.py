"""Imputation of missing or invalid order amounts."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from tillwater.functions.events import is_order
from tillwater.models.holdout import CUTOFF, is_event_before
from tillwater.operators.quantiles import nearest_rank, values_at_ranks
from tillwater.sources import archive
from tillwater.storage.scratch import materialize


def compute_median_amounts(orders: DataFrame) -> DataFrame:
    """Compute the median amount (`usual`) per product, and overall under a null `product_id`.

    Uses the lower median because the most common error is an amount 100 times too large.
    """
    group_keys = array_distinct(array("product_id", lit(None)))
    amounts = orders.select(explode(group_keys).alias("product_id"), "amount")
    return values_at_ranks(
        amounts, ["product_id"], "amount", usual=nearest_rank(Fraction(1, 2))
    )


def impute_amounts(silver: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit on valid orders before the cutoff and predict the amount of all other orders.

    `role` is "missing" for orders with no valid amount, otherwise "holdout" (used for evaluation).
    """
    orders = silver.where(is_order())
    is_valid = (col("amount") > 0).eqNullSafe(True)
    is_training = is_valid & is_event_before(cutoff)
    medians = materialize(compute_median_amounts(orders.where(is_training)))
    global_median = medians.where(col("product_id").isNull()).select("usual").scalar()
    return (
        orders.where(~is_training)
        .join(medians, "product_id", "left")
        .select(
            "event_id",
            when(is_valid, "holdout").otherwise("missing").alias("role"),
            "amount",
            coalesce("usual", global_median).alias("predicted_amount"),
        )
    )


def order_amount_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict amounts for invalid orders and the two-week holdout in archived Silver data."""
    return impute_amounts(archive.silver_history(spark, data_dir), CUTOFF)
