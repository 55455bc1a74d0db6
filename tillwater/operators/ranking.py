"""Top-N rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based `position`.

    Filtering directly on `row_number` lets Spark also apply the limit before the shuffle,
    so each map task emits at most `limit` rows per key, even for skewed keys.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key (including null keys) by ascending `order_by`, nulls last."""
    nulls_last = [asc_nulls_last(name) for name in order_by]
    return top_per_key(df, keys, nulls_last, 1).drop("position")
