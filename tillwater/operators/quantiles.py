"""Exact order statistics per key.

Spark's `percentile` and `median` collect all values of a key in one aggregation buffer. These
operators count each distinct value first, then compute cumulative counts in chunks.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillwater.functions.numbers import integer_divide
from tillwater.operators.ordered import SumSoFar, Total, add_window_measures
from tillwater.storage.scratch import materialize

RankFn = Callable[[Column], Column]


def nearest_rank(quantile: Fraction) -> RankFn:
    """Return a function that computes the nearest rank among n values: ceil(`quantile` * n)."""
    return lambda n: integer_divide(
        n * quantile.numerator + quantile.denominator - 1, quantile.denominator
    )


def values_at_ranks(
    rows: DataFrame, keys: Sequence[str], value: str, **ranks: RankFn
) -> DataFrame:
    """Return each key's non-null `value_count` and the value at each named rank.

    Each rank function maps `value_count` to a 1-based position in ascending order.
    """
    non_null = rows.where(col(value).isNotNull())
    counts = materialize(
        non_null.groupBy(*keys, value).agg(count("*").alias("_copies"))
    )
    ranked = add_window_measures(
        counts, keys, [value], _through=SumSoFar("_copies"), _count=Total("_copies")
    )
    rank_aggs = [
        F.min(when(col("_through") >= rank_fn(col("_count")), col(value))).alias(name)
        for name, rank_fn in ranks.items()
    ]
    return ranked.groupBy(*keys).agg(F.sum("_copies").alias("value_count"), *rank_aggs)


def compute_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each key's `value_count`, `lower` and `upper` middle values, and exact `median`."""
    middle_values = values_at_ranks(
        rows,
        keys,
        value,
        lower=lambda n: integer_divide(n + 1, 2),
        upper=lambda n: integer_divide(n, 2) + 1,
    )
    return middle_values.withColumn("median", col("lower") / 2 + col("upper") / 2)
