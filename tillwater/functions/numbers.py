"""Exact arithmetic for monetary amounts and rates.

Amounts are stored as doubles but summed as decimals, so that totals don't depend on row order.
However, a producer can send any JSON number as an amount. Values too large for a decimal are
summed separately as doubles, so that a single outlier can't fail a job or block a stream.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(38, 12)
# Doubles of this magnitude no longer have cent precision.
_LARGE_AMOUNT_THRESHOLD = 1e15


def money(amount: Column | str) -> Column:
    """Cast an amount to its original decimal value, or return null if it is `outsized`."""
    return when(
        F.abs(amount) < _LARGE_AMOUNT_THRESHOLD, _to_column(amount).cast(MONEY_TYPE)
    )


def outsized(amount: Column | str) -> Column:
    """Return the amount if it is too large for `money`, otherwise null."""
    return when(F.abs(amount) >= _LARGE_AMOUNT_THRESHOLD, _to_column(amount))


def combine_amount_totals(exact: Column | str, overflow: Column | str) -> Column:
    """Add a `money` total and an `outsized` total as a double. Null if both are null."""
    exact = _to_column(exact).cast("double")
    overflow = _to_column(overflow)
    return coalesce(exact + overflow, exact, overflow)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly and return a double. Null if all amounts are null."""
    return subtotal_to_double(money_subtotal(amount))


def money_subtotal(amount: Column | str) -> Column:
    """Aggregate amounts into a subtotal struct that can be re-aggregated without rounding."""
    return struct(
        F.sum(money(amount)).alias("exact"), F.sum(outsized(amount)).alias("rest")
    )


def add_subtotals(total: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum subtotal structs into a new subtotal, optionally over a window."""
    sums = {field: F.sum(_to_column(total)[field]) for field in ("exact", "rest")}
    return struct(
        [(x.over(over) if over else x).alias(field) for field, x in sums.items()]
    )


def subtotal_to_double(total: Column | str) -> Column:
    """Convert a subtotal struct to a double for final output."""
    return combine_amount_totals(_to_column(total)["exact"], _to_column(total)["rest"])


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero. Null when the divisor is 0."""
    divisor = lit(divisor)
    return call_function("div", dividend, when(divisor != 0, divisor))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double. Null when the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_ratio(numerator: Column, denominator: Column | int) -> Column:
    """Divide by a count and round half away from zero to 2 decimals. Null when the count is 0.

    Uses decimal division: in floating point, 2.01 / 2 is just under 1.005 and would round down.
    """
    quotient = try_divide(numerator.cast(MONEY_TYPE), lit(denominator))
    return F.round(quotient, 2).cast("double")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
