"""Forecasting daily orders per country."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from tillwater.functions.events import is_order
from tillwater.functions.numbers import zero_if_null
from tillwater.functions.time import utc_date
from tillwater.models.holdout import CUTOFF, HORIZON
from tillwater.sources import archive
from tillwater.storage.scratch import materialize

HALF_LIFE_DAYS = 14
DAYS_PER_WEEK = 7


def forecast_orders(
    silver: DataFrame, start_date: date, horizon_days: int = HORIZON.days
) -> DataFrame:
    """Forecast daily orders per country, with actuals and a naive baseline from the last week.

    The forecast is the mean orders on that weekday times the country's share of all orders.
    Weekday seasonality is pooled across countries because small countries' estimates are too noisy.
    All orders before `start_date` are used, with a weight that halves every `HALF_LIFE_DAYS`.
    """
    day_offset = datediff(utc_date("event_ts"), lit(start_date)).alias("ahead")
    daily_orders = materialize(
        silver.where(is_order()).groupBy("country", day_offset).count()
    )
    day_offset = col("ahead")
    order_count = col("count")

    orders_by_day = dict(
        daily_orders.where(day_offset < 0)
        .groupBy(day_offset)
        .agg(F.sum(order_count))
        .collect()
    )
    shares = lit(_weekday_shares(orders_by_day))
    weighted_orders = when(
        day_offset < 0,
        order_count * _decay_weight(max(orders_by_day, default=0) - day_offset),
    )

    comparison_entry = when(
        day_offset.between(-DAYS_PER_WEEK, horizon_days - 1),
        struct(day_offset, order_count),
    )
    country_orders = daily_orders.groupBy("country").agg(
        F.sum(weighted_orders).alias("weighted_orders"),
        map_from_entries(collect_list(comparison_entry)).alias("orders_on"),
    )
    return (
        country_orders.where(col("weighted_orders").isNotNull())
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .select(
            "country",
            date_add(lit(start_date), day_offset).alias("forecast_date"),
            (col("weighted_orders") * shares[day_offset % DAYS_PER_WEEK]).alias(
                "forecast_orders"
            ),
            zero_if_null(
                col("orders_on")[day_offset % DAYS_PER_WEEK - DAYS_PER_WEEK]
            ).alias("naive_orders"),
            zero_if_null(col("orders_on")[day_offset]).alias("actual_orders"),
        )
    )


def _decay_weight(age_in_days: Column | int) -> Column | float:
    return 0.5 ** (age_in_days / HALF_LIFE_DAYS)


def _weekday_shares(orders_by_day: dict[int, int]) -> list[float]:
    """Return the weighted weekday mean over the weighted order total for each of the next 7 days.

    Keys are day offsets counting back from -1. Days before the first order and weeks with no
    orders are excluded. A weekday with no history falls back to the mean over all days.
    """
    if not orders_by_day:
        return [0.0] * DAYS_PER_WEEK
    first_day = min(orders_by_day)
    last_day = max(orders_by_day)
    active_week_days = {
        day - day % DAYS_PER_WEEK + i
        for day in orders_by_day
        for i in range(DAYS_PER_WEEK)
    }
    weights = {
        day: _decay_weight(last_day - day)
        for day in active_week_days
        if day >= first_day
    }
    weighted_orders = {
        day: orders_by_day.get(day, 0) * weight for day, weight in weights.items()
    }
    shares = []
    for weekday in range(DAYS_PER_WEEK):
        sample_days = [
            day for day in weights if day % DAYS_PER_WEEK == weekday
        ] or weights
        mean = sum(map(weighted_orders.get, sample_days)) / sum(
            map(weights.get, sample_days)
        )
        shares.append(mean / sum(weighted_orders.values()))
    return shares


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the order forecast on the last two weeks of archived Silver data."""
    return forecast_orders(archive.silver_history(spark, data_dir), CUTOFF.date())
