"""Fraud alerts for users who place several orders in quick succession."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillwater.functions.events import is_order
from tillwater.functions.numbers import money, outsized, combine_amount_totals
from tillwater.operators.lookback import add_lookback_metrics
from tillwater.sources import archive
from tillwater.sources.replay import replay_events
from tillwater.storage.lake import Lake
from tillwater.streaming.holdback import HoldbackJob

ALERT_WINDOW = timedelta(minutes=10)
ALERT_MIN_ORDERS = 3


def _orders(silver: DataFrame) -> DataFrame:
    return silver.where(is_order()).select("event_id", "user_id", "event_ts", "amount")


def _alerts(orders: DataFrame) -> DataFrame:
    """Return orders whose user placed at least `ALERT_MIN_ORDERS` in the trailing `ALERT_WINDOW`."""
    with_metrics = add_lookback_metrics(
        orders,
        ["period", "user_id"],
        ALERT_WINDOW,
        looks=col("is_judged"),
        counts=lit(True),
        sums={
            "recent_orders": lit(1),
            "exact": money("amount"),
            "outsized": outsized("amount"),
            "outsized_orders": outsized("amount").isNotNull().cast("int"),
        },
    )
    # Rounding error can leave a running sum of doubles nonzero after all amounts exit the window.
    amount = combine_amount_totals(
        "exact", when(col("outsized_orders") > 0, col("outsized"))
    )
    return with_metrics.where(col("recent_orders") >= ALERT_MIN_ORDERS).select(
        "event_id",
        "user_id",
        "event_ts",
        "recent_orders",
        amount.alias("recent_amount"),
    )


VELOCITY_ALERTS = HoldbackJob(
    name="velocity_alerts",
    select=_orders,
    judge=_alerts,
    result_schema=(
        "event_id string, user_id string, event_ts timestamp, "
        "recent_orders long, recent_amount double"
    ),
    before=ALERT_WINDOW,
)


def stream_order_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived Silver and return the order velocity alerts."""
    lake = Lake.scratch(spark)
    for silver in replay_events(archive.silver_history(spark, data_dir)):
        VELOCITY_ALERTS.run(silver, lake)
    return VELOCITY_ALERTS.current(lake)
