"""Match add-to-cart events to orders in a stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tillwater.functions.events import funnel_step, is_cart, is_order
from tillwater.functions.time import to_micros, micros_between
from tillwater.operators.ordered import MinFromHere, add_window_measures
from tillwater.sources import archive
from tillwater.sources.replay import replay_events
from tillwater.storage.lake import Lake
from tillwater.streaming.holdback import HoldbackJob

CART_LIFETIME = timedelta(minutes=60)
_MATCH_KEYS = ("user_id", "session_id", "product_id")


def _carts_and_orders(silver: DataFrame) -> DataFrame:
    has_match_keys = col("session_id").isNotNull() & col("product_id").isNotNull()
    events = silver.where(is_cart() | (is_order() & has_match_keys))
    return events.select("event_id", "event_type", "event_ts", *_MATCH_KEYS, "amount")


def _match_carts(events: DataFrame) -> DataFrame:
    """Match each cart event to the first order within its lifetime, by user, session and product."""
    with_next_order = add_window_measures(
        events.withColumn("step", funnel_step()),
        ["period", *_MATCH_KEYS],
        ["event_ts", "step", "event_id"],
        next_order=MinFromHere(
            when(is_order(), struct("event_ts", "event_id", "amount"))
        ),
    )
    within_lifetime = micros_between("event_ts", "next_order.event_ts") <= to_micros(
        CART_LIFETIME
    )
    matched_order = when(within_lifetime, col("next_order"))
    return with_next_order.where(is_cart() & col("is_judged")).select(
        col("event_id").alias("cart_event_id"),
        "user_id",
        "product_id",
        col("event_ts").alias("carted_at"),
        matched_order["event_id"].alias("order_event_id"),
        matched_order["event_ts"].alias("ordered_at"),
        matched_order["amount"].alias("amount"),
    )


CART_MATCHING = HoldbackJob(
    name="cart_matches",
    select=_carts_and_orders,
    judge=_match_carts,
    result_schema=(
        "cart_event_id string, user_id string, product_id string, carted_at timestamp, "
        "order_event_id string, ordered_at timestamp, amount double"
    ),
    period=6 * CART_LIFETIME,
    after=CART_LIFETIME,
)


def stream_cart_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Silver and return every on-time cart event, whether matched, expired or pending."""
    lake = Lake.scratch(spark)
    for silver in replay_events(archive.silver_history(spark, data_dir)):
        CART_MATCHING.run(silver, lake)
    return CART_MATCHING.current(lake)
