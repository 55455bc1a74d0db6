"""Session summaries and clickstream path analysis.

A session consists of all events with the same user_id and session_id, with no inactivity timeout.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, least, lit, struct, when

from tillwater.functions.events import (
    funnel_count_aggs,
    is_order,
    is_view,
    order_amount,
)
from tillwater.functions.numbers import money_sum, zero_if_null, ratio
from tillwater.functions.time import SECOND, to_micros, micros_between
from tillwater.operators.graphs import page_rank, propagate
from tillwater.operators.ordered import Next, add_window_measures
from tillwater.operators.quantiles import compute_medians
from tillwater.schema import ORDER
from tillwater.sources import archive
from tillwater.storage.lake import Lake
from tillwater.storage.scratch import materialize

SESSION_KEYS = ("user_id", "session_id")
EVENT_ORDER = ("event_ts", "event_id")


def filter_session_events(silver: DataFrame) -> DataFrame:
    """Return events with a non-null session_id."""
    return silver.where(col("session_id").isNotNull())


def summarize_sessions(silver: DataFrame) -> DataFrame:
    """Return one row per session with its time range, entry and exit products, and outcomes."""
    first = F.min(struct(*EVENT_ORDER, "device_type", "country", "product_id"))
    last = F.max(struct(*EVENT_ORDER, "product_id"))
    per_session = filter_session_events(silver).groupBy(*SESSION_KEYS)
    return per_session.agg(
        first["event_ts"].alias("started_at"),
        last["event_ts"].alias("ended_at"),
        first["device_type"].alias("device_type"),
        first["country"].alias("country"),
        first["product_id"].alias("entry_product_id"),
        last["product_id"].alias("exit_product_id"),
        *funnel_count_aggs(),
        count_distinct("product_id").alias("products"),
        zero_if_null(money_sum(order_amount())).alias("revenue"),
        (count("*") == 1).alias("bounced"),
    )


def event_transitions(silver: DataFrame) -> DataFrame:
    """Return the count, probability and median duration of event type transitions per device.

    Session exits are included as transitions with a null `to_type`.
    """
    transitions = _with_next_value(silver, struct("event_type", "event_ts")).select(
        "device_type",
        col("event_type").alias("from_type"),
        col("next.event_type").alias("to_type"),
        # Session exits have no wait time, but need a non-null value to be counted.
        zero_if_null(micros_between("event_ts", "next.event_ts")).alias("wait"),
    )
    keys = ["device_type", "from_type", "to_type"]
    total_outgoing = F.sum("value_count").over(
        Window.partitionBy("device_type", "from_type")
    )
    median_seconds = when(col("to_type").isNotNull(), col("median") / to_micros(SECOND))
    return compute_medians(transitions, keys, "wait").select(
        *keys,
        col("value_count").alias("transitions"),
        ratio("value_count", total_outgoing).alias("probability"),
        median_seconds.alias("median_seconds"),
    )


def compute_product_pagerank(
    silver: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over transitions between consecutive views of different products."""
    views = silver.where(is_view() & col("product_id").isNotNull())
    transitions = _with_next_value(views, col("product_id")).where(
        col("next") != col("product_id")
    )
    edges = (
        transitions.groupBy("product_id", "next")
        .count()
        .toDF("source", "target", "weight")
    )
    ranks = page_rank(materialize(edges), iterations, damping)
    return ranks.select(
        col("node").alias("product_id"), "score", "in_weight", "out_weight"
    )


def order_probabilities(silver: DataFrame, steps: int = 20) -> DataFrame:
    """Compute the probability of any order within `steps` events of viewing or carting a product.

    Sessions are modeled as a Markov chain. A state's order probability is that of ordering next,
    plus the weighted order probabilities of its other successor states, propagated backward
    along the transitions.
    """
    product = when(~is_order(), col("product_id")).alias("product_id")
    states = silver.withColumn("state", struct("event_type", product))
    state_pairs = _with_next_value(states, col("state")).where(~is_order())
    transitions = materialize(state_pairs.groupBy("state", "next").count())
    visits = materialize(
        transitions.groupBy("state").agg(F.sum("count").alias("visits"))
    )

    reverse_edges = transitions.join(visits, "state").select(
        "next", "state", ratio("count", "visits")
    )
    reverse_edges = reverse_edges.toDF("source", "target", "share")
    is_order_edge = col("source.event_type") == ORDER
    one_step_probs = materialize(
        reverse_edges.where(is_order_edge)
        .select("target", "share")
        .toDF("node", "value")
    )
    order_probs = propagate(
        one_step_probs,
        reverse_edges.where(~is_order_edge),
        steps - 1,
        renewed=one_step_probs,
    )
    return visits.join(order_probs.toDF("state", "value"), "state", "left").select(
        "state.*",
        "visits",
        least(zero_if_null("value"), lit(1.0)).alias("order_probability"),
    )


def _with_next_value(events: DataFrame, value: Column) -> DataFrame:
    """Return session events with a `next` column holding `value` from the session's next event."""
    return add_window_measures(
        filter_session_events(events), SESSION_KEYS, EVENT_ORDER, next=Next(value)
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session summary table from the Silver archive and return its rows."""
    table = Lake.scratch(spark).table("gold", "sessions")
    table.replace(summarize_sessions(archive.silver_history(spark, data_dir)))
    return table.read()


def session_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event type transition statistics for sessions in the Silver archive."""
    return event_transitions(archive.silver_history(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the navigation graph of the Silver archive."""
    return compute_product_pagerank(archive.silver_history(spark, data_dir))


def product_order_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order probability after viewing or carting each product in the Silver archive."""
    return order_probabilities(archive.silver_history(spark, data_dir))
