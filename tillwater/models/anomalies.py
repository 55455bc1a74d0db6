"""Session anomaly scoring for bot and fraud review, based on tail probabilities.

The model is each feature's empirical distribution, as in ECOD (Li et al., 2022). A feature's
surprisal is the negative log of the fraction of sessions with an equal or greater value, and a
session's score is the sum over features. It is unsupervised and reports the top contributor.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    struct,
)

from tillwater.analytics.sessions import SESSION_KEYS, filter_session_events
from tillwater.functions.events import is_cart, is_order, order_amount
from tillwater.functions.numbers import money_sum, zero_if_null
from tillwater.functions.time import seconds_between
from tillwater.sources import archive
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import materialize

SESSION_FEATURES = (
    "events",
    "products",
    "events_per_minute",
    "orders",
    "orders_without_cart",
    "spend",
)
REVIEW_SHARE = 0.01
_BINS_PER_LOG2 = 4
_MAX_LOG2 = 64


def build_session_features(silver: DataFrame) -> DataFrame:
    """Compute per-session features. All are non-negative, and higher values are more suspicious."""
    duration_minutes = seconds_between(F.min("event_ts"), F.max("event_ts")) / 60
    order_count = count_if(is_order())
    per_session = filter_session_events(silver).groupBy(*SESSION_KEYS)
    return per_session.agg(
        count("*").alias("events"),
        count_distinct("product_id").alias("products"),
        (count("*") / greatest(duration_minutes, lit(1))).alias("events_per_minute"),
        order_count.alias("orders"),
        greatest(order_count - count_if(is_cart()), lit(0)).alias(
            "orders_without_cart"
        ),
        zero_if_null(money_sum(F.abs(order_amount()))).alias("spend"),
    )


def train_anomaly_model(sessions: DataFrame) -> DataFrame:
    """Compute the surprisal per feature (`trait`) and `bin`. Log-scale bins keep the model small."""
    bins = sessions.unpivot(
        [],
        [_log_bin(feature).alias(feature) for feature in SESSION_FEATURES],
        "trait",
        "bin",
    )
    feature_window = Window.partitionBy("trait")
    tail_count = F.sum("count").over(feature_window.orderBy(desc("bin")))
    surprisal = log(F.sum("count").over(feature_window) / tail_count)
    return (
        bins.groupBy("trait", "bin")
        .count()
        .select("trait", "bin", surprisal.alias("surprise"))
    )


def score_sessions(sessions: DataFrame, model: Table) -> DataFrame:
    """Add `anomaly_score`, `main_reason` (the top contributing feature) and `needs_review`.

    Sessions that score above the input's 99th percentile are flagged for review.
    """
    model_rows = model.read().collect()

    def lookup_surprisal(feature: str) -> Column:
        """Look up the feature's surprisal. Bins unseen in training use the nearest lower bin."""
        observed = {row.bin: row.surprise for row in model_rows if row.trait == feature}
        max_bin = max(observed, default=0)
        surprisal_by_bin = list(
            accumulate((observed.get(i, 0.0) for i in range(max_bin + 1)), max)
        )
        return lit(surprisal_by_bin)[least(_log_bin(feature), lit(max_bin))]

    surprisals = {feature: lookup_surprisal(feature) for feature in SESSION_FEATURES}
    reasons = [
        struct(surprisals[feature], lit(feature).alias("trait"))
        for feature in SESSION_FEATURES
    ]
    scored = sessions.withColumns(
        {
            "anomaly_score": sum(surprisals.values()),
            "main_reason": greatest(*reasons)["trait"],
        }
    )
    threshold = scored.agg(
        percentile_approx("anomaly_score", 1 - REVIEW_SHARE)
    ).scalar()
    return scored.withColumn("needs_review", col("anomaly_score") > threshold)


def _log_bin(feature: str) -> Column:
    log2_value = least(log2(col(feature) + 1), lit(_MAX_LOG2))
    return floor(log2_value * _BINS_PER_LOG2).cast("int")


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an anomaly model on all archived Silver sessions, then score them."""
    sessions = materialize(
        build_session_features(archive.silver_history(spark, data_dir))
    )
    model = Lake.scratch(spark).table("models", "session_surprise")
    model.replace(train_anomaly_model(sessions))
    return score_sessions(sessions, model)
