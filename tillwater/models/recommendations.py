"""Item-to-item recommendations of unseen products, based on co-occurrence in consecutive events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    lit,
    log1p,
    sequence,
    stack,
)

from tillwater.analytics.sessions import EVENT_ORDER
from tillwater.functions.events import funnel_step
from tillwater.models.holdout import CUTOFF, is_event_before
from tillwater.operators.joins import union_all
from tillwater.operators.ordered import Next, SumSoFar, add_window_measures
from tillwater.operators.ranking import top_per_key
from tillwater.operators.top_scores import top_unseen_targets
from tillwater.sources import archive
from tillwater.storage.lake import Lake
from tillwater.storage.scratch import materialize

# Exponent applied to a neighbour's user count to penalize globally popular products.
POPULARITY_DISCOUNT = 0.25
_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def recommend(silver: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the `top_k` products per user, excluding those they have interacted with.

    A candidate's score is the sum of interest times item-to-item similarity over the user's
    products that have it as a neighbour. Users with too few candidates fall back to the most
    popular products they haven't seen, with score 0.
    """
    events = silver.where(col("product_id").isNotNull())
    # Unknown event types get the same weight as a view.
    interest = log1p(F.sum(coalesce(funnel_step(), lit(1)))).alias("interest")
    interactions = materialize(events.groupBy(_USER_PRODUCT_KEYS).agg(interest))
    user_counts = materialize(
        interactions.groupBy("product_id").agg(count("*").alias("users"))
    )

    seed_items = interactions.toDF("chooser", "source", "interest")
    top_items = top_unseen_targets(
        seed_items, _compute_item_similarities(events, user_counts), top_k
    )
    personalized = materialize(
        top_items.withColumnsRenamed({"chooser": "user_id", "target": "product_id"})
    )
    candidates = union_all(
        [
            personalized,
            _get_popular_fallbacks(interactions, personalized, user_counts, top_k),
        ]
    )
    sort_keys = [asc_nulls_last("position"), "popularity"]
    return top_per_key(candidates, ["user_id"], sort_keys, top_k).select(
        "user_id", "position", "product_id", "score"
    )


def _compute_item_similarities(events: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Compute item-to-item similarities. Pairing only consecutive events keeps the cost linear."""
    transitions = add_window_measures(
        events, ["user_id"], EVENT_ORDER, next=Next("product_id")
    )
    symmetric_pairs = stack(lit(2), "product_id", "next", "next", "product_id")
    discount = F.pow("neighbour_users", POPULARITY_DISCOUNT)
    return (
        transitions.where(col("next") != col("product_id"))
        .select(symmetric_pairs.alias("product_id", "neighbour"))
        .groupBy("product_id", "neighbour")
        .count()
        .join(user_counts.toDF("neighbour", "neighbour_users"), "neighbour")
        .join(user_counts, "product_id")
        .select("product_id", "neighbour", col("count") / discount / col("users"))
        .toDF("source", "target", "strength")
    )


def _get_popular_fallbacks(
    interactions: DataFrame, personalized: DataFrame, user_counts: DataFrame, top_k: int
) -> DataFrame:
    """Return popular fallback products for users with fewer than `top_k` recommendations.

    For a user who has seen n products, the n + `top_k` most popular include `top_k` unseen ones.
    """
    popularity_ranking = add_window_measures(
        user_counts.withColumn("obscurity", -col("users")),
        [],
        ["obscurity", "product_id"],
        popularity=SumSoFar(lit(1)),
    )
    candidate_ranks = sequence(lit(1), col("count") + top_k)
    return (
        interactions.groupBy("user_id")
        .count()
        .join(personalized.where(col("position") == top_k), "user_id", "left_anti")
        .select("user_id", explode(candidate_ranks).alias("popularity"))
        .join(popularity_ranking, "popularity")
        .join(
            interactions.select(_USER_PRODUCT_KEYS).union(
                personalized.select(_USER_PRODUCT_KEYS)
            ),
            _USER_PRODUCT_KEYS,
            "left_anti",
        )
        .select(*_USER_PRODUCT_KEYS, "popularity", lit(0.0).alias("score"))
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recommendations table from archived Silver events before the cutoff."""
    table = Lake.scratch(spark).table("models", "recommendations")
    table.replace(
        recommend(
            archive.silver_history(spark, data_dir).where(is_event_before(CUTOFF))
        )
    )
    return table.read()
