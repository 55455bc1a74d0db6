"""User analytics: profile history, RFM scoring, burst detection and identity resolution."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    some,
    struct,
    unix_date,
)

from tillwater.analytics.sessions import EVENT_ORDER
from tillwater.functions.events import is_order
from tillwater.functions.numbers import money_sum, zero_if_null
from tillwater.functions.time import MINUTE, floor_timestamp, utc_date
from tillwater.operators.graphs import connected_components
from tillwater.operators.joins import join_aggregate
from tillwater.operators.lookback import add_lookback_metrics
from tillwater.operators.ordered import (
    Next,
    Previous,
    SumSoFar,
    Total,
    add_window_measures,
)
from tillwater.operators.quantiles import nearest_rank, values_at_ranks
from tillwater.sources import archive
from tillwater.storage.lake import Lake
from tillwater.storage.scratch import materialize

RFM_GRADES = 5


def build_profile_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's country and device."""
    profile = struct("country", "device_type")
    events = add_window_measures(
        silver,
        ["user_id"],
        EVENT_ORDER,
        before=Previous(profile),
        place=SumSoFar(lit(1)),
        places=Total(lit(1)),
    )
    profile_changes = events.where(~profile.eqNullSafe(col("before"))).select(
        "user_id", "country", "device_type", "event_ts", "place", "places"
    )
    versions = add_window_measures(
        materialize(profile_changes),
        ["user_id"],
        ["place"],
        version=SumSoFar(lit(1)),
        after=Next(struct("event_ts", "place")),
    )
    return versions.select(
        "user_id",
        "version",
        "country",
        "device_type",
        (coalesce("after.place", col("places") + 1) - col("place")).alias("events"),
        col("event_ts").alias("valid_from"),
        col("after.event_ts").alias("valid_to"),
        col("after").isNull().alias("is_current"),
    )


def rfm_scores(silver: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend. Ties get the same score.

    A buyer outranks a fifth of all buyers if and only if their value exceeds the first quintile,
    and so on. Four exact cutoffs per measure therefore replace a global ranking.
    """
    per_buyer = silver.where(is_order()).groupBy("user_id")
    buyers = materialize(
        per_buyer.agg(
            unix_date(utc_date(F.max("event_ts"))).alias("last_day"),
            count("*").alias("frequency"),
            zero_if_null(money_sum("amount")).alias("monetary"),
        )
    )
    ranks = {
        f"cut_{n}": nearest_rank(Fraction(n, RFM_GRADES)) for n in range(1, RFM_GRADES)
    }
    values = buyers.unpivot(
        [], ["last_day", "frequency", "monetary"], "measure", "value"
    )
    quintiles = values_at_ranks(values, ["measure"], "value", **ranks)
    cutoffs = {row.measure: row for row in quintiles.collect()}

    def score(measure: str) -> Column:
        exceeds_cutoffs = [
            col(measure) > cutoffs[measure][name] for name in ranks if cutoffs
        ]
        return sum((condition.cast("int") for condition in exceeds_cutoffs), lit(1))

    return buyers.select(
        "user_id",
        (buyers.agg(F.max("last_day")).scalar() - col("last_day")).alias(
            "recency_days"
        ),
        "frequency",
        "monetary",
        score("last_day").alias("r_score"),
        score("frequency").alias("f_score"),
        score("monetary").alias("m_score"),
    )


def detect_bursts(
    silver: DataFrame, span: timedelta = MINUTE, threshold: int = 20
) -> DataFrame:
    """Return users with at least `threshold` events in a sliding `span`, and their peak count.

    A sliding window overlaps at most two tumbling windows of the same length, so one of them holds
    at least half of a burst. Only the few users with such a window need the exact sliding count.
    """
    window_counts = silver.groupBy("user_id", floor_timestamp("event_ts", span)).count()
    candidates = window_counts.where(col("count") >= math.ceil(threshold / 2)).select(
        "user_id"
    )
    events = silver.select("user_id", "event_ts", "event_id")
    sliding_counts = add_lookback_metrics(
        materialize(
            events.join(materialize(candidates.distinct()), "user_id", "left_semi")
        ),
        ["user_id"],
        span,
        looks=lit(True),
        counts=lit(True),
        sums={"recent": lit(1)},
    )
    recent_count = col("recent")
    peaks = sliding_counts.groupBy("user_id").agg(
        F.max(recent_count).alias("peak_events"),
        F.min(struct(-recent_count, "event_ts"))["event_ts"].alias("peak_at"),
        count_if(recent_count >= threshold).alias("burst_events"),
        count("*").alias("total_events"),
    )
    return peaks.where(col("peak_events") >= threshold)


def cluster_linked_users(silver: DataFrame) -> DataFrame:
    """Cluster user IDs linked by shared sessions, and flag clusters in which any user ordered."""
    session_events = silver.where(col("session_id") != "")
    session_users = materialize(
        session_events.select("session_id", "user_id").distinct()
    )
    # Linking each session's users to one hub yields the same components as linking all pairs.
    hubs = session_users.groupBy("session_id").agg(
        F.min("user_id").alias("hub"), count("*").alias("n")
    )
    edges = join_aggregate(session_users, hubs.where(col("n") > 1), ["session_id"])
    components = connected_components(edges.select("user_id", "hub").toDF("a", "b"))

    users = materialize(
        silver.groupBy("user_id")
        .agg(some(is_order()).alias("converted"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select(
            "user_id", coalesce("component", "user_id").alias("cluster_id"), "converted"
        )
    )
    clusters = users.groupBy("cluster_id").agg(
        count("*").alias("cluster_users"), some("converted").alias("cluster_converted")
    )
    return join_aggregate(users, clusters, ["cluster_id"]).select(
        "user_id", *clusters.columns
    )


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user profile history table from the Silver archive."""
    table = Lake.scratch(spark).table("gold", "user_profiles")
    table.replace(build_profile_history(archive.silver_history(spark, data_dir)))
    return table.read()


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for buyers in the Silver archive."""
    return rfm_scores(archive.silver_history(spark, data_dir))


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts in the Silver archive whose event rate is too high for a single person."""
    return detect_bursts(archive.silver_history(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user IDs in the Silver archive by shared sessions."""
    return cluster_linked_users(archive.silver_history(spark, data_dir))
