"""Impact of crawlers and other bot-like accounts on dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwater.analytics.users import detect_bursts
from tillwater.layers.gold import GOLD_INPUTS, KPIS, charts
from tillwater.operators.joins import union_all
from tillwater.schema import GUEST_USER
from tillwater.sources import archive
from tillwater.storage.scratch import materialize


def burst_impact(silver: DataFrame) -> DataFrame:
    """Compute each dashboard metric for `all_users` and `without_bursts`, null where absent.

    The guest ID is never excluded: its event rate is high only because many people share it.
    """
    burst_users = materialize(
        detect_bursts(silver.where(col("user_id") != GUEST_USER)).select("user_id")
    )
    filtered_events = materialize(
        silver.select(*GOLD_INPUTS).join(burst_users, "user_id", "left_anti")
    )
    segments = {"all_users": silver, "without_bursts": filtered_events}
    metrics = union_all(
        charts(*[kpi.build(events) for kpi in KPIS]).withColumnRenamed("value", name)
        for name, events in segments.items()
    )
    return metrics.groupBy("section", "label").agg(
        *[F.max(name).alias(name) for name in segments]
    )


def gold_burst_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dashboard metrics for the Silver archive with and without suspected bots."""
    return burst_impact(archive.silver_history(spark, data_dir))
