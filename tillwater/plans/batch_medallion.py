"""The scheduled batch job: landed files to Bronze, Silver, Gold and the freshness check."""

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from tillwater.errors import StaleDataError
from tillwater.ingest.bronze import load_bronze
from tillwater.layers.gold import dashboard, figures, refresh_gold, row_counts
from tillwater.layers.merge import read_silver
from tillwater.layers.silver import refresh_silver
from tillwater.monitoring.freshness import (
    TABLE_LIMITS,
    FreshnessLimits,
    MonitoredTable,
    check_freshness,
    history_table,
)
from tillwater.operators.joins import union_all
from tillwater.sources import archive
from tillwater.sources.replay import landed
from tillwater.storage.lake import Lake


def run_batch_medallion(
    source: str,
    lake: Lake,
    checked_at: datetime | None = None,
    limits: FreshnessLimits = TABLE_LIMITS,
    batch_bytes: int | None = None,
) -> None:
    """Load new files from `source`, rebuild Silver and Gold, and check freshness.

    Stages run sequentially, and any failure aborts the run. The freshness check runs last, so
    Gold and the freshness history are already written when a `StaleDataError` is raised.
    """
    bronze = lake.table("bronze", "events")
    silver = lake.table("silver", "events")
    load_bronze(source, bronze, batch_bytes=batch_bytes)
    refresh_silver(bronze.read(), silver)
    refresh_gold(silver.read(), lake)
    check_layer_freshness(lake, checked_at, limits)


def check_layer_freshness(
    lake: Lake,
    checked_at: datetime | None = None,
    limits: FreshnessLimits = TABLE_LIMITS,
) -> None:
    """Record Bronze and Silver freshness in the history table, and raise if either is stale."""
    bronze = lake.table("bronze", "events")
    silver = lake.table("silver", "events")
    layers = [
        MonitoredTable("Bronze", bronze.full_name, bronze.read()),
        MonitoredTable("Silver", silver.full_name, read_silver(silver)),
    ]
    check_freshness(layers, history_table(lake), checked_at, limits)


def batch_report(lake: Lake) -> DataFrame:
    """Return dashboard metrics, plus the row count and latest freshness of Bronze and Silver."""
    latest_age = max_by("hours_since_last_event", struct("checked_at", "row_count"))
    layer_ages = (
        history_table(lake).read().groupBy("layer").agg(latest_age.alias("hours"))
    )
    layers = {
        layer: lake.table(layer, "events").read() for layer in ("bronze", "silver")
    }
    freshness = figures("freshness", layer_ages, "layer", "hours")
    return union_all([dashboard(lake), row_counts(layers), freshness])


def batch_medallion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the archived landing files and return the report, with freshness at 2026-06-15."""
    lake = Lake.scratch(spark)
    # The report shows each layer's age, so return it even if the freshness check fails.
    with landed(archive.landing_lines(spark, data_dir)) as source, suppress(
        StaleDataError
    ):
        run_batch_medallion(source, lake, datetime(2026, 6, 15, tzinfo=UTC))
    return batch_report(lake)
