"""Real-time dashboard job: both ingestion hops, then Silver, Gold and the freshness check."""

from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from tillwater.errors import StaleDataError
from tillwater.ingest.log_landing import dead_letter_table
from tillwater.layers.gold import KPIS, dashboard, refresh_gold, row_counts
from tillwater.layers.merge import read_silver, recompute_events
from tillwater.layers.silver import refresh_silver
from tillwater.monitoring.freshness import (
    FreshnessLimits,
    MonitoredTable,
    check_freshness,
    history_table,
)
from tillwater.operators.joins import union_all
from tillwater.operators.ranking import top_per_key
from tillwater.plans.realtime_ingest import (
    TriggerConfig,
    realtime_bronze_table,
    run_realtime_ingest,
    start_realtime_ingest,
)
from tillwater.sources import archive
from tillwater.sources.replay import replay_log
from tillwater.storage.files import SharedPath
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import temporary_folder
from tillwater.streaming.runner import (
    await_queries,
    start_foreach_batch,
    monitor_queries,
)

REALTIME_LIMITS = FreshnessLimits(ok_hours=24, warning_hours=48)
REFRESH_INTERVAL = timedelta(minutes=1)
CHECK_INTERVAL = timedelta(hours=1)


def dashboard_lake(lake: Lake) -> Lake:
    """Return a separately namespaced lake for the dashboard's Silver, Gold and history tables."""
    return replace(lake, namespace=f"{lake.namespace}_realtime")


def rebuild_after_erasure(lake: Lake) -> None:
    """Rebuild the dashboard tables from the remaining Bronze rows and purge earlier versions.

    Incremental refreshes only pick up Bronze appends. No-op if the lake has no dashboard.
    """
    job_lake = dashboard_lake(lake)
    silver = job_lake.table("silver", "events")
    if SharedPath(lake.spark, silver.location).exists():
        refresh_silver(realtime_bronze_table(lake).read(), silver)
        refresh_gold(silver.read(), job_lake)
        for table in (silver, *(kpi.table(job_lake) for kpi in KPIS)):
            table.clear_earlier_versions()


@dataclass(frozen=True)
class RealtimeDashboard:
    """Pipeline from the log in `source`, through `landing`, to dedicated tables in `lake`.

    A refresh recomputes only events with new Bronze rows, and writes only those that changed.
    Gold is then rebuilt from a few Silver columns. A failed refresh leaves every table in its
    last committed state and is retried when the job restarts.
    """

    source: str
    landing: str
    lake: Lake
    pace: TriggerConfig = TriggerConfig()
    refresh_interval: timedelta = REFRESH_INTERVAL
    limits: FreshnessLimits = REALTIME_LIMITS

    @property
    def own(self) -> Lake:
        return dashboard_lake(self.lake)

    @property
    def bronze(self) -> Table:
        return realtime_bronze_table(self.lake)

    @property
    def silver(self) -> Table:
        return self.own.table("silver", "events")

    def run(self, continuous: bool = False, checked_at: datetime | None = None) -> None:
        """Process available data and check freshness, or run continuously with hourly checks."""
        if continuous:
            monitor_queries(
                self.start(), lambda: self.check(checked_at), every=CHECK_INTERVAL
            )
        else:
            self.catch_up()
            self.check(checked_at)

    def catch_up(self) -> None:
        """Process all available records through every layer, then stop."""
        run_realtime_ingest(
            self.source, self.landing, self.bronze, self.lake, self.pace
        )
        await_queries([self._start_refreshes(interval=None)])
        if not self.silver.has_files():
            self._refresh(self.bronze.read())

    def start(self) -> list[StreamingQuery]:
        """Start the streaming queries for all layers, sharing checkpoints with `catch_up`."""
        hops = start_realtime_ingest(
            self.source, self.landing, self.bronze, self.lake, self.pace
        )
        return [*hops, self._start_refreshes(self.refresh_interval)]

    def check(self, checked_at: datetime | None = None) -> None:
        """Record Bronze and Silver freshness in the history table, and raise if either is stale."""
        layers = [
            MonitoredTable("Bronze", self.bronze.full_name, self.bronze.read()),
            MonitoredTable("Silver", self.silver.full_name, read_silver(self.silver)),
        ]
        check_freshness(layers, history_table(self.own), checked_at, self.limits)

    def report(self) -> DataFrame:
        """Return dashboard metrics, row counts per layer, and the latest freshness and `status`."""
        layers = {
            "bronze": self.bronze.read(),
            "silver": read_silver(self.silver),
            "skipped": dead_letter_table(self.lake).read(),
        }
        latest_first = [desc("checked_at"), desc("row_count")]
        latest_checks = top_per_key(
            history_table(self.own).read(), ["layer"], latest_first, 1
        )
        ages = latest_checks.select(
            lit("freshness"), "layer", "hours_since_last_event", "status"
        )
        freshness = ages.toDF("section", "label", "value", "status")
        return union_all([dashboard(self.own), row_counts(layers), freshness])

    def _start_refreshes(self, interval: timedelta | None) -> StreamingQuery:
        event_ids = self.bronze.read_stream().select("event_id")
        checkpoint = self.silver.companion("refreshes")
        return start_foreach_batch(
            event_ids, lambda df, _: self._refresh(df), checkpoint, interval
        )

    def _refresh(self, new_rows: DataFrame) -> None:
        if all(kpi.table(self.own).has_files() for kpi in KPIS):
            recompute_events(new_rows, self.bronze.read(), self.silver)
        else:
            refresh_silver(self.bronze.read(), self.silver)
        refresh_gold(read_silver(self.silver), self.own)


def realtime_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived log in three batches and report, with freshness at 2026-06-16."""
    lake = Lake.scratch(spark)
    with temporary_folder(spark, "landing") as landing:
        for source in replay_log(archive.log_records(spark, data_dir), deliveries=3):
            job = RealtimeDashboard(source, landing, lake)
            job.catch_up()
    # The report shows each layer's status, so return it even if the freshness check fails.
    with suppress(StaleDataError):
        job.check(datetime(2026, 6, 16, 12, tzinfo=UTC))
    return job.report()
