"""Command-line interface for running jobs from a scheduler."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwater.errors import (
    ErasureIncomplete,
    LineCountMismatch,
    StaleDataError,
    require_setting,
)
from tillwater.ingest.backfill import backfill_bronze
from tillwater.ingest.bronze import POLL_INTERVAL, load_bronze, start_bronze_load
from tillwater.ingest.compaction import compact_folder
from tillwater.ingest.log_landing import LANDING_INTERVAL
from tillwater.layers.merge import compact_corrections, merge_into_silver
from tillwater.monitoring.freshness import TABLE_LIMITS, FreshnessLimits
from tillwater.monitoring.latency import latency_report
from tillwater.plans.batch_medallion import (
    batch_report,
    check_layer_freshness,
    run_batch_medallion,
)
from tillwater.plans.file_recall import recall_files
from tillwater.plans.quality_medallion import quality_report, run_quality_medallion
from tillwater.plans.realtime_dashboard import (
    REALTIME_LIMITS,
    REFRESH_INTERVAL,
    RealtimeDashboard,
    rebuild_after_erasure,
)
from tillwater.plans.realtime_ingest import (
    TriggerConfig,
    realtime_bronze_table,
    run_realtime_ingest,
    start_realtime_ingest,
)
from tillwater.plans.user_erasure import erase_inactive_users
from tillwater.quality.rules import DEFAULT_RULES, Rule
from tillwater.queries import archive_queries
from tillwater.schema import EVENT_SCHEMA
from tillwater.session import build_session
from tillwater.sources.archive import SILVER_SCHEMA
from tillwater.sources.folders import file_stream_reader
from tillwater.storage.files import SharedPath
from tillwater.storage.lake import Lake
from tillwater.storage.scratch import scratch_scope
from tillwater.streaming.cart_matching import CART_MATCHING
from tillwater.streaming.conversion import start_conversion_upsert
from tillwater.streaming.order_velocity import VELOCITY_ALERTS
from tillwater.streaming.runner import await_queries
from tillwater.streaming.trending import start_trending
from tillwater.streaming.visits import start_visits

log = logging.getLogger("tillwater")

_HOLDBACK_JOBS = {"alerts": VELOCITY_ALERTS, "carts": CART_MATCHING}
_POLLING_JOBS = {
    "conversion": start_conversion_upsert,
    "trending": start_trending,
    "visits": start_visits,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 2 for an invalid setting, or 3 for a failed data check."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        if "source" in options:
            require_setting("source", options.source)
        with scratch_scope():
            options.run(options)
    except (StaleDataError, LineCountMismatch, ErasureIncomplete) as data_error:
        log.error("%s", data_error)
        return 3
    except (ValueError, FileNotFoundError) as config_error:
        log.error("%s", config_error)
        return 2
    return 0


def _run_batch(options: argparse.Namespace) -> None:
    """Load new files into Bronze, rebuild Silver and Gold, and check freshness."""
    lake = _lake_from_options(options)
    limits = _limits_from_options(options, TABLE_LIMITS)
    run_batch_medallion(
        options.source, lake, options.checked_at, limits, options.batch_bytes
    )
    _publish(batch_report(lake), lake, "batch")


def _run_quality(options: argparse.Namespace) -> None:
    """Stream new files through the quality rules, and rebuild Gold."""
    lake = _lake_from_options(options)
    rules = (*DEFAULT_RULES, *options.rule)
    run_quality_medallion(options.source, lake, options.batch_bytes, rules)
    _publish(quality_report(lake, rules), lake, "quality")


def _realtime(options: argparse.Namespace) -> None:
    """Decode log records into a landing folder, and load them into the real-time Bronze table."""
    lake = _lake_from_options(options)
    ingest_args = (
        options.source,
        options.landing,
        realtime_bronze_table(lake),
        lake,
        _pace_from_options(options),
    )
    if options.continuous:
        await_queries(start_realtime_ingest(*ingest_args))
    else:
        run_realtime_ingest(*ingest_args)


def _run_dashboard(options: argparse.Namespace) -> None:
    """Run real-time ingestion, refresh its Silver and Gold tables, and check freshness."""
    lake = _lake_from_options(options)
    limits = _limits_from_options(options, REALTIME_LIMITS)
    ingest_args = (options.source, options.landing, lake)
    job = RealtimeDashboard(
        *ingest_args, _pace_from_options(options), options.refresh_interval, limits
    )
    job.run(options.continuous, options.checked_at)
    _publish(job.report(), lake, "dashboard")


def _show_latency(options: argparse.Namespace) -> None:
    """Show throughput, backlog and latency for each batch of the real-time pipeline."""
    _print_rows(latency_report(_lake_from_options(options)).orderBy("started_at"))


def _run_load(options: argparse.Namespace) -> None:
    """Append new files from a landing folder to a Bronze table."""
    load_args = (
        options.source,
        _lake_from_options(options).table("bronze", options.table),
        _schema(options),
    )
    if options.continuous:
        await_queries(
            [start_bronze_load(*load_args, options.interval, options.batch_bytes)]
        )
    else:
        load_bronze(*load_args, options.batch_bytes)


def _run_backfill(options: argparse.Namespace) -> None:
    """Overwrite a date range in a Bronze table from the corresponding landing folders."""
    table = _lake_from_options(options).table("bronze", options.table)
    backfill_bronze(
        options.source, table, options.first, options.last, _schema(options)
    )
    log.info("%s holds %d rows", table.full_name, table.read().count())


def _run_recall(options: argparse.Namespace) -> None:
    """Remove the given files' rows from the batch Bronze table, and correct Silver and Gold."""
    lake = _lake_from_options(options)
    files = [(SharedPath(lake.spark, path).uri(),) for path in options.file]
    recall_files(lake.spark.createDataFrame(files, "source_file string"), lake)


def _run_erase(options: argparse.Namespace) -> None:
    """Erase inactive users from Bronze, Silver and Gold of the batch job and of the dashboard."""
    lake = _lake_from_options(options)
    bronze_tables = (lake.table("bronze", "events"), realtime_bronze_table(lake))
    bronze = [table for table in bronze_tables if table.has_files()]
    silver = lake.table("silver", "events")
    erasure_report = erase_inactive_users(bronze, silver, lake, options.inactive_since)
    rebuild_after_erasure(lake)
    _print_rows(erasure_report.orderBy("table_name", "ingest_date"))


def _run_compact(options: argparse.Namespace) -> None:
    """Compact a landing folder's small files into a few large files in the target folder."""
    _print_rows(
        compact_folder(build_session(), options.source, options.target).orderBy(
            "ingest_date"
        )
    )


def _merge(options: argparse.Namespace) -> None:
    """Merge a Parquet folder of Bronze rows into a Silver table."""
    silver = _lake_from_options(options).table("silver", options.table)
    merge_into_silver(silver.spark.read.parquet(options.source), silver)
    if options.fold:
        compact_corrections(silver)


def _run_live(options: argparse.Namespace) -> None:
    """Update a live table from a folder that receives Silver rows in load order."""
    lake = _lake_from_options(options)
    silver = _read_silver_stream(lake.spark, options.source, options.batch_bytes)
    if options.name in _POLLING_JOBS:
        interval = options.interval if options.continuous else None
        await_queries(_POLLING_JOBS[options.name](silver, lake, interval))
        return
    while True:
        with scratch_scope():
            _HOLDBACK_JOBS[options.name].run(silver, lake)
        if not options.continuous:
            return
        time.sleep(options.interval.total_seconds())


def _run_freshness_check(options: argparse.Namespace) -> None:
    """Check and record the freshness of the batch Bronze and Silver tables without loading data."""
    check_layer_freshness(
        _lake_from_options(options),
        options.checked_at,
        _limits_from_options(options, TABLE_LIMITS),
    )


def _run_query(options: argparse.Namespace) -> None:
    """Run a predefined query on an archive, and print the result or write it as Parquet."""
    queries = archive_queries()
    if options.name not in queries:
        raise ValueError(f"there is no query called {options.name}")
    result = queries[options.name](build_session(), options.source)
    if options.target:
        result.write.parquet(options.target)
    else:
        _print_rows(result)


def _list_queries(_options: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in archive_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _read_silver_stream(
    spark: SparkSession, folder: str, batch_bytes: int | None
) -> DataFrame:
    """Stream Silver rows. Require `ingested_at`, or every row would fail the timeliness check."""
    has_data = SharedPath(spark, folder).holds_data()
    if has_data and "ingested_at" not in spark.read.parquet(folder).columns:
        raise ValueError(
            f"{folder} has no ingested_at: use the Silver that the quality job writes"
        )
    stream_df = file_stream_reader(spark, SILVER_SCHEMA, batch_bytes).parquet(folder)
    return stream_df.select(SILVER_SCHEMA.names)


def _limits_from_options(
    options: argparse.Namespace, defaults: FreshnessLimits
) -> FreshnessLimits:
    overrides = {name: getattr(options, name) for name in ("ok_hours", "warning_hours")}
    return replace(
        defaults,
        **{name: hours for name, hours in overrides.items() if hours is not None},
    )


def _pace_from_options(options: argparse.Namespace) -> TriggerConfig:
    intervals = options.landing_interval, options.interval
    return TriggerConfig(*intervals, options.landing_batch_bytes, options.batch_bytes)


def _schema(options: argparse.Namespace) -> StructType:
    extra_fields = StructType.fromDDL(options.add_fields) if options.add_fields else []
    return StructType([*EVENT_SCHEMA, *extra_fields])


def _lake_from_options(options: argparse.Namespace) -> Lake:
    return Lake(build_session(), options.namespace, options.root)


def _publish(report: DataFrame, lake: Lake, job_name: str) -> None:
    """Save a job's report to a table and print it."""
    table = lake.table("reports", job_name)
    table.replace(report)
    _print_rows(table.read().orderBy("section", "label"))


def _print_rows(df: DataFrame) -> None:
    """Print all rows, tab-separated and untruncated, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_rule(text: str) -> Rule:
    name, condition = text.split("=", 1)
    return Rule("silver", name.strip(), condition)


def _build_parser() -> argparse.ArgumentParser:
    source, lake, freshness, batching, polling, landing, table, fields = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    source.add_argument("--source", required=True, help="the folder to read")
    lake.add_argument("--root", required=True, help="the folder that holds the lake")
    lake.add_argument("--namespace", required=True, help="the prefix of its databases")
    freshness.add_argument(
        "--checked-at", type=_parse_timestamp, help="ISO-8601; by default, now"
    )
    freshness.add_argument("--ok-hours", type=float, help="the greatest age that is OK")
    freshness.add_argument(
        "--warning-hours", type=float, help="the greatest age that isn't stale"
    )
    batching.add_argument(
        "--batch-bytes", type=int, help="input per batch; by default, what fits"
    )
    polling.add_argument(
        "--continuous", action="store_true", help="keep polling until stopped"
    )
    polling.add_argument(
        "--interval", type=_seconds, default=POLL_INTERVAL, help="in seconds"
    )
    landing.add_argument(
        "--landing", required=True, help="the folder for the decoded lines"
    )
    landing.add_argument("--landing-interval", type=_seconds, default=LANDING_INTERVAL)
    landing.add_argument(
        "--landing-batch-bytes", type=int, help="bytes of the log per batch"
    )
    table.add_argument(
        "--table", default="events", help="the name of the table within its layer"
    )
    fields.add_argument(
        "--add-fields", help='fields beyond the eleven, such as "channel string"'
    )

    parser = argparse.ArgumentParser(prog="tillwater", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(run=handler)
        return command

    add_job("batch", _run_batch, source, lake, freshness, batching)
    add_job("realtime", _realtime, source, lake, landing, batching, polling)
    add_job("load", _run_load, source, lake, table, fields, batching, polling)
    add_job("freshness", _run_freshness_check, lake, freshness)
    add_job("latency", _show_latency, lake)

    quality = add_job("quality", _run_quality, source, lake, batching)
    quality.add_argument(
        "--rule", type=_parse_rule, action="append", default=[], metavar="NAME=SQL"
    )

    dashboard = add_job(
        "dashboard", _run_dashboard, source, lake, landing, freshness, batching, polling
    )
    dashboard.add_argument(
        "--refresh-interval", type=_seconds, default=REFRESH_INTERVAL
    )

    merge = add_job("merge", _merge, source, lake, table)
    merge.add_argument(
        "--fold", action="store_true", help="also show corrections to plain SQL"
    )

    backfill = add_job("backfill", _run_backfill, source, lake, table, fields)
    backfill.add_argument("--first", type=date.fromisoformat, required=True)
    backfill.add_argument("--last", type=date.fromisoformat, required=True)

    add_job("recall", _run_recall, lake).add_argument(
        "file", nargs="+", help="the path of a landed file"
    )
    add_job("erase", _run_erase, lake).add_argument(
        "--inactive-since", type=_parse_timestamp, required=True
    )

    compact = add_job("compact", _run_compact, source)
    compact.add_argument(
        "--target", required=True, help="the folder for the compacted files"
    )

    live = add_job("live", _run_live, source, lake, batching, polling)
    live.add_argument("name", choices=[*_HOLDBACK_JOBS, *_POLLING_JOBS])

    query = add_job("query", _run_query, source)
    query.add_argument("name")
    query.add_argument(
        "--target", help="a folder for the result, which must not exist yet"
    )
    add_job("queries", _list_queries)
    return parser
