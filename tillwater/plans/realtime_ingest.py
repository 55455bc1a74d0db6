"""Real-time ingestion: log records to a landing folder, then to a dedicated Bronze table."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwater.ingest.bronze import POLL_INTERVAL, load_bronze, start_bronze_load
from tillwater.ingest.log_landing import LANDING_INTERVAL, start_log_landing
from tillwater.monitoring.hop_times import FOLDER_TO_BRONZE, hop_table
from tillwater.schema import EVENT_SCHEMA
from tillwater.sources import archive
from tillwater.sources.folders import estimate_batch_bytes
from tillwater.sources.log import stream_log
from tillwater.sources.replay import replay_log
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import temporary_folder
from tillwater.streaming.runner import await_queries


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and bytes per batch for each hop. Batches are auto-sized by default."""

    landing_interval: timedelta = LANDING_INTERVAL
    load_interval: timedelta = POLL_INTERVAL
    landing_bytes: int | None = None
    load_bytes: int | None = None


def realtime_bronze_table(lake: Lake) -> Table:
    """Return real-time Bronze, stored and checkpointed apart from batch Bronze for comparison."""
    return lake.table("bronze", "stream_events")


def run_realtime_ingest(
    source: str,
    landing: str,
    bronze: Table,
    lake: Lake,
    config: TriggerConfig = TriggerConfig(),
) -> int:
    """Process all available data through both hops and return the Bronze row count.

    Records that can't be decoded go to the dead-letter table in `lake`, and per-batch timings
    go to its monitoring tables.
    """
    records = stream_log(lake.spark, source, config.landing_bytes)
    await_queries(start_log_landing(records, landing, lake, interval=None))
    timings_table = hop_table(lake, FOLDER_TO_BRONZE)
    return load_bronze(
        landing, bronze, batch_bytes=config.load_bytes, times=timings_table
    )


def start_realtime_ingest(
    source: str,
    landing: str,
    bronze: Table,
    lake: Lake,
    config: TriggerConfig = TriggerConfig(),
) -> list[StreamingQuery]:
    """Start both hops. By default, landing triggers every 5 seconds and loading every 10."""
    batch_bytes = config.landing_bytes or estimate_batch_bytes(
        lake.spark, config.landing_interval
    )
    records = stream_log(lake.spark, source, batch_bytes)
    timings_table = hop_table(lake, FOLDER_TO_BRONZE)
    landing_queries = start_log_landing(records, landing, lake, config.landing_interval)
    args = (
        landing,
        bronze,
        EVENT_SCHEMA,
        config.load_interval,
        config.load_bytes,
        timings_table,
    )
    return [*landing_queries, start_bronze_load(*args)]


def realtime_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived log through both hops, restarting midway, and return real-time Bronze."""
    lake = Lake.scratch(spark)
    bronze = realtime_bronze_table(lake)
    with temporary_folder(spark, "landing") as landing:
        for source in replay_log(archive.log_records(spark, data_dir)):
            run_realtime_ingest(source, landing, bronze, lake)
    return bronze.read().drop("source_file")
