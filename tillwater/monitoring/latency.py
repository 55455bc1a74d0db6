"""Throughput, backlog and wall-clock latency for the two hops of the real-time pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwater.functions.numbers import ratio
from tillwater.functions.time import seconds_between
from tillwater.monitoring.hop_times import FOLDER_TO_BRONZE, LOG_TO_FOLDER, hop_table
from tillwater.operators.joins import union_all
from tillwater.operators.ordered import SumSoFar, add_window_measures
from tillwater.plans.realtime_ingest import (
    TriggerConfig,
    realtime_bronze_table,
    run_realtime_ingest,
)
from tillwater.sources import archive
from tillwater.sources.folders import estimate_batch_bytes
from tillwater.sources.replay import replay_log
from tillwater.storage.files import SharedPath
from tillwater.storage.lake import Lake
from tillwater.storage.scratch import temporary_folder


def latency_report(lake: Lake) -> DataFrame:
    """Return metrics per hop and micro-batch of the real-time job, scheduled or continuous.

    Latency is measured from when a row's input file was written until its batch was stored. The
    backlog counts rows that were pending when the batch finished and that a later batch processed.
    """
    arrivals = union_all(
        hop_table(lake, hop).read().withColumn("hop", lit(hop))
        for hop in (LOG_TO_FOLDER, FOLDER_TO_BRONZE)
    )
    row_count = F.sum("rows")
    latency = seconds_between("written_at", "finished_at")
    duration = seconds_between("started_at", "finished_at")
    batches = arrivals.groupBy("hop", "micro_batch", "started_at", "finished_at").agg(
        row_count.alias("input_rows"),
        duration.alias("duration_seconds"),
        ratio(row_count, duration).alias("rows_per_second"),
        ratio(F.sum(latency * col("rows")), row_count).alias("mean_latency_seconds"),
        F.max(latency).alias("max_latency_seconds"),
    )
    backlog_deltas = union_all(
        [
            batches.withColumns({"at": col("finished_at"), "rows": -col("input_rows")}),
            arrivals.select("hop", col("written_at").alias("at"), "rows"),
        ]
    )
    backlog = add_window_measures(
        backlog_deltas, ["hop"], ["at", "micro_batch"], backlog_rows=SumSoFar("rows")
    )
    return backlog.where(col("micro_batch").isNotNull()).drop("at", "rows")


def stream_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived log through both hops as a backlog and return per-batch metrics."""
    lake, num_batches = Lake.scratch(spark), 4
    with temporary_folder(spark, "landing") as landing_dir:
        for source in replay_log(
            archive.log_records(spark, data_dir), deliveries=1, parts=num_batches
        ):
            batch_bytes = min(
                SharedPath(spark, source).size() // num_batches + 1,
                estimate_batch_bytes(spark),
            )
            trigger = TriggerConfig(landing_bytes=batch_bytes, load_bytes=batch_bytes)
            run_realtime_ingest(
                source, landing_dir, realtime_bronze_table(lake), lake, trigger
            )
    return latency_report(lake)
