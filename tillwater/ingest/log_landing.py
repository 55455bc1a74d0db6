"""Decode the real-time log into the landing zone, routing failures to a dead-letter table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwater.concurrency import side_by_side
from tillwater.errors import require_setting
from tillwater.functions.events import sum_columns
from tillwater.functions.time import utc_date
from tillwater.monitoring.hop_times import LOG_TO_FOLDER, hop_table, timed
from tillwater.sources import archive
from tillwater.sources.log import decode_records, stream_log
from tillwater.sources.replay import replay_log
from tillwater.storage.batches import append_batch_once
from tillwater.storage.files import SharedPath
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import cached, temporary_folder
from tillwater.storage.upserts import Journal
from tillwater.streaming.runner import (
    await_queries,
    require_checkpoint_for_output,
    start_foreach_batch,
)

LANDING_INTERVAL = timedelta(seconds=5)
PREVIEW_BYTES = 200


def dead_letter_table(lake: Lake) -> Table:
    """Return the table of log records that could not be decoded."""
    return lake.table("log", "dead_letters")


def start_log_landing(
    records: DataFrame,
    landing_dir: str,
    lake: Lake,
    interval: timedelta | None = LANDING_INTERVAL,
) -> list[StreamingQuery]:
    """Land valid records as JSON lines; write dead letters, counts and batch timings to the lake.

    Each record is decoded once. A batch with no valid records produces no landing file.
    """
    spark = lake.spark
    deliveries = _delivery_table(lake)
    require_checkpoint_for_output(
        spark, require_setting("landing folder", landing_dir), deliveries.progress
    )
    SharedPath(spark, landing_dir).make_folder()
    decoded = _decode_for_landing(records)
    rejects = Journal(dead_letter_table(lake), dead_letters(decoded).schema)
    counts = Journal(deliveries, _delivery_counts(decoded).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        writer = _to_landing_lines(batch).write.mode("append").partitionBy("date")
        append_batch_once(
            spark, writer.text, landing_dir, f"{deliveries.progress}/lines", batch_id
        )
        outputs = {
            rejects: dead_letters(batch).hint("rebalance"),
            counts: _delivery_counts(batch),
        }
        side_by_side(
            spark,
            lambda journal: journal.add(outputs[journal], batch_id),
            list(outputs),
        )

    timed_write = timed(write_batch, hop_table(lake, LOG_TO_FOLDER))

    def write_from_cache(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            timed_write(batch, batch_id)

    return [start_foreach_batch(decoded, write_from_cache, deliveries, interval)]


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return undecodable records with their failure reason and full raw data for replay."""
    return decoded.where(col("reason").isNotNull()).select(
        "batch_id",
        "sequence_number",
        "shard_id",
        "arrived_at",
        "data",
        "reason",
        length("payload").cast("long").alias("payload_bytes"),
        F.hex(substring("payload", 1, PREVIEW_BYTES)).alias("preview_hex"),
    )


def delivery_report(lake: Lake) -> DataFrame:
    """Return processed and skipped record counts for each log delivery."""
    per_delivery = _delivery_table(lake).read().groupBy("batch_id")
    return per_delivery.agg(
        *sum_columns("records", "processed", "skipped"),
        F.min("first_sequence").alias("first_sequence"),
        F.max("last_sequence").alias("last_sequence"),
    )


def _delivery_table(lake: Lake) -> Table:
    return lake.table("log", "deliveries")


def _delivery_counts(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("batch_id").agg(
        count("*").alias("records"),
        count_if(col("reason").isNull()).alias("processed"),
        count("reason").alias("skipped"),
        F.min("sequence_number").alias("first_sequence"),
        F.max("sequence_number").alias("last_sequence"),
    )


def _decode_for_landing(records: DataFrame) -> DataFrame:
    """Decode records, nulling the unused raw columns of valid ones to avoid caching them."""
    is_invalid = col("reason").isNotNull()
    raw_cols = {name: when(is_invalid, col(name)) for name in ("data", "payload")}
    return decode_records(records).withColumns(raw_cols)


def _to_landing_lines(decoded: DataFrame) -> DataFrame:
    # In valid JSON, an unescaped line break can only be whitespace between tokens.
    line = regexp_replace("text", r"[\r\n]", " ").alias("line")
    return decoded.where("reason IS NULL").select(
        line, utc_date("arrived_at").alias("date")
    )


def log_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived log with a restart midway and return the delivery report."""
    lake = Lake.scratch(spark)
    with temporary_folder(spark, "landing") as landing_dir:
        for source in replay_log(archive.log_records(spark, data_dir)):
            await_queries(
                start_log_landing(
                    stream_log(spark, source), landing_dir, lake, interval=None
                )
            )
    return delivery_report(lake)


def log_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the dead-letter table for the archived log."""
    table = dead_letter_table(Lake.scratch(spark))
    table.replace(dead_letters(decode_records(archive.log_records(spark, data_dir))))
    return table.read()
