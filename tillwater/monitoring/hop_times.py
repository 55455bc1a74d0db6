"""Micro-batch run times and input write times for each hop of the real-time pipeline."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tillwater.storage.lake import Lake, Table
from tillwater.storage.upserts import Journal

LOG_TO_FOLDER = "log_to_folder"
FOLDER_TO_BRONZE = "folder_to_bronze"

_HOP_SCHEMA = "written_at timestamp, rows long, micro_batch long, started_at timestamp, finished_at timestamp"

BatchWriter = Callable[[DataFrame, int], None]


def hop_table(lake: Lake, hop: str) -> Table:
    """Return the hop's timing table, with one row per micro-batch and input `written_at`."""
    return lake.table("monitoring", hop)


def timed(write_batch: BatchWriter, timing_table: Table) -> BatchWriter:
    """Wrap `write_batch` to record timings after each write. Input rows must have `written_at`.

    Timings are recorded as part of the micro-batch, so no batch commits without them.
    """
    journal = Journal(timing_table, StructType.fromDDL(_HOP_SCHEMA))

    def write_and_record(batch: DataFrame, batch_id: int) -> None:
        started_at = datetime.now(UTC)
        write_batch(batch, batch_id)
        timings = batch.groupBy("written_at").agg(
            count("*").alias("rows"),
            lit(batch_id).cast("long").alias("micro_batch"),
            lit(started_at).alias("started_at"),
            lit(datetime.now(UTC)).alias("finished_at"),
        )
        journal.add(timings, batch_id)

    return write_and_record
