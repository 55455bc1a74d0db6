"""Shared configuration for streaming file sources."""

from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Conservative estimate of per-core throughput for parsing and writing events.
_BYTES_PER_CORE_SECOND = 2 * 2**20
_SCHEDULED_BATCH = timedelta(minutes=1)
# Bytes a core can parse in the time it takes to open a file, even on an object store.
_FILE_OPEN_COST_BYTES = 128 * 2**10


def estimate_batch_bytes(spark: SparkSession, interval: timedelta | None = None) -> int:
    """Estimate the bytes the cluster can process per trigger interval (default: one minute)."""
    seconds = max((interval or _SCHEDULED_BATCH).total_seconds(), 1)
    return int(seconds * spark.sparkContext.defaultParallelism * _BYTES_PER_CORE_SECOND)


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that pack many small files into each task, producing fewer output files.

    By default Spark lists each file in a separate task, and adds a 4 MB open cost to its size
    when assigning files to read partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.files.openCostInBytes": str(_FILE_OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }


def file_stream_options(
    spark: SparkSession, batch_bytes: int | None = None
) -> dict[str, str]:
    """Return options to process each file once, with at most `batch_bytes` per micro-batch."""
    return {
        "maxBytesPerTrigger": str(batch_bytes or estimate_batch_bytes(spark)),
        # By default Spark silently skips files over a week older than the latest it has seen,
        # such as those copied in with their modification time preserved.
        "maxFileAge": "36500d",
    }


def file_stream_reader(
    spark: SparkSession, schema: StructType | str, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader configured with `file_stream_options`."""
    return spark.readStream.schema(schema).options(
        **file_stream_options(spark, batch_bytes)
    )


def written_at() -> Column:
    """Return the modification time of each row's source file."""
    return col("_metadata.file_modification_time").alias("written_at")
