"""Compact small landing files into a few large files per date."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillwater.errors import LineCountMismatch, require_setting
from tillwater.functions.text import digest
from tillwater.functions.time import utc_date
from tillwater.sources import archive
from tillwater.sources.landing import read_landing
from tillwater.storage.files import SharedPath
from tillwater.storage.scratch import materialize, scratch_folder

# Hash partitioning makes file sizes vary, so this target leaves headroom below 128 MB.
FILE_BYTES = 120_000_000


def compact_folder(
    spark: SparkSession, source: str, target: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact the landing zone `source` into `target`, leaving the source unchanged."""
    lines = read_landing(spark, source)
    target_path = SharedPath(spark, require_setting("target folder", target))
    if target_path.overlaps(SharedPath(spark, source)):
        raise ValueError("the target folder must lie apart from the source folder")
    return compact_lines(lines, target, file_bytes)


def compact_lines(
    lines: DataFrame, target: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write the `line` column partitioned by `ingest_date`, overwriting those partitions.

    The output is read back to validate its line counts against the source. Returns one row per
    date with source and output file counts, line counts and size in bytes.
    """
    spark = lines.sparkSession
    source_stats = materialize(
        lines.groupBy("ingest_date").agg(
            count_distinct("file_name").alias("source_files"),
            count("*").alias("source_lines"),
            F.sum(octet_length("line") + 1).alias("source_bytes"),
        )
    )
    dates = source_stats.collect()
    _write_files(lines, dates, require_setting("target folder", target), file_bytes)

    output_lines = read_landing(spark, target, [day.ingest_date for day in dates])
    output_stats = materialize(
        output_lines.groupBy("ingest_date").agg(
            count("*").alias("line_count"),
            count_distinct(digest("line")).alias("distinct_lines"),
            F.sum(octet_length("line")).alias("line_bytes"),
            count_distinct("file_name").alias("output_files"),
        )
    )
    line_counts = dict(output_stats.select("ingest_date", "line_count").collect())
    for day in dates:
        if line_counts.get(day.ingest_date) != day.source_lines:
            raise LineCountMismatch(
                f"the line count differs from the source on {day.ingest_date}"
            )
    return source_stats.select("ingest_date", "source_files").join(
        output_stats, "ingest_date"
    )


def _write_files(
    lines: DataFrame, dates: Sequence[Row], target: str, file_bytes: int
) -> None:
    """Write each date with one Spark partition per output file, distributing lines by hash."""
    range_entries: list[Column] = []
    num_partitions = 0
    for day in dates:
        num_files = math.ceil(day.source_bytes / file_bytes)
        range_entries += [
            lit(day.ingest_date),
            array(lit(num_partitions), lit(num_files)),
        ]
        num_partitions += num_files
    if num_partitions:
        partition_range = create_map(range_entries)[col("ingest_date")]
        partition_id = partition_range[0] + pmod(
            xxhash64(*lines.columns), partition_range[1]
        )
        lines = lines.repartitionById(num_partitions, partition_id.cast("int"))
    writer = lines.select("line", col("ingest_date").alias("date")).write.partitionBy(
        "date"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(target)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archived landing files and return file, line and byte counts per date."""
    lines = archive.landing_lines(spark, data_dir).withColumn(
        "ingest_date", utc_date("landed_at")
    )
    return compact_lines(lines, scratch_folder(spark, "compacted"))
