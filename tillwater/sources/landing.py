"""The landing zone: newline-delimited JSON files in `date=YYYY-MM-DD` partitions.

Files are partitioned by arrival date, not event date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    lit,
    regexp_extract,
    substring_index,
)
from pyspark.sql.types import StructType

from tillwater.errors import require_setting
from tillwater.functions.json import with_json_fields
from tillwater.functions.text import is_blank
from tillwater.functions.time import utc_date
from tillwater.schema import EVENT_SCHEMA
from tillwater.sources.folders import file_stream_reader, written_at
from tillwater.storage.files import SharedPath


def write_landing(
    lines: DataFrame, landing_dir: str, name: Column | None = None
) -> None:
    """Append each `line` to the landing zone, partitioned by the UTC date of `landed_at`.

    If an alphanumeric `name` is given, also partition by it so each name gets separate files.
    """
    partition_cols = {"date": utc_date("landed_at")} | (
        {} if name is None else {"name": name}
    )
    output_df = lines.select(
        "line", *[expr.alias(key) for key, expr in partition_cols.items()]
    )
    writer = output_df.write.mode("append").partitionBy(*partition_cols)
    writer.text(require_setting("landing folder", landing_dir))


def extract_landing_name(source_file: Column | str) -> Column:
    """Extract the `name` partition value from the path of a file written by `write_landing`."""
    return regexp_extract(source_file, r"/name=(\w+)/[^/]+$", 1)


def read_landing(
    spark: SparkSession, landing_dir: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read each `line` with its `ingest_date`, `source_file`, `file_name` and split `file_offset`.

    If `dates` is given, only those partitions are listed and read.
    """
    landing_path = SharedPath(spark, require_setting("source folder", landing_dir))
    if not landing_path.exists():
        raise FileNotFoundError(f"there is no landing folder at {landing_dir}")
    # A streaming sink is read through its metadata log, which excludes files of failed batches.
    paths = [landing_dir]
    if dates is not None and not landing_path.is_stream_sink():
        partition_paths = [f"{landing_dir}/date={day}" for day in dates]
        paths = [path for path in partition_paths if SharedPath(spark, path).exists()]
    raw_df = (
        spark.read.schema("line string").option("basePath", landing_dir).text(paths)
    )
    if "date" not in raw_df.columns and not raw_df.inputFiles():
        raw_df = raw_df.withColumn("date", lit(None))
    lines = raw_df.select(
        "line",
        col("date").cast("date").alias("ingest_date"),
        _source_file(),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("file_offset"),
    )
    return lines if dates is None else lines.where(col("ingest_date").isin(list(dates)))


def stream_landing(
    spark: SparkSession, landing_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream each `line` with its `source_file`, `written_at` and `ingest_date` as files arrive.

    For files outside a date partition, `ingest_date` falls back to the modification date.
    """
    reader = file_stream_reader(spark, "line string", batch_bytes).option(
        "recursiveFileLookup", "true"
    )
    raw_df = reader.text(require_setting("source folder", landing_dir))
    lines = raw_df.select("line", _source_file(), written_at())
    path_date = left(substring_index("source_file", "/date=", -1), lit(10)).try_cast(
        "date"
    )
    return lines.withColumn("ingest_date", coalesce(path_date, utc_date("written_at")))


def parse_lines(lines: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Parse non-blank lines as JSON, replacing `line` with the fields in `schema`.

    No validation is applied. A line that isn't a JSON object yields null fields, so that
    Bronze accounts for every input record.
    """
    non_blank_df = lines.where(~is_blank(col("line")))
    other_cols = lines.drop("line").columns
    return with_json_fields(non_blank_df, "line", schema).select(
        *schema.names, *other_cols
    )


def _source_file() -> Column:
    return col("_metadata.file_path").alias("source_file")
