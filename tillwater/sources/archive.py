"""Readers for an archive: a directory with one Parquet table per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from tillwater.schema import EVENT_SCHEMA
from tillwater.sources.log import RECORD_SCHEMA

BRONZE_SCHEMA = StructType([*EVENT_SCHEMA, StructField("ingested_at", TimestampType())])
SILVER_SCHEMA = StructType(
    [
        StructField(field.name, TimestampType()) if field.name == "event_ts" else field
        for field in BRONZE_SCHEMA
    ]
)
SCHEMAS = {
    "landing_lines": "file_name string, line_no int, landed_at timestamp, line string",
    "log_records": RECORD_SCHEMA,
    "bronze_events": BRONZE_SCHEMA,
    "bronze_stream_events": BRONZE_SCHEMA,
    "silver_history": SILVER_SCHEMA,
    "freshness_checks": (
        "layer string, table_name string, row_count long, "
        "last_event_ts timestamp, checked_at timestamp"
    ),
}


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON lines awaiting ingestion into Bronze, one row per line."""
    return _read(spark, data_dir, "landing_lines")


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the real-time log, one row per delivery of a record."""
    return _read(spark, data_dir, "log_records")


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw Bronze events from the file source, including duplicates and invalid rows."""
    return _read(spark, data_dir, "bronze_events")


def bronze_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Bronze events from the real-time source."""
    return _read(spark, data_dir, "bronze_stream_events")


def bronze_by_source(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return both Bronze tables, keyed by source name."""
    return {
        "file": bronze_events(spark, data_dir),
        "stream": bronze_stream_events(spark, data_dir),
    }


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Silver events: one row per event_id, each with a type, timestamp and user."""
    return _read(spark, data_dir, "silver_history")


def freshness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the results of past freshness checks."""
    return _read(spark, data_dir, "freshness_checks")


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
