"""Trace each Silver event back to its source line in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from tillwater.layers.silver import DEDUP_ORDER, rejection_reason, with_parsed_timestamp
from tillwater.operators.joins import join_null_safe
from tillwater.operators.ranking import first_per_key
from tillwater.schema import EVENT_FIELDS
from tillwater.sources import archive
from tillwater.sources.landing import parse_lines
from tillwater.storage.lake import Lake
from tillwater.storage.scratch import materialize


def trace_event_lineage(lines: DataFrame) -> DataFrame:
    """Return the earliest matching source line and occurrence counts for each Silver event.

    `lines` has `file_name`, `line_no`, `landed_at` and `line`. `copies` and `files` cover all
    lines with the event's ID, and `matching_copies` counts those that match on every field.
    Duplicates are only ever aggregated, so a heavily duplicated ID doesn't cause task skew.
    """
    parsed = materialize(with_parsed_timestamp(parse_lines(lines)))
    versions = parsed.groupBy(*EVENT_FIELDS).agg(
        F.min(struct("landed_at", "file_name", "line_no")).alias("source"),
        count("*").alias("matching_copies"),
    )
    events = first_per_key(versions, ["event_id"], DEDUP_ORDER).where(
        rejection_reason().isNull()
    )
    totals = parsed.groupBy("event_id").agg(
        count("*").alias("copies"), count_distinct("file_name").alias("files")
    )
    source_cols = ["source.file_name", "source.line_no", "source.landed_at"]
    lineage = join_null_safe(events, totals, ["event_id"])
    return lineage.select(
        "event_id", *source_cols, "copies", "matching_copies", "files"
    )


def silver_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the Silver lineage table for the archived landing files."""
    table = Lake.scratch(spark).table("silver", "lineage")
    table.replace(trace_event_lineage(archive.landing_lines(spark, data_dir)))
    return table.read()
