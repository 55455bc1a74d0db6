"""Read and decode real-time log records, each containing one base64-encoded JSON event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    try_to_binary,
    try_validate_utf8,
    when,
)

from tillwater.errors import require_setting
from tillwater.functions.evaluation import evaluate_once
from tillwater.functions.json import is_json_object, with_json_fields
from tillwater.schema import event_subschema
from tillwater.sources.folders import file_stream_reader, written_at

RECORD_SCHEMA = (
    "sequence_number long, batch_id long, shard_id string, partition_key string, "
    "arrived_at timestamp, data string"
)


def stream_log(
    spark: SparkSession, log_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet records the log consumer writes to `log_dir`, adding `written_at`."""
    reader = file_stream_reader(spark, RECORD_SCHEMA, batch_bytes)
    return reader.parquet(require_setting("log source", log_dir)).select(
        "*", written_at()
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Add each record's decoded `payload` bytes, UTF-8 `text` and failure `reason`.

    The reason is bad_base64, bad_utf8 or not_json_object, or null for a valid record.
    """
    reason = (
        when(col("payload").isNull(), "bad_base64")
        .when(col("text").isNull(), "bad_utf8")
        .when(~is_json_object(col("text")), "not_json_object")
    )
    return evaluate_once(_with_text(records), "reason", reason)


def with_event_fields(records: DataFrame, *field_names: str) -> DataFrame:
    """Add the given event fields as columns. They are null for malformed records."""
    events = with_json_fields(
        _with_text(records), "text", event_subschema(*field_names)
    )
    return events.drop("payload", "text")


def _with_text(records: DataFrame) -> DataFrame:
    # Spark only ignores whitespace before the base64 padding, so fall back to stripping it.
    candidates = [col("data"), regexp_replace("data", r"(?U)\s", "")]
    payload = coalesce(*[try_to_binary(data, lit("base64")) for data in candidates])
    decoded_df = evaluate_once(records, "payload", payload)
    return decoded_df.withColumn(
        "text", try_validate_utf8(col("payload").cast("string"))
    )
