"""Recover quarantined events that failed validation only because of value formatting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    timestamp_millis,
    trim,
    when,
)

from tillwater.functions.evaluation import evaluate_once
from tillwater.functions.time import parse_timestamp
from tillwater.layers.silver import with_parsed_timestamp
from tillwater.quality.rules import BRONZE_RULES, SILVER_RULES, passes_all
from tillwater.quality.validation import rejected_rows
from tillwater.schema import DEVICE_TYPES, EVENT_FIELDS, EVENT_TYPES
from tillwater.sources import archive

# Timestamp formats used by some producers: epoch milliseconds and dd/MM/yyyy HH:mm.
_EPOCH_MILLIS = r"^(\d{13})\z"
_DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})\z"


def repair_events(quarantined: DataFrame) -> DataFrame:
    """Return rows that pass every rule after normalization, as Silver rows with `repaired_fields`.

    Event and device types are trimmed and lowercased to match known values. Timestamps may be
    epoch milliseconds or day-first (assumed to be UTC). Missing values are never imputed.
    """
    parsed = with_parsed_timestamp(quarantined.withColumn("sent_ts", col("event_ts")))
    repairs = {
        "event_type": _normalize_to_known_value("event_type", EVENT_TYPES),
        "event_ts": when(
            col("event_ts").isNull(), _parse_fallback_timestamp("sent_ts")
        ),
        "device_type": _normalize_to_known_value("device_type", DEVICE_TYPES),
    }
    repair_struct = struct([value.alias(field) for field, value in repairs.items()])
    repair = col("repair")
    repaired_fields = [when(repair[field].isNotNull(), field) for field in repairs]
    return (
        evaluate_once(parsed, "repair", repair_struct)
        .withColumns({field: coalesce(repair[field], field) for field in repairs})
        .where(passes_all([*BRONZE_RULES, *SILVER_RULES]))
        .select(
            *EVENT_FIELDS, concat_ws(",", *repaired_fields).alias("repaired_fields")
        )
    )


def _parse_fallback_timestamp(field: str) -> Column:
    return coalesce(
        timestamp_millis(regexp_extract(field, _EPOCH_MILLIS, 1).try_cast("long")),
        parse_timestamp(regexp_replace(field, _DAY_FIRST, "$3-$2-$1T$4:00Z")),
    )


def _normalize_to_known_value(field: str, known_values: Sequence[str]) -> Column:
    """Return the trimmed, lowercased value if it changed and is a known value, otherwise null."""
    normalized = lower(trim(field))
    return when(normalized.isin(*known_values) & (normalized != col(field)), normalized)


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected events from archived Bronze that normalization recovers."""
    return repair_events(rejected_rows(archive.bronze_events(spark, data_dir)))
