"""Audit landing files for corruption, duplicate uploads, schema drift and contract violations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    lit,
    nullif,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.types import NumericType, StructType

from tillwater.functions.evaluation import evaluate_once
from tillwater.functions.json import (
    explode_members,
    is_json_object,
    json_members,
    with_member,
)
from tillwater.functions.text import digest, is_blank
from tillwater.functions.time import utc_date
from tillwater.operators.joins import join_aggregate
from tillwater.operators.ordered import SumSoFar, add_window_measures
from tillwater.schema import (
    DEVICE_TYPES,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    EVENT_TYPES,
    OPTIONAL_FIELDS,
    TEXT_FIELDS,
)
from tillwater.sources import archive
from tillwater.storage.scratch import materialize

_ALLOWED_VALUES = {"event_type": EVENT_TYPES, "device_type": DEVICE_TYPES}
_HEX_DIGITS_PER_WORD = 15
_FINGERPRINT_WORDS = 4


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's total, blank and malformed lines and find any earlier file it duplicates.

    A file's fingerprint is the XOR of the SHA-256 hashes of each line with its position. XOR is
    order-independent, so no task has to hold an entire file.
    """
    line = col("line")
    error_type = when(is_blank(line), "blank").when(~is_json_object(line), "malformed")
    flagged = lines.withColumns({"fault": error_type, "digest": digest(line)}).drop(
        "line"
    )
    numbered = add_window_measures(
        flagged, ["file_name"], ["line_no"], place=SumSoFar(lit(1))
    )
    hashed = numbered.withColumn(
        "digest", sha2(concat(F.hex("digest"), F.hex("place")), 256)
    )
    hash_words = [
        conv(substring("digest", start + 1, _HEX_DIGITS_PER_WORD), 16, 10).cast("long")
        for start in range(
            0, _FINGERPRINT_WORDS * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD
        )
    ]
    file_stats = materialize(
        hashed.groupBy("file_name").agg(
            F.min("landed_at").alias("landed_at"),
            count("*").alias("line_count"),
            count_if(col("fault") == "blank").alias("blank_lines"),
            count_if(col("fault") == "malformed").alias("malformed_lines"),
            concat_ws("-", count("*"), *map(bit_xor, hash_words)).alias("fingerprint"),
        )
    )
    first_upload = F.min(struct("landed_at", "file_name"))["file_name"]
    originals = file_stats.groupBy("fingerprint").agg(first_upload.alias("original"))
    duplicate_of = nullif(col("original"), col("file_name"))
    joined = join_aggregate(file_stats, originals, ["fingerprint"])
    return joined.withColumn("duplicate_of", duplicate_of).drop(
        "fingerprint", "original"
    )


def profile_schema_drift(lines: DataFrame) -> DataFrame:
    """Count JSON objects by day, top-level field and JSON type."""
    with_date = lines.withColumn("ingest_date", utc_date("landed_at"))
    objects = evaluate_once(with_date, "members", json_members(col("line")))
    members = explode_members(objects.select("ingest_date", "members"), "members").drop(
        "value"
    )
    counts = materialize(
        members.groupBy(members.columns).agg(count("*").alias("line_count"))
    )
    is_field = col("field").isNotNull()
    totals = counts.where(~is_field).select(
        "ingest_date", col("line_count").alias("objects")
    )
    first_seen = F.min("ingest_date").over(Window.partitionBy("field", "json_type"))
    return (
        counts.where(is_field)
        .withColumn("first_seen", first_seen)
        .join(totals, "ingest_date")
        .select(
            *counts.columns,
            (col("line_count") / col("objects")).alias("share"),
            col("field").isin(*EVENT_FIELDS).alias("declared"),
            "first_seen",
        )
    )


def extract_rescued_values(
    lines: DataFrame, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Return the values dropped when parsing with `schema`, with their source file and line.

    These are values of undeclared fields and non-numeric values in numeric fields.
    """
    objects = evaluate_once(lines, "members", json_members(col("line")))
    members = explode_members(
        objects.select("file_name", "line_no", "members"), "members"
    )
    field = col("field")
    numeric_fields = [f.name for f in schema if isinstance(f.dataType, NumericType)]
    is_dropped = ~field.isin(schema.names) | (
        field.isin(numeric_fields) & (col("json_type") != "number")
    )
    return members.where(is_dropped & col("value").isNotNull())


def find_contract_violations(lines: DataFrame) -> DataFrame:
    """Return one row per line and field that violates the event data contract.

    `rule` is not_object (for the whole line, field `$`), missing, wrong_type or not_allowed.
    """
    non_blank = lines.where(~is_blank(col("line")))
    records = evaluate_once(non_blank, "members", json_members(col("line")))
    is_object = col("members").isNotNull()
    fields = when(is_object, lit(list(EVENT_FIELDS))).otherwise(lit(["$"]))
    members = with_member(
        records.withColumn("field", explode(fields)), "members", "field"
    )

    field = col("field")
    actual_type = col("json_type")
    is_unset = actual_type.isNull() | (actual_type == "null")
    expected_type = when(field.isin(*TEXT_FIELDS), "string").otherwise("number")
    rule = (
        when(~is_object, "not_object")
        .when(is_unset & field.isin(*OPTIONAL_FIELDS), None)
        .when(actual_type.isNull(), "missing")
        .when(actual_type != expected_type, "wrong_type")
    )
    for name, allowed in _ALLOWED_VALUES.items():
        rule = rule.when((field == name) & ~col("value").isin(*allowed), "not_allowed")
    checked = evaluate_once(members, "rule", rule).select(
        "file_name", "line_no", "field", "rule"
    )
    return checked.where(col("rule").isNotNull())


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archived landing files for corrupt lines and duplicate uploads."""
    return audit_files(archive.landing_lines(spark, data_dir))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types that producers sent, including those Bronze drops."""
    return profile_schema_drift(archive.landing_lines(spark, data_dir))


def landing_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in the archived landing files that don't fit the Bronze schema."""
    return extract_rescued_values(archive.landing_lines(spark, data_dir))


def event_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived landing lines with missing fields, wrong types or disallowed values."""
    return find_contract_violations(archive.landing_lines(spark, data_dir))
