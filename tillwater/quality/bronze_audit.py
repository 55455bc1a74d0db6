"""Bronze audits: row reconciliation, duplicate events and column profiling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    length,
    lit,
    struct,
    when,
)

from tillwater.functions.events import sum_columns
from tillwater.functions.numbers import (
    money,
    zero_if_null,
    outsized,
    combine_amount_totals,
)
from tillwater.functions.time import utc_date
from tillwater.layers.silver import DEDUP_ORDER, rejection_reason, with_parsed_timestamp
from tillwater.operators.ranking import first_per_key
from tillwater.schema import EVENT_FIELDS, TEXT_FIELDS
from tillwater.sources import archive
from tillwater.storage.scratch import materialize

_METRIC_COLUMNS = ("row_count", "amounts", "exact")


def row_accounting(bronze: DataFrame) -> DataFrame:
    """Count rows and sum amounts per ingest date and outcome: kept, duplicate or rejection reason.

    Duplicates are computed as all rows minus the deduplicated rows. Finding them with
    `row_number` would shuffle every row of an event to a single task.
    """
    deduped = first_per_key(
        with_parsed_timestamp(bronze), ["event_id"], [*DEDUP_ORDER, "ingested_at"]
    )
    outcome_metrics = struct("outcome", *_METRIC_COLUMNS)
    duplicate_offset = struct(
        lit("duplicate").alias("outcome"),
        *[(-col(name)).alias(name) for name in _METRIC_COLUMNS],
    )
    deltas = _aggregate_by_outcome(bronze, lit("duplicate")).union(
        _aggregate_by_outcome(
            deduped, coalesce(rejection_reason(), lit("kept"))
        ).select(
            "ingest_date", "outsized", inline(array(outcome_metrics, duplicate_offset))
        )
    )
    # Net out amounts that overflow decimals by count. Summed as doubles, they absorb smaller ones.
    net = deltas.groupBy("ingest_date", "outsized", "outcome").agg(
        *sum_columns(*_METRIC_COLUMNS)
    )
    total = combine_amount_totals(
        F.sum("exact"), F.sum(col("outsized") * col("row_count"))
    )
    return (
        net.where(col("row_count") > 0)
        .groupBy("ingest_date", "outcome")
        .agg(
            *sum_columns("row_count"),
            when(F.sum("amounts") > 0, total).alias("amount_sum"),
        )
    )


def _aggregate_by_outcome(df: DataFrame, outcome: Column) -> DataFrame:
    day = utc_date("ingested_at").alias("ingest_date")
    overflow = outsized("amount").alias("outsized")
    return df.groupBy(day, overflow, outcome.alias("outcome")).agg(
        F.count("*").alias("row_count"),
        F.count("amount").alias("amounts"),
        F.sum(money("amount")).alias("exact"),
    )


def duplicate_events(bronze: DataFrame) -> DataFrame:
    """Return the copy count and differing fields of each event loaded more than once.

    Fields are compared only for the few duplicated ids. Their rows are materialized first,
    because Spark splits a skewed join key only if no later step relies on the join's partitioning.
    """
    duplicate_ids = (
        bronze.groupBy("event_id").count().where(col("count") > 1).select("event_id")
    )
    duplicates = materialize(
        bronze.join(materialize(duplicate_ids), "event_id", "left_semi")
    )
    versions = duplicates.groupBy(*EVENT_FIELDS).agg(
        F.count("*").alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )

    def differs(field: str) -> Column:
        partly_null = F.count(field).between(1, F.count("*") - 1)
        return partly_null | (F.min(field) != F.max(field))

    diff_fields = [
        when(differs(field), field) for field in EVENT_FIELDS if field != "event_id"
    ]
    events = versions.groupBy("event_id").agg(
        *sum_columns("copies"),
        F.count("*").alias("versions"),
        concat_ws(",", *diff_fields).alias("differing_fields"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
    return events.where(col("copies") > 1)


def column_profile(bronze: DataFrame) -> DataFrame:
    """Profile text fields per ingest date: null, empty and distinct counts, max length and mode."""
    dated = bronze.withColumn("ingest_date", utc_date("ingested_at"))
    unpivoted = dated.unpivot("ingest_date", list(TEXT_FIELDS), "field", "value")
    frequencies = unpivoted.groupBy("ingest_date", "field", "value").count()

    value, count = col("value"), col("count")
    most_frequent = F.min(when(value.isNotNull(), struct(-count, value, count)))
    return frequencies.groupBy("ingest_date", "field").agg(
        F.sum(count).alias("row_count"),
        zero_if_null(F.sum(when(value.isNull(), count))).alias("null_count"),
        zero_if_null(F.sum(when(value == "", count))).alias("empty_count"),
        F.count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        zero_if_null(most_frequent["count"]).alias("top_count"),
    )


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archived Bronze rows by their outcome in a Silver rebuild."""
    return row_accounting(archive.bronze_events(spark, data_dir))


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events in archived Bronze."""
    return duplicate_events(archive.bronze_events(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile archived Bronze's text fields by day, to help detect faulty producers."""
    return column_profile(archive.bronze_events(spark, data_dir))
