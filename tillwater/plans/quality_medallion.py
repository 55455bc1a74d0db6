"""Quality-enforced job: stream to Bronze and Silver with rule metrics, then rebuild Gold."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tillwater.layers.gold import KPIS, dashboard, refresh_gold, row_counts
from tillwater.operators.joins import union_all
from tillwater.quality.enforcement import (
    QualityGate,
    rule_totals,
    start_validated_silver,
    validated_silver_table,
)
from tillwater.quality.rules import DEFAULT_RULES, Rule, rules_of
from tillwater.sources import archive
from tillwater.sources.landing import parse_lines, stream_landing
from tillwater.sources.replay import landed
from tillwater.storage.lake import Lake
from tillwater.streaming.runner import await_queries, start_foreach_batch


def quality_lake(lake: Lake) -> Lake:
    """Return the lake for this job's tables, in a separate namespace from the batch job's."""
    return replace(lake, namespace=f"{lake.namespace}_enforced")


def run_quality_medallion(
    source: str,
    lake: Lake,
    batch_bytes: int | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> None:
    """Stream new files from `source` through the quality rules into Silver, then rebuild Gold.

    Both streams read at most `batch_bytes` per micro-batch, and each line is parsed once. Rows
    and rule counts are committed per micro-batch, so a run interrupted at any point can be
    restarted without duplicating either.
    """
    job_lake = quality_lake(lake)
    bronze = job_lake.table("bronze", "events")
    silver = validated_silver_table(job_lake)
    lines = stream_landing(lake.spark, source, batch_bytes).drop("written_at")
    events = parse_lines(lines).withColumn("ingested_at", current_timestamp())
    bronze.ensure_for_changes(events.schema, "ingest_date")
    gate = QualityGate(job_lake, "bronze", rules, events)

    write_batch = partial(gate.admit, table=bronze, partition_by="ingest_date")
    await_queries([start_foreach_batch(events, write_batch, bronze, interval=None)])
    bronze_df = bronze.read_stream(batch_bytes)
    await_queries(
        [start_validated_silver(bronze_df, job_lake, rules=rules_of("silver", rules))]
    )
    refresh_gold(silver.read(), job_lake)

    bronze.describe("Events as they were sent, if they have an id", quality="bronze")
    silver.describe(
        "The first arrival of each event, if it passes every rule", quality="silver"
    )
    for kpi in KPIS:
        kpi.table(job_lake).describe(kpi.comment, quality="gold")


def quality_report(lake: Lake, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return dashboard metrics, Bronze and Silver row counts, and pass/fail totals per rule."""
    job_lake = quality_lake(lake)
    bronze = job_lake.table("bronze", "events")
    silver = validated_silver_table(job_lake)
    layers = {"bronze": bronze.read(), "silver": silver.read()}
    return union_all(
        [dashboard(job_lake), row_counts(layers), rule_totals(job_lake, rules)]
    )


def quality_medallion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the archived landing files and return the quality report."""
    lake = Lake.scratch(spark)
    with landed(archive.landing_lines(spark, data_dir)) as source:
        run_quality_medallion(source, lake)
    return quality_report(lake)
