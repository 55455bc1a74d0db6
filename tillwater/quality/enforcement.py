"""Enforce quality rules on a stream and persist a history of their results."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from tillwater.functions.events import sum_columns
from tillwater.functions.time import utc_date
from tillwater.layers.gold import figures
from tillwater.layers.silver import with_parsed_timestamp
from tillwater.operators.joins import union_all
from tillwater.quality.rules import (
    DEFAULT_RULES,
    Rule,
    count_verdicts,
    passes_all,
    rules_of,
    verdicts,
)
from tillwater.quality.validation import ARRIVAL_ORDER
from tillwater.schema import EVENT_FIELDS
from tillwater.sources import archive
from tillwater.sources.replay import replay_events
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import cached
from tillwater.storage.upserts import Journal
from tillwater.streaming.first_arrivals import deduplicate_batch, mark_duplicates
from tillwater.streaming.runner import await_queries, start_foreach_batch


def validated_silver_table(lake: Lake) -> Table:
    """Return the table of events whose first arrival passed every rule."""
    return lake.table("silver", "validated_events")


class QualityGate:
    """Apply one layer's quality rules and record their pass/fail counts in a table.

    `rows` is the stream to validate. Rules incompatible with its schema fail before any batch runs.
    """

    def __init__(self, lake: Lake, layer: str, rules: Sequence[Rule], rows: DataFrame):
        self.rules = rules_of(layer, rules)
        self.counts = _rule_counts_table(lake, layer)
        self._journal = Journal(
            self.counts, count_verdicts(self.judge(rows), self.rules).schema
        )

    def judge(self, rows: DataFrame) -> DataFrame:
        return verdicts(rows, self.rules, ingest_date=utc_date("ingested_at"))

    def count(self, rule_results: DataFrame, batch_id: int) -> None:
        self._journal.add(count_verdicts(rule_results, self.rules), batch_id)

    def admit(
        self,
        batch: DataFrame,
        batch_id: int,
        table: Table,
        partition_by: str | None = None,
    ) -> None:
        """Append valid rows and record rule counts for all rows, computing the batch only once."""
        with cached(batch):
            table.append_batch(
                batch.where(passes_all(self.rules)), batch_id, partition_by
            )
            self.count(self.judge(batch), batch_id)


def start_validated_silver(
    bronze: DataFrame,
    lake: Lake,
    interval: timedelta | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> StreamingQuery:
    """Append each event's first arrival to Silver if it passes the rules, and record rule counts.

    Deduplication state never expires, so late duplicates are always dropped, even if the first
    arrival failed validation. Rows must arrive in `ingested_at` order, in complete loads.
    Rules may change between runs; new rules apply only to rows that arrive afterwards.
    """
    events = with_parsed_timestamp(bronze.where(passes_all(rules_of("bronze", rules))))
    events = events.select(*EVENT_FIELDS, "ingested_at")
    silver = validated_silver_table(lake)
    gate = QualityGate(lake, "silver", rules, events)
    silver.ensure(events.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        gate.admit(
            deduplicate_batch(batch, ["event_id"], ARRIVAL_ORDER), batch_id, silver
        )

    return start_foreach_batch(
        mark_duplicates(events, ["event_id"]), write_batch, silver, interval
    )


def start_enforcement(
    bronze: DataFrame,
    lake: Lake,
    interval: timedelta | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Stream raw Bronze rows into validated Silver, recording rule counts for both layers."""
    gate = QualityGate(lake, "bronze", rules, bronze)
    return [
        start_validated_silver(bronze, lake, interval, rules),
        # Evaluate the rules before foreachBatch so Spark can prune columns they don't reference.
        start_foreach_batch(gate.judge(bronze), gate.count, gate.counts, interval),
    ]


def rule_history(lake: Lake) -> DataFrame:
    """Return pass/fail counts and the failure rate per ingest date and rule, across all runs."""
    batches = union_all(
        _rule_counts_table(lake, layer).read() for layer in ("bronze", "silver")
    )
    daily = batches.groupBy("ingest_date", "rule").agg(*sum_columns("passed", "failed"))
    return daily.withColumn(
        "fail_rate", col("failed") / (col("passed") + col("failed"))
    )


def rule_totals(lake: Lake, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return `passed` and `failed` dashboard metrics for `rules` and previously applied rules."""
    outcomes = ("passed", "failed")
    rule_names = lit([rule.name for rule in rules]).cast("array<string>")
    zero_counts = lake.spark.range(1).select(explode(rule_names), lit(0), lit(0))
    counts = rule_history(lake).select("rule", *outcomes).union(zero_counts)
    totals = counts.groupBy("rule").agg(*sum_columns(*outcomes))
    return union_all(figures(outcome, totals, "rule", outcome) for outcome in outcomes)


def _rule_counts_table(lake: Lake, layer: str) -> Table:
    return lake.table("quality", f"{layer}_rule_counts")


def quality_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived Bronze, restarting midway, and return validated Silver."""
    lake = Lake.scratch(spark)
    for bronze in replay_events(archive.bronze_events(spark, data_dir)):
        await_queries(start_enforcement(bronze, lake))
    return validated_silver_table(lake).read().select(*EVENT_FIELDS)


def quality_rule_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived real-time Bronze, restarting midway, and return daily rule results."""
    lake = Lake.scratch(spark)
    for bronze in replay_events(archive.bronze_stream_events(spark, data_dir)):
        await_queries(start_enforcement(bronze, lake))
    return rule_history(lake)
