"""Roll out new quality rules to an already validated stream and report their impact."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwater.layers.gold import dashboard, figures, refresh_gold, row_counts
from tillwater.operators.joins import union_all
from tillwater.quality.enforcement import (
    rule_totals,
    start_enforcement,
    validated_silver_table,
)
from tillwater.quality.rules import DEFAULT_RULES, Rule, rule_counts
from tillwater.sources import archive
from tillwater.sources.replay import replay_with_pause
from tillwater.storage.lake import Lake
from tillwater.streaming.runner import await_queries

MARKET_RULES = (
    Rule("silver", "known_country", "country IN ('FR', 'DE', 'ES', 'IT')"),
    Rule("silver", "euro_currency", "currency = 'EUR'"),
    Rule("silver", "non_null_session_id", "session_id IS NOT NULL"),
)


def rollout_report(lake: Lake, new_rules: Sequence[Rule]) -> DataFrame:
    """Return dashboard metrics, rule totals and `legacy` counts of stored rows failing `new_rules`.

    Rows written after a rule was added have passed it, so any violations predate the rollout.
    """
    silver = validated_silver_table(lake).read()
    legacy_violations = figures(
        "legacy", rule_counts(silver, new_rules), "rule", "failed"
    )
    totals = rule_totals(lake, (*DEFAULT_RULES, *new_rules))
    return union_all(
        [dashboard(lake), row_counts({"silver": silver}), totals, legacy_violations]
    )


def quality_rule_rollout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived Bronze, adding `MARKET_RULES` from 2026-05-18, and return the report."""
    lake = Lake.scratch(spark)
    rollout_at = datetime(2026, 5, 18, tzinfo=UTC)
    for bronze, rolled_out in replay_with_pause(
        archive.bronze_events(spark, data_dir), rollout_at
    ):
        rules = (*DEFAULT_RULES, *MARKET_RULES) if rolled_out else DEFAULT_RULES
        await_queries(start_enforcement(bronze, lake, rules=rules))
    refresh_gold(validated_silver_table(lake).read(), lake)
    return rollout_report(lake, MARKET_RULES)
