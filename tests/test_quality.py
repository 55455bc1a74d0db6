"""Tests for data quality rules and the audits built on them."""

from datetime import date

from tests.archives import to_dataframe, at
from tests.comparison import to_tuples
from tillwater.quality.alerts import rule_alerts


def make_bronze_df(spark, events):
    return to_dataframe(
        spark, "bronze_events", [{"ingested_at": at("06-02")} | row for row in events]
    )


def test_alert_requires_large_and_statistically_significant_increase(spark):
    counts_by_rule = {
        "broken": [(9_900, 100), (9_700, 300)],
        "quiet": [(99, 1), (97, 3)],
        "busy": [(99_000_000, 1_000_000), (98_900_000, 1_100_000)],
        "perfect": [(100, 0), (100, 0)],
    }
    rows = [
        (date(2026, 6, day), rule, *pass_fail_counts)
        for rule, daily_counts in counts_by_rule.items()
        for day, pass_fail_counts in zip((1, 8), daily_counts, strict=True)
    ]
    history = spark.createDataFrame(
        rows, "ingest_date date, rule string, passed long, failed long"
    )
    alerts = rule_alerts(history).where("alert").select("ingest_date", "rule")
    assert to_tuples(alerts) == [(date(2026, 6, 8), "broken")]
