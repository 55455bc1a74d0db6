"""Tests for freshness checks, volume alerts and the latency report."""

import time
from datetime import timedelta

import pytest

from tests.archives import to_dataframe, at, event, make_silver_event
from tests.comparison import assert_same_rows, to_tuples
from tillwater.errors import StaleDataError
from tillwater.monitoring.arrivals import detect_volume_anomalies
from tillwater.monitoring.freshness import (
    FreshnessLimits,
    MonitoredTable,
    check_freshness,
    history_table,
    with_freshness_status,
)


def test_freshness_thresholds_are_inclusive_and_apply_after_rounding(spark):
    now = at("06-01")
    expected = {
        now + timedelta(hours=1): (-1.0, "OK"),
        now - timedelta(hours=336, seconds=17): (336.0, "OK"),
        now - timedelta(hours=336, seconds=18): (336.01, "WARNING"),
        now - timedelta(hours=720): (720.0, "WARNING"),
        now - timedelta(hours=720, seconds=18): (720.01, "STALE"),
        None: (None, "STALE"),
    }
    checks_df = spark.createDataFrame(
        [(last_ts, now) for last_ts in expected],
        "last_event_ts timestamp, checked_at timestamp",
    )
    status_df = with_freshness_status(checks_df).select(
        "hours_since_last_event", "status"
    )
    assert to_tuples(status_df) == list(expected.values())


def test_freshness_check_appends_history_before_raising_on_stale_layers(spark, lake):
    bronze_df = to_dataframe(
        spark, "bronze_events", [event("a"), event("b", event_ts="no clock")]
    )
    silver_df = to_dataframe(
        spark, "silver_history", [make_silver_event("a", at("06-01 08:00"))]
    )
    tables = [
        MonitoredTable("Bronze", "raw", bronze_df),
        MonitoredTable("Silver", "clean", silver_df),
    ]
    history = history_table(lake)
    limits = FreshnessLimits(ok_hours=1, warning_hours=3)

    check_freshness(tables, history, at("06-01 11:00"), limits)
    with pytest.raises(StaleDataError, match="stale layers: Silver$"):
        check_freshness(tables, history, at("06-01 12:00"), limits)
    assert_same_rows(
        to_tuples(history.read().select("table_name", "row_count", "status")),
        [
            ("raw", 2, "OK"),
            ("clean", 1, "WARNING"),
            ("raw", 2, "WARNING"),
            ("clean", 1, "STALE"),
        ],
    )


def test_hourly_volume_is_compared_to_same_hour_over_previous_week(spark):
    baseline_counts = {(day, hour): 4 for day in range(7) for hour in range(5)}
    current_counts = {(7, hour): count for hour, count in enumerate([0, 1, 2, 8, 9, 1])}
    rows = [
        event("a", ingested_at=at("05-04") + timedelta(days=day, hours=hour))
        for (day, hour), count in (baseline_counts | current_counts).items()
        for _ in range(count)
    ]
    hourly_df = detect_volume_anomalies(
        to_dataframe(spark, "bronze_events", rows)
    ).orderBy("hour_start")
    expected_statuses = ["silent", "low", "normal", "normal", "high", "unknown"]
    assert [status for *_, status in to_tuples(hourly_df)] == [
        "unknown"
    ] * 7 * 24 + expected_statuses
