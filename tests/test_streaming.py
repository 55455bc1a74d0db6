"""Tests for streaming correctness across micro-batches and crashes, and for state eviction."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from tests.archives import MICROSECOND, at, write_stream_file, event, make_silver_event
from tests.cases import concurrent_cases, create_test_lake
from tests.comparison import assert_same_rows, to_tuples
from tests.failures import restart_after_crash
from tillwater.quality.enforcement import (
    rule_history,
    start_enforcement,
    validated_silver_table,
)
from tillwater.schema import CART, ORDER
from tillwater.sources.archive import SCHEMAS
from tillwater.storage.lake import Lake
from tillwater.streaming.cart_matching import CART_MATCHING
from tillwater.streaming.conversion import live_conversion, start_conversion_upsert
from tillwater.streaming.deduplication import (
    recent_events_table,
    start_bounded_dedup,
    start_unified_silver,
    unified_silver_table,
)
from tillwater.streaming.live_revenue import live_revenue, start_live_revenue
from tillwater.streaming.on_time import side_output_table
from tillwater.streaming.order_velocity import VELOCITY_ALERTS
from tillwater.streaming.runner import await_queries, read_state
from tillwater.streaming.trending import start_trending, trending_table
from tillwater.streaming.visits import current_visits, start_visits, visit_table


@dataclass(frozen=True)
class StreamingJob:
    start: Callable
    result: Callable[[Lake], DataFrame]
    reads: tuple[str, ...] = ("silver_history",)

    def run(self, lake: Lake, *batches: list[dict]) -> None:
        """Write one batch of rows per source table, then run the job to completion."""
        streams = []
        for table, rows in zip(self.reads, batches, strict=True):
            source_dir = f"{lake.root}/inbox/{table}"
            write_stream_file(source_dir, table, rows)
            streams.append(
                lake.spark.readStream.schema(SCHEMAS[table]).parquet(source_dir)
            )
        await_queries(self.start(*streams, lake) or [])


JOBS = {
    "quality_silver_stream": StreamingJob(
        start_enforcement,
        lambda lake: validated_silver_table(lake).read(),
        ("bronze_events",),
    ),
    "quality_rule_history_stream": StreamingJob(
        start_enforcement, rule_history, ("bronze_stream_events",)
    ),
    "stream_dedup_bounded": StreamingJob(
        start_bounded_dedup,
        lambda lake: recent_events_table(lake).read(),
        ("bronze_stream_events",),
    ),
    "stream_unified_silver": StreamingJob(
        start_unified_silver,
        lambda lake: unified_silver_table(lake).read(),
        ("bronze_events", "bronze_stream_events"),
    ),
    "stream_live_revenue": StreamingJob(
        start_live_revenue, live_revenue, ("log_records",)
    ),
    "gold_conversion_upsert": StreamingJob(start_conversion_upsert, live_conversion),
    "stream_trending_products": StreamingJob(
        start_trending, lambda lake: trending_table(lake).read()
    ),
    "stream_user_visits": StreamingJob(start_visits, current_visits),
    "stream_cart_to_order": StreamingJob(CART_MATCHING.run, CART_MATCHING.current),
    "stream_order_velocity_alerts": StreamingJob(
        VELOCITY_ALERTS.run, VELOCITY_ALERTS.current
    ),
}
STATE_EVICTING_JOBS = {
    "stream_trending_products": trending_table,
    "stream_user_visits": visit_table,
    "stream_cart_to_order": CART_MATCHING.table,
    "stream_order_velocity_alerts": VELOCITY_ALERTS.table,
}


def get_arrival_time(row):
    return row.get("ingested_at") or row["arrived_at"]


@concurrent_cases(STATE_EVICTING_JOBS)
def test_evicts_old_state_and_routes_late_and_future_events_to_side_output(
    name, spark, folder
):
    def make_burst(ts):
        event_types = enumerate((CART, ORDER, ORDER, ORDER))
        return [
            make_silver_event(f"{ts} {n}", ts, event_type=event_type)
            for n, event_type in event_types
        ]

    late_event = make_silver_event("late", at("03-01"), ingested_at=at("03-02"))
    future_event = make_silver_event(
        "ahead", at("12-31"), event_type=ORDER, ingested_at=at("03-02")
    )
    lake = create_test_lake(spark, folder)
    table = STATE_EVICTING_JOBS[name](lake)
    assert read_state(table) is None
    JOBS[name].run(lake, [*make_burst(at("03-02")), late_event, future_event])
    initial_state_count = read_state(table).count()
    JOBS[name].run(lake, make_burst(at("03-09")))

    assert read_state(table).count() == initial_state_count > 0
    assert not table.read().isEmpty()
    side_output = side_output_table(lake, table.name).read().select("event_id")
    assert_same_rows(to_tuples(side_output), [("late",), ("ahead",)])


def test_alert_is_written_immediately_and_finalized_without_duplicates(spark, tmp_path):
    lake = create_test_lake(spark, tmp_path)
    job = JOBS["stream_order_velocity_alerts"]
    alerts_sql = (
        f"SELECT event_id, standing FROM {VELOCITY_ALERTS.table(lake).full_name}"
    )
    job.run(
        lake,
        [
            make_silver_event(str(n), at(f"03-01 10:0{n}"), event_type=ORDER)
            for n in range(3)
        ],
    )
    assert to_tuples(spark.sql(alerts_sql)) == [("2", "provisional")]
    job.run(lake, [make_silver_event("later", at("03-09"), event_type=ORDER)])
    restart_after_crash(lake)
    job.run(lake, [])
    assert to_tuples(spark.sql(alerts_sql)) == [("2", "final")]


def test_read_state_rejects_path_that_needs_escaping(lake):
    with pytest.raises(ValueError, match="needs escaping"):
        read_state(visit_table(lake))


def test_duplicate_is_not_written_after_state_eviction(spark, tmp_path):
    lake = create_test_lake(spark, tmp_path)
    job = JOBS["stream_dedup_bounded"]
    table = recent_events_table(lake)
    future_event = event("ahead", event_ts="2036-01-01", ingested_at=at("06-01 10:00"))
    job.run(lake, [event("a", ingested_at=at("06-01 10:00")), future_event])
    job.run(lake, [event("b", event_ts="2026-06-03", ingested_at=at("06-03"))])
    assert to_tuples(read_state(table).select("key.event_id")) == [("b",)]
    job.run(lake, [event("a", ingested_at=at("06-04"))])

    assert_same_rows(to_tuples(table.read().select("event_id")), [("a",), ("b",)])
    side_output = side_output_table(lake, table.name).read().select("event_id")
    assert_same_rows(to_tuples(side_output), [("ahead",), ("a",)])


def test_event_just_within_allowed_lateness_merges_two_visits(spark, tmp_path):
    lake = create_test_lake(spark, tmp_path)
    job = JOBS["stream_user_visits"]
    arrival_cutoff = at("03-02 10:30") - MICROSECOND
    initial_events = [
        make_silver_event("a", at("03-01 10:00")),
        make_silver_event("c", at("03-01 11:00")),
    ]
    event_after_gap = make_silver_event(
        "d", at("03-01 11:00") + timedelta(minutes=30) + MICROSECOND
    )
    job.run(
        lake,
        [
            *initial_events,
            event_after_gap,
            make_silver_event("x", arrival_cutoff - MICROSECOND, user_id="x"),
        ],
    )
    job.run(
        lake, [make_silver_event("b", at("03-01 10:30"), ingested_at=arrival_cutoff)]
    )
    visits = (
        current_visits(lake).where("user_id = 'u_1'").select("started_at", "events")
    )
    assert_same_rows(
        to_tuples(visits), [(at("03-01 10:00"), 3), (event_after_gap["event_ts"], 1)]
    )
