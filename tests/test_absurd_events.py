"""An event with an extreme amount or timestamp must not fail a job or corrupt its other metrics."""

from datetime import timedelta

from tests.archives import at, event, make_log_record, make_silver_event, write_archive
from tests.cases import concurrent_cases
from tests.comparison import assert_same_rows, to_tuples
from tillwater.queries import archive_queries
from tillwater.schema import ORDER

QUERIES = archive_queries()

# In UTC, the first two timestamps fall before year 1 and after year 9999, respectively.
RAW_EVENTS = [
    event(f"sent {index}", event_type=ORDER, event_ts=event_ts, amount=amount)
    for index, (event_ts, amount) in enumerate(
        [
            ("0001-01-01T00:00:00+01:00", 1.0),
            ("9999-12-31T23:59:59-05:00", 2.0),
            ("2026-06-01T10:00:00Z", 1e300),
        ]
    )
]
SILVER_EVENTS = [
    make_silver_event(
        f"stored {minute}", at("03-01") + timedelta(minutes=minute), event_type=ORDER
    )
    | {"amount": amount, "order_id": "o_1", "product_id": product}
    for minute, amount, product in [
        (0, 1e30, "dear"),
        (1, 3e29, "dear"),
        (20, 0.1, "cheap"),
        (21, 0.2, "cheap"),
        (22, 0.4, "cheap"),
    ]
]
TABLES = {
    "bronze_events": [row | {"ingested_at": at("06-02")} for row in RAW_EVENTS],
    "log_records": [make_log_record(index, row) for index, row in enumerate(RAW_EVENTS)]
    + [
        make_log_record(
            9, RAW_EVENTS[0] | {"event_id": "later"}, arrived_at=at("06-14")
        )
    ],
    "silver_history": SILVER_EVENTS,
}
EXPECTED = {
    "stream_live_revenue": ("orders, revenue", [(2, 2.0), (1, 2.0), (1, 1e300)]),
    "daily_revenue_restatement": (
        "old_orders, new_revenue",
        [(0, 1.0), (0, 2.0), (0, 1e300)],
    ),
    "silver_incremental_merge": ("change", [("inserted",)] * 3 + [("unchanged",)] * 5),
    "silver_row_accounting": ("outcome, amount_sum", [("kept", 1e300)]),
    "freshness_check_job": (
        "layer, status",
        [("Bronze", "OK"), ("Silver", "STALE")] * 3,
    ),
    "stream_order_velocity_alerts": ("recent_orders, recent_amount", [(3, 0.7)]),
    "stream_user_visits": ("orders, revenue", [(5, 1.3e30)]),
    "session_summary": ("orders, revenue", [(5, 1.3e30)]),
    "daily_kpis": ("avg_basket, revenue_to_date", [(2.6e29, 1.3e30)]),
    "order_id_conflicts": ("kind, extra_amount", [("changed", 3e29)]),
    "product_performance": ("revenue, cumulative_share", [(1.3e30, 1.0), (0.7, 1.0)]),
    "user_rfm_scores": ("monetary, m_score", [(1.3e30, 1)]),
}


@concurrent_cases(EXPECTED)
def test_extreme_values_are_processed_normally(name, spark, folder):
    columns, expected = EXPECTED[name]
    result = QUERIES[name](spark, write_archive(folder, TABLES))
    assert_same_rows(to_tuples(result.select(columns.split(", "))), expected)
