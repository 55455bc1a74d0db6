"""Tests for the Silver and Gold layers: deduplication, rounding and idempotent reruns."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.archives import to_dataframe, at, event, make_silver_event
from tests.comparison import assert_same_rows, to_tuples
from tests.failures import crash, data_files
from tillwater.layers.merge import (
    MergeCounts,
    compact_corrections,
    merge_into_silver,
    read_silver,
    recompute_events,
    write_silver,
)
from tillwater.layers.restatement import restate_daily_revenue, write_daily_revenue
from tillwater.layers.silver import clean_events, refresh_silver
from tillwater.schema import ORDER


def order(event_id, amount, day="06-01", **overrides):
    return make_silver_event(
        event_id, at(day), event_type=ORDER, amount=amount, **overrides
    )


def as_sent(row):
    return row | {"event_ts": row["event_ts"].isoformat()}


def test_deduplication_keeps_earliest_record_before_validation(spark):
    rows = [
        event("hidden"),
        event("hidden", event_ts="2026-06-01T11:00:00+02:00", user_id=None),
        event("kept", event_ts="no clock"),
        event("kept", country=None),
        event("kept", country="IT"),
        event("kept", country="DE"),
        event(None, user_id=""),
        event(None, country="ES"),
        event("wrong case", event_type="Page_View"),
    ]
    for input_rows in (rows, rows[::-1] * 3):
        silver_df = clean_events(to_dataframe(spark, "bronze_events", input_rows))
        result_df = silver_df.select("event_id", "country")
        assert_same_rows(to_tuples(result_df), [("kept", "DE"), (None, "FR")])


def test_refresh_overwrites_silver_and_returns_row_count(spark, lake):
    silver = lake.table("silver", "events")
    silver.replace(spark.range(5))
    bronze_df = to_dataframe(
        spark, "bronze_events", [event("a"), event("a"), event("b")]
    )
    assert refresh_silver(bronze_df, silver) == 2
    assert "id" not in silver.read().columns


@pytest.fixture
def merge(spark, lake):
    """Return a populated Silver table, Bronze rows to upsert, and the expected merged rows."""
    table = lake.table("silver", "events")
    existing = [
        order("same", 1.0, "05-04"),
        order("moved", 2.0, "05-11"),
        order("dearer", None),
    ]
    write_silver(to_dataframe(spark, "silver_history", existing), table)
    duplicate_with_tz_offset = as_sent(existing[0]) | {
        "event_ts": "2026-05-04T02:00:00+02:00"
    }
    incoming = [
        order("moved", 2.0),
        order("dearer", 3.0),
        order("new", 4.0, "05-04"),
        order(None, 9.0),
    ]
    expected = [
        ("same", 1.0, "unchanged"),
        ("moved", 2.0, "updated"),
        ("dearer", 3.0, "updated"),
        ("new", 4.0, "inserted"),
    ]
    return (
        table,
        to_dataframe(
            spark, "bronze_events", [duplicate_with_tz_offset, *map(as_sent, incoming)]
        ),
        expected,
    )


def read_changes(table):
    return to_tuples(read_silver(table).select("event_id", "amount", "change"))


def test_repeated_merge_is_a_no_op(merge):
    table, bronze_df, expected = merge
    assert merge_into_silver(bronze_df, table) == MergeCounts(inserted=1, updated=2)
    assert_same_rows(read_changes(table), expected)
    files = data_files(table)
    assert merge_into_silver(bronze_df, table) == MergeCounts(inserted=0, updated=0)
    assert data_files(table) == files


def test_small_merge_writes_only_upserted_rows(spark, lake):
    table = lake.table("silver", "events")
    write_silver(
        to_dataframe(spark, "silver_history", [order(str(n), 1.0) for n in range(500)]),
        table,
    )
    base_files = data_files(table)
    for incoming in ([order("7", 2.0), order("new", 2.0)], [order("7", 3.0)]):
        merge_into_silver(
            to_dataframe(spark, "bronze_events", [*map(as_sent, incoming)]), table
        )
    assert base_files < data_files(table)
    assert (
        sum(pq.read_metadata(file).num_rows for file in data_files(table) - base_files)
        == 3
    )

    merged = read_changes(table)
    assert len(merged) == 501 and {
        ("7", 3.0, "updated"),
        ("new", 2.0, "inserted"),
    } < set(merged)
    compact_corrections(table)
    assert_same_rows(
        to_tuples(table.read().select("event_id", "amount", "change")), merged
    )


@pytest.mark.parametrize("step", ["Table.append", "append_files", "Table.replace"])
def test_interrupted_merge_completes_on_retry(merge, monkeypatch, step):
    table, bronze_df, expected = merge
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(f"tillwater.layers.merge.{step}", crash)
        merge_into_silver(bronze_df, table)
    merge_into_silver(bronze_df, table)
    assert_same_rows(read_changes(table), expected)


def test_restatement_rewrites_changed_partitions_and_drops_empty_ones(spark, lake):
    table = lake.table("gold", "daily_revenue")
    existing = [
        order("calm", 1.0, "05-01"),
        order("moved", 2.0, "05-02"),
        order("a", 0.1, "05-03"),
    ]
    silver_df = to_dataframe(spark, "silver_history", existing)
    incoming = [
        order("moved", 0.2, "05-03"),
        order("late", None, "05-03", country=None),
        existing[0],
    ]
    bronze_df = to_dataframe(spark, "bronze_events", [*map(as_sent, incoming)])
    write_daily_revenue(silver_df, table)
    unchanged_files = data_files(table, "event_date=2026-05-01")

    may = {day: date(2026, 5, day) for day in (1, 2, 3)}
    assert_same_rows(
        to_tuples(restate_daily_revenue(silver_df, bronze_df, table)),
        [
            (may[2], "FR", 1, 0, 2.0, 0.0),
            (may[3], "FR", 1, 2, 0.1, 0.3),
            (may[3], None, 0, 1, 0.0, 0.0),
        ],
    )
    assert_same_rows(
        to_tuples(table.read().select("event_date", "country", "orders", "revenue")),
        [(may[1], "FR", 1, 1.0), (may[3], "FR", 2, 0.3), (may[3], None, 1, 0.0)],
    )
    files = data_files(table)
    assert unchanged_files < files
    assert restate_daily_revenue(silver_df, bronze_df, table).isEmpty()
    assert data_files(table) == files


def test_removed_event_is_reinserted_when_earlier_valid_duplicate_arrives(spark, lake):
    # Seed enough other events that the corrections are not compacted between steps.
    silver = lake.table("silver", "events")
    rows = [event(str(n)) for n in range(100)]
    refresh_silver(to_dataframe(spark, "bronze_events", rows), silver)
    steps = [
        (event("0", event_ts="2026-05-30", user_id=None), MergeCounts(removed=1), []),
        (
            event("0", event_ts="2026-05-29", user_id="back"),
            MergeCounts(inserted=1),
            [("back",)],
        ),
        (event("0"), MergeCounts(), [("back",)]),
    ]
    for duplicate, expected_counts, expected_users in steps:
        rows.append(duplicate)
        bronze_df = to_dataframe(spark, "bronze_events", rows)
        assert (
            recompute_events(bronze_df.where("event_id = '0'"), bronze_df, silver)
            == expected_counts
        )
        assert (
            to_tuples(read_silver(silver).where("event_id = '0'").select("user_id"))
            == expected_users
        )
    compact_corrections(silver)
    assert_same_rows(
        to_tuples(silver.read().select("event_id")), [(str(n),) for n in range(100)]
    )
