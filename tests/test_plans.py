"""Tests for the three end-to-end jobs across reruns and failures. Corrupt input is synthetic."""

import time
from datetime import date

import pytest

from tests.archives import (
    at,
    write_stream_file,
    event,
    write_landing_file,
    make_log_record,
)
from tests.comparison import assert_same_rows, to_tuples
from tests.failures import unregister_tables, restart_after_crash
from tillwater.errors import StaleDataError
from tillwater.ingest.log_landing import dead_letter_table
from tillwater.monitoring.freshness import history_table
from tillwater.monitoring.latency import latency_report
from tillwater.plans.batch_medallion import batch_report, run_batch_medallion
from tillwater.plans.quality_medallion import run_quality_medallion
from tillwater.plans.realtime_ingest import (
    realtime_bronze_table,
    run_realtime_ingest,
    start_realtime_ingest,
)
from tillwater.schema import ORDER
from tillwater.streaming.runner import running

JUNE_1 = date(2026, 6, 1)


def index_by_label(report):
    return {(section, label): value for section, label, value in to_tuples(report)}


def test_stale_run_writes_gold_and_freshness_history_before_failing(lake, inbox):
    write_landing_file(inbox, JUNE_1, event("a"), event("a"), "{cut")
    run_batch_medallion(inbox, lake, at("06-02 10:00"))
    unregister_tables(lake)
    write_landing_file(
        inbox, JUNE_1, event("b", event_type=ORDER, amount=12.5, user_id="u_2")
    )
    with pytest.raises(StaleDataError, match="Bronze, Silver"):
        run_batch_medallion(inbox, lake, at("07-02 10:00"))

    metrics = index_by_label(batch_report(lake))
    assert (metrics["rows", "bronze"], metrics["rows", "silver"]) == (4, 2)
    assert (metrics["conversion", "overall"], metrics["revenue", "FR"]) == (50, 12.5)
    assert metrics["freshness", "Silver"] == 31 * 24
    assert history_table(lake).read().count() == 4
    assert lake.spark.sql(f"SELECT * FROM {lake.namespace}_bronze.events").count() == 4


@pytest.mark.parametrize("run", [run_batch_medallion, run_quality_medallion])
def test_rejects_empty_source_setting(lake, run):
    with pytest.raises(ValueError, match="must not be empty"):
        run("", lake)


def test_both_realtime_hops_resume_after_crash(lake, inbox, tmp_path):
    bronze = realtime_bronze_table(lake)
    ingest_args = (inbox, str(tmp_path / "landing"), bronze, lake)
    write_stream_file(inbox, "log_records", [make_log_record(1, b"5")])
    assert run_realtime_ingest(*ingest_args) == 0
    write_stream_file(inbox, "log_records", [make_log_record(2, event("a"))])
    assert run_realtime_ingest(*ingest_args) == 1
    restart_after_crash(lake)
    write_stream_file(
        inbox,
        "log_records",
        [make_log_record(2, event("a"), batch_id=2, arrived_at=at("06-13"))],
    )
    assert run_realtime_ingest(*ingest_args) == 2
    assert_same_rows(
        to_tuples(bronze.read().select("event_id", "ingest_date")),
        [("a", date(2026, 6, 12)), ("a", date(2026, 6, 13))],
    )
    assert to_tuples(dead_letter_table(lake).read().select("reason")) == [
        ("not_json_object",)
    ]


def test_realtime_ingest_processes_records_arriving_after_start(lake, inbox, tmp_path):
    bronze = realtime_bronze_table(lake)
    with running(start_realtime_ingest(inbox, str(tmp_path / "landing"), bronze, lake)):
        write_stream_file(inbox, "log_records", [make_log_record(1, event("a"))])
        deadline = time.monotonic() + 90
        while latency_report(lake).count() < 2 and time.monotonic() < deadline:
            time.sleep(0.5)
    assert to_tuples(bronze.read().select("event_id", "ingest_date")) == [
        ("a", date(2026, 6, 12))
    ]
    hops = latency_report(lake).select("hop", "input_rows")
    assert_same_rows(to_tuples(hops), [("log_to_folder", 1), ("folder_to_bronze", 1)])
