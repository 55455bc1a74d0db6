"""Tests for Bronze ingestion from the log and landing zone. Corrupt inputs are synthetic."""

import json
import os
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest

from tests.archives import (
    to_dataframe,
    at,
    write_stream_file,
    event,
    write_landing_file,
    make_log_record,
)
from tests.comparison import assert_same_rows, to_tuples
from tests.failures import (
    data_files,
    unregister_tables,
    local_path,
    restart_after_crash,
)
from tillwater.errors import LineCountMismatch
from tillwater.ingest import compaction
from tillwater.ingest.backfill import backfill_bronze
from tillwater.ingest.bronze import MARKETING_SCHEMA, load_bronze, start_bronze_load
from tillwater.ingest.compaction import compact_folder
from tillwater.ingest.landing_audit import extract_rescued_values
from tillwater.ingest.log_landing import (
    dead_letter_table,
    delivery_report,
    start_log_landing,
)
from tillwater.sources import replay
from tillwater.sources.landing import parse_lines, read_landing, stream_landing
from tillwater.sources.log import decode_records, stream_log
from tillwater.streaming.runner import (
    await_queries,
    running,
    start_append,
    start_foreach_batch,
)

JUNE_1, JUNE_2, JUNE_3 = (date(2026, 6, day) for day in (1, 2, 3))


@pytest.fixture
def bronze(lake):
    return lake.table("bronze", "events")


def loaded(bronze):
    return to_tuples(bronze.read().select("event_id", "ingest_date"))


def test_loads_each_file_exactly_once_across_restarts(lake, bronze, inbox):
    write_landing_file(inbox, JUNE_1, event("a"), "  ", "{cut")
    assert load_bronze(inbox, bronze) == 2
    assert load_bronze(inbox, bronze) == 2
    write_landing_file(inbox, JUNE_2, event("a"))
    assert load_bronze(inbox, bronze) == 3
    restart_after_crash(lake)
    load_bronze(inbox, bronze)
    assert_same_rows(loaded(bronze), [("a", JUNE_1), (None, JUNE_1), ("a", JUNE_2)])


def test_loads_file_with_old_modification_time(bronze, inbox):
    write_landing_file(inbox, JUNE_1, event("a"))
    load_bronze(inbox, bronze)
    os.utime(write_landing_file(inbox, JUNE_1, event("b")), (10**9, 10**9))
    assert load_bronze(inbox, bronze) == 2


def test_ingest_date_falls_back_to_modification_time_without_date_partition(
    bronze, inbox
):
    unpartitioned_file = write_landing_file(inbox, JUNE_1, event("a")).rename(
        f"{inbox}/events.json"
    )
    os.utime(unpartitioned_file, (0, at("06-03 00:30").timestamp()))
    write_landing_file(f"{inbox}/storefront=1", JUNE_2, event("b"))
    load_bronze(inbox, bronze)
    assert_same_rows(loaded(bronze), [("a", JUNE_3), ("b", JUNE_2)])


@pytest.mark.parametrize("source", ["", "  ", None])
def test_load_rejects_empty_source_path(bronze, source):
    with pytest.raises(ValueError, match="source folder"):
        load_bronze(source, bronze)
    assert not bronze.exists()


def test_load_rejects_table_written_with_different_checkpoint(bronze, inbox):
    write_landing_file(inbox, JUNE_1, event("a"))
    load_bronze(inbox, bronze)
    write_landing_file(inbox, JUNE_1, event("b"))
    with pytest.raises(ValueError, match="did not write"):
        load_bronze(inbox, replace(bronze, progress=f"{bronze.progress}-lost"))


def test_load_rejects_backfilled_table_to_avoid_duplicates(bronze, inbox):
    backfilled_file = write_landing_file(inbox, JUNE_1, event("a"))
    backfill_bronze(inbox, bronze, JUNE_1, JUNE_1)
    backfilled_file.unlink()
    with pytest.raises(ValueError, match="did not write"):
        load_bronze(inbox, bronze)


def test_scheduled_load_resumes_from_streaming_checkpoint(bronze, inbox):
    query = start_bronze_load(
        inbox, bronze, interval=timedelta(milliseconds=100), batch_bytes=1
    )
    with running([query]):
        for event_id in "ab":
            write_landing_file(inbox, JUNE_1, event(event_id))
        # Wait twice in case a poll was already in progress when the files landed.
        query.processAllAvailable()
        query.processAllAvailable()
        batch_sizes = [
            batch.numInputRows for batch in query.recentProgress if batch.numInputRows
        ]
    assert batch_sizes == [1, 1]
    write_landing_file(inbox, JUNE_2, event("c"))
    assert load_bronze(inbox, bronze) == 3


@pytest.mark.parametrize("new_process", [False, True])
def test_schema_evolution_adds_columns_without_reloading(
    spark, lake, bronze, inbox, new_process
):
    write_landing_file(inbox, JUNE_1, event("a", channel="mail", discount=1))
    load_bronze(inbox, bronze)
    old_files = data_files(bronze)
    if new_process:
        unregister_tables(lake)
    write_landing_file(inbox, JUNE_1, event("b", channel="ads", discount=2.5))
    load_bronze(inbox, bronze, MARKETING_SCHEMA)
    bronze_df = spark.table(bronze.full_name).select("event_id", "channel", "discount")
    assert_same_rows(to_tuples(bronze_df), [("a", None, None), ("b", "ads", 2.5)])
    assert old_files < data_files(bronze)


def test_backfill_overwrites_only_partitions_in_date_range(bronze, inbox):
    files = [
        write_landing_file(inbox, day, event("old")) for day in (JUNE_1, JUNE_2, JUNE_3)
    ]
    backfill_bronze(inbox, bronze, JUNE_1, JUNE_3)
    june_1_files = data_files(bronze, f"ingest_date={JUNE_1}")
    for file in files:
        file.unlink()
    write_landing_file(inbox, JUNE_2, event("new"))

    backfill_bronze(inbox, bronze, JUNE_2, date(2026, 6, 4))
    assert_same_rows(loaded(bronze), [("old", JUNE_1), ("new", JUNE_2)])
    assert data_files(bronze, f"ingest_date={JUNE_1}") == june_1_files


def test_read_landing_scans_only_requested_date_partitions(spark, inbox):
    expected_file = write_landing_file(inbox, JUNE_1, event("a"))
    _ = write_landing_file(inbox, JUNE_2, event("b"))
    files = read_landing(spark, inbox, [JUNE_1, JUNE_3]).inputFiles()
    assert [local_path(file) for file in files] == [expected_file]


def test_backfill_rejects_settings_that_would_cause_data_loss(bronze, inbox):
    write_landing_file(inbox, JUNE_1, event("a"))
    with pytest.raises(ValueError, match="holds no date"):
        backfill_bronze(inbox, bronze, JUNE_2, JUNE_1)
    with pytest.raises(FileNotFoundError):
        backfill_bronze(f"{inbox}-mistyped", bronze, JUNE_1, JUNE_1)
    await_queries(
        [start_append(parse_lines(stream_landing(bronze.spark, inbox)), bronze, None)]
    )
    with pytest.raises(ValueError, match="sink of a stream"):
        backfill_bronze(inbox, bronze, JUNE_1, JUNE_1)
    assert loaded(bronze) == [("a", JUNE_1)]


def test_compaction_preserves_all_lines_and_overwrites_previous_output(
    spark, inbox, tmp_path
):
    lines = ["", " \t", "é 🎁", "{cut", *[f"line {number:04}" for number in range(200)]]
    source_files = [write_landing_file(inbox, JUNE_1, *lines) for _ in range(5)]
    target = tmp_path / "compacted"
    for file_bytes, expected_count in ((4_000, 3), (1_000_000, 1)):
        report = compact_folder(spark, inbox, str(target), file_bytes)
        assert to_tuples(report.select("source_files", "output_files")) == [
            (5, expected_count)
        ]
        output_text = "".join(
            file.read_text() for file in target.glob(f"date={JUNE_1}/part-*")
        )
        assert Counter(output_text.splitlines()) == Counter(lines * 5)
    assert all(source.read_text().splitlines() == lines for source in source_files)


def test_compaction_fails_on_line_count_mismatch(spark, inbox, tmp_path, monkeypatch):
    original_write = compaction._write_files
    monkeypatch.setattr(
        compaction, "_write_files", lambda df, *args: original_write(df.limit(1), *args)
    )
    write_landing_file(inbox, JUNE_1, "a", "b")
    with pytest.raises(LineCountMismatch, match=str(JUNE_1)):
        compact_folder(spark, inbox, str(tmp_path / "compacted"))


@pytest.mark.parametrize("target", ["", "/inside", "/.."])
def test_compaction_rejects_target_overlapping_source(spark, inbox, target):
    write_landing_file(inbox, JUNE_1, "a")
    with pytest.raises(ValueError, match="apart from the source"):
        compact_folder(spark, inbox, inbox + target)


def test_rescues_exactly_the_values_dropped_on_load(spark):
    dropped_fields = {
        "amount": "12.5",
        "Country": " FR",
        'a"b': {"tags": ["é 🎁", '" ', 2.5]},
        "": False,
    }
    valid_event = event(7, amount=3, channel="mail", unset=None)
    lines = [
        json.dumps(event("a") | dropped_fields),
        json.dumps(valid_event),
        "",
        '{"cut": 1',
    ]
    rows = [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines)]
    rescued_df = extract_rescued_values(
        to_dataframe(spark, "landing_lines", rows), MARKETING_SCHEMA
    )
    assert [
        (line_no, field, text if json_type == "string" else json.loads(text))
        for _, line_no, field, json_type, text in to_tuples(rescued_df)
    ] == [(0, field, value) for field, value in dropped_fields.items()]


def test_decode_records_reports_first_matching_failure_reason(spark):
    expected_reasons = {
        "e30=": None,
        " e3\n0": None,
        "e30=\r\n": None,
        "e30!": "bad_base64",
        "e": "bad_base64",
        "/3t9": "bad_utf8",
        "": "not_json_object",
        "NQ==": "not_json_object",
    }
    records = [make_log_record(0, b"", data=data) for data in expected_reasons]
    decoded_df = decode_records(to_dataframe(spark, "log_records", records))
    assert dict(to_tuples(decoded_df.select("data", "reason"))) == expected_reasons


def test_lands_or_dead_letters_records_exactly_once_across_restarts(
    spark, lake, inbox, tmp_path
):
    landing_path = str(tmp_path / "landing")

    def run_log_landing():
        await_queries(
            start_log_landing(
                stream_log(spark, inbox), landing_path, lake, interval=None
            )
        )

    write_stream_file(
        inbox, "log_records", [make_log_record(1, b"{cut"), make_log_record(2, b"\xff")]
    )
    run_log_landing()
    assert not list((tmp_path / "landing").glob("date=*"))

    multiline_record = make_log_record(3, b'{"unknown":\r\n[1]}', batch_id=2)
    next_day_record = make_log_record(4, event("a"), batch_id=2, arrived_at=at("06-13"))
    write_stream_file(
        inbox,
        "log_records",
        [multiline_record, next_day_record, make_log_record(5, b"", batch_id=2)],
    )
    run_log_landing()
    restart_after_crash(lake)
    run_log_landing()

    lines = to_tuples(read_landing(spark, landing_path).select("ingest_date", "line"))
    assert [(day, json.loads(line)) for day, line in sorted(lines)] == [
        (date(2026, 6, 12), {"unknown": [1]}),
        (date(2026, 6, 13), event("a")),
    ]
    assert_same_rows(
        to_tuples(delivery_report(lake)), [(1, 2, 0, 2, 1, 2), (2, 3, 2, 1, 3, 5)]
    )
    dead_letter_df = (
        dead_letter_table(lake).read().select("sequence_number", "preview_hex")
    )
    assert_same_rows(to_tuples(dead_letter_df), [(1, "7B637574"), (2, "FF"), (5, "")])


def test_replay_emits_each_row_once_in_ingestion_order(spark, lake, monkeypatch):
    monkeypatch.setattr(replay, "EVENTS_PER_DELIVERY", 2)
    days = [1, 1, 1, 2, 9, 10, 11, 30]
    rows = [event(str(day), ingested_at=at(f"06-{day:02}")) for day in days]
    batches = []

    def collect_batch(batch_df, _batch_id):
        batches.append(sorted(int(row.event_id) for row in batch_df.collect()))

    for stream in replay.replay_events(to_dataframe(spark, "bronze_events", rows)):
        await_queries(
            [
                start_foreach_batch(
                    stream, collect_batch, lake.table("bronze", "unused"), interval=None
                )
            ]
        )
    assert batches == [[1, 1, 1, 2], [9, 10, 11], [30]]
