"""Tests for CLI job dispatch and exit codes."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.archives import (
    at,
    write_stream_file,
    event,
    write_landing_file,
    make_log_record,
    make_silver_event,
)
from tests.comparison import to_tuples
from tillwater.cli import main
from tillwater.plans.quality_medallion import quality_lake
from tillwater.plans.realtime_ingest import realtime_bronze_table
from tillwater.quality.enforcement import validated_silver_table
from tillwater.schema import ORDER
from tillwater.streaming.conversion import live_conversion


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tillwater.cli.build_session", lambda: spark)


@pytest.fixture
def in_lake(lake):
    return ["--root", lake.root, "--namespace", lake.namespace]


@pytest.fixture
def landed(inbox):
    write_landing_file(inbox, date(2026, 6, 1), event("a", channel="mail"))
    return ["--source", inbox]


def test_stale_data_returns_exit_code_3(landed, in_lake, capsys):
    assert main(["batch", *landed, *in_lake, "--checked-at", "2026-06-02"]) == 0
    assert "conversion" in capsys.readouterr().out
    threshold_args = ["--ok-hours", "1", "--warning-hours", "2"]
    assert (
        main(["freshness", *in_lake, "--checked-at", "2026-06-02", *threshold_args])
        == 3
    )


def test_invalid_config_returns_exit_code_2(landed, in_lake):
    assert main(["quality", "--source", "", *in_lake]) == 2
    assert main(["freshness", *in_lake]) == 2
    assert main(["query", "no_such_query", *landed]) == 2


def test_load_with_added_fields(lake, landed, in_lake):
    field_args = ["--add-fields", "channel string"]
    assert main(["load", *landed, *in_lake, "--table", "raw", *field_args]) == 0
    assert to_tuples(lake.table("bronze", "raw").read().select("channel")) == [
        ("mail",)
    ]


def test_compact_then_backfill_then_merge(lake, landed, in_lake, tmp_path):
    compacted_path = str(tmp_path / "compacted")
    bronze = lake.table("bronze", "raw")
    date_args = ["--first", "2026-06-01", "--last", "2026-06-01"]
    assert main(["compact", *landed, "--target", compacted_path]) == 0
    assert (
        main(
            [
                "backfill",
                "--source",
                compacted_path,
                *in_lake,
                "--table",
                "raw",
                *date_args,
            ]
        )
        == 0
    )
    assert (
        main(["merge", "--source", bronze.location, *in_lake, "--table", "clean"]) == 0
    )
    merged_df = lake.table("silver", "clean").read()
    assert to_tuples(merged_df.select("event_id", "change")) == [("a", "inserted")]


def test_jobs_interoperate_on_shared_tables(lake, inbox, landed, in_lake):
    bronze = lake.table("bronze", "events")
    silver = lake.table("silver", "events")
    corrected_file = write_landing_file(
        inbox, date(2026, 6, 2), event("b", user_id="u_2", country="ZZ")
    )
    assert main(["batch", *landed, *in_lake, "--checked-at", "2026-06-02"]) == 0
    corrected_file.write_text(corrected_file.read_text().replace("ZZ", "DE"))
    date_args = ["--first", "2026-06-02", "--last", "2026-06-02"]
    assert main(["backfill", *landed, *in_lake, *date_args]) == 0
    assert main(["merge", "--source", bronze.location, *in_lake, "--fold"]) == 0
    assert dict(to_tuples(silver.read().select("event_id", "country"))) == {
        "a": "FR",
        "b": "DE",
    }

    assert main(["live", "conversion", "--source", silver.location, *in_lake]) == 2
    assert main(["quality", *landed, *in_lake, "--rule", "german=country = 'DE'"]) == 0
    validated_path = validated_silver_table(quality_lake(lake)).location
    assert main(["live", "conversion", "--source", validated_path, *in_lake]) == 0
    assert to_tuples(live_conversion(lake).select("user_id")) == [("u_2",)]

    assert main(["erase", *in_lake, "--inactive-since", "2026-06-02"]) == 0
    assert to_tuples(silver.read().select("user_id")) == [("u_2",)]
    assert main(["recall", *in_lake, str(corrected_file)]) == 0
    assert bronze.read().isEmpty() and silver.read().isEmpty()


def test_long_report_is_stored_and_printed_without_truncation(
    lake, inbox, in_lake, capsys
):
    countries = [f"{n:080}" for n in range(250)]
    write_landing_file(
        inbox,
        date(2026, 6, 1),
        *[event(x, event_type=ORDER, country=x) for x in countries],
    )
    assert (
        main(["batch", "--source", inbox, *in_lake, "--checked-at", "2026-06-02"]) == 0
    )
    stdout = capsys.readouterr().out
    assert all(label in stdout for label in [*countries, "rows\tsilver\t250"])
    assert lake.table("reports", "batch").read().count() == len(stdout.splitlines()) - 1


def test_realtime(lake, inbox, in_lake, tmp_path):
    write_stream_file(inbox, "log_records", [make_log_record(1, event("a"))])
    pipeline_args = ["--source", inbox, "--landing", f"{tmp_path}/lines", *in_lake]
    assert main(["realtime", *pipeline_args]) == 0
    assert realtime_bronze_table(lake).read().count() == 1
    assert main(["latency", *in_lake]) == 0
    assert (
        main(
            [
                "dashboard",
                *pipeline_args,
                "--batch-bytes",
                "1",
                "--checked-at",
                "2026-06-02",
            ]
        )
        == 0
    )


def test_live(lake, inbox, in_lake):
    write_stream_file(inbox, "silver_history", [make_silver_event("a", at("06-01"))])
    assert main(["live", "conversion", "--source", inbox, *in_lake]) == 0
    assert to_tuples(live_conversion(lake).select("user_id", "nb_page_views")) == [
        ("u_1", 1)
    ]
