"""Tests for lake maintenance jobs: file recall, erasure, rule changes and live refreshes."""

import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index

from tests.archives import at, event, write_landing_file
from tests.cases import create_test_lake
from tests.comparison import assert_same_rows, to_tuples
from tests.failures import data_files
from tillwater.ingest.bronze import load_bronze
from tillwater.ingest.recalls import only_recalled, record_recall, without_recalled
from tillwater.plans import file_recall
from tillwater.schema import ORDER
from tillwater.storage.lake import Table

JUNE_1 = date(2026, 6, 1)
JUNE_2 = date(2026, 6, 2)
EARLIER_DATE = "2026-05-31"


def order(event_id, amount, **overrides):
    return event(event_id, event_type=ORDER, amount=amount, **overrides)


def test_load_skips_file_recalled_before_ingestion(spark, lake, inbox):
    bronze = lake.table("bronze", "events")
    write_landing_file(inbox, JUNE_1, event("loaded"))
    load_bronze(inbox, bronze)
    recalled_file = write_landing_file(inbox, JUNE_2, event("recalled"))
    write_landing_file(inbox, date(2026, 6, 3), event("later"))
    file_recall.recall_files(
        spark.createDataFrame([(recalled_file.as_uri(),)], "source_file string"), lake
    )
    load_bronze(inbox, bronze)
    assert_same_rows(
        to_tuples(bronze.read().select("event_id")), [("loaded",), ("later",)]
    )


def test_load_coalesces_small_files_and_preserves_lineage(spark, lake, inbox):
    bronze = lake.table("bronze", "events")
    expected = [
        (f"e{n}", write_landing_file(inbox, JUNE_1, event(f"e{n}")).name)
        for n in range(200)
    ]
    assert load_bronze(inbox, bronze) == 200
    assert len(data_files(bronze)) <= spark.sparkContext.defaultParallelism + 1
    lineage_df = bronze.read().select(
        "event_id", substring_index("source_file", "/", -1)
    )
    assert_same_rows(to_tuples(lineage_df), expected)
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_filters_recalled_rows_without_shuffle(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    bronze = create_test_lake(session, tmp_path).table("bronze", "events")
    recall_list = [("file:///a%20b",), ("file:/c+d",)]
    retained_rows = [("file:/a+b",), (None,)]
    recalled_rows = [("file:/a b",), ("file:/a%20b",), ("file:///c%2Bd",)]
    record_recall(session.createDataFrame(recall_list, "source_file string"), bronze)
    df = session.createDataFrame(recalled_rows + retained_rows, "source_file string")
    for filter_fn, expected in (
        (only_recalled, recalled_rows),
        (without_recalled, retained_rows),
    ):
        filtered_df = filter_fn(df, bronze)
        filtered_df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert_same_rows(to_tuples(filtered_df), expected)
