"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from tests.archives import sample_archive_path
from tillwater.analytics.journeys import attribute_orders
from tillwater.layers.silver import clean_events
from tillwater.quality.bronze_audit import duplicate_events
from tillwater.sources import archive
from tillwater.sources.landing import parse_lines
from tillwater.sources.log import decode_records


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def read(spark):
    return lambda read_table: read_table(spark, sample_archive_path("sf0.001"))


def get_operator_names(plan):
    """Return the operator names in a physical plan, from the scan upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_partial_deduplication_runs_before_single_shuffle(plan_of, read):
    operators = get_operator_names(plan_of(clean_events(read(archive.bronze_events))))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_attribution_avoids_expensive_joins(plan_of, read):
    operators = get_operator_names(
        plan_of(attribute_orders(read(archive.silver_history)))
    )
    assert {"SortMergeJoin", "BroadcastNestedLoopJoin", "CartesianProduct"}.isdisjoint(
        operators
    )


def test_duplicate_audit_scans_once_without_joins_or_windows(plan_of, read):
    operators = get_operator_names(
        plan_of(duplicate_events(read(archive.bronze_events)))
    )
    assert operators.count("Scan") == 1
    assert not [op for op in operators if "Join" in op or "Window" in op]


def test_ingest_avoids_python_udfs_and_shuffles(plan_of, read):
    lines = read(archive.landing_lines).withColumnRenamed("landed_at", "ingest_date")
    for df in (parse_lines(lines), decode_records(read(archive.log_records))):
        assert not re.search(
            "Python|Arrow|Exchange", " ".join(get_operator_names(plan_of(df)))
        )
