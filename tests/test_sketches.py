"""Compare sketch estimates to exact results on edge cases and key counts above sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest

from tests.archives import (
    at,
    generate_edge_case_tables,
    event,
    make_silver_event,
    write_archive,
)
from tests.comparison import to_tuples
from tillwater.analytics import sketches
from tillwater.schema import ORDER, VIEW


def crowded_tables():
    rng = Random(11)

    def generate_fields():
        return {
            "event_type": rng.choice((VIEW, VIEW, VIEW, ORDER)),
            "user_id": rng.choice(("", *[f"u_{rng.randrange(60_000)}"] * 9)),
            "session_id": f"s_{int(rng.paretovariate(0.2))}",
            "product_id": f"p_{int(rng.paretovariate(1.1))}",
            "amount": round(rng.lognormvariate(4, 1), 2),
        }

    days = [at("03-28") + timedelta(days=day) for day in range(7)]
    rows = [generate_fields() for _ in range(120_000)]
    return {
        "silver_history": [
            make_silver_event(str(index), rng.choice(days), **row)
            for index, row in enumerate(rows)
        ],
        # Sketch error is highest when frequent values precede all the rare ones.
        "bronze_events": [
            event("e", **row)
            for row in sorted(rows, key=lambda row: len(row["session_id"]))
        ],
    }


@pytest.fixture(scope="module", params=["awkward", "crowded", "empty"])
def archive(request, tmp_path_factory):
    builders = {
        "awkward": lambda: generate_edge_case_tables(seed=3),
        "crowded": crowded_tables,
        "empty": dict,
    }
    tables = defaultdict(list, builders[request.param]())
    return write_archive(tmp_path_factory.mktemp(request.param), tables), tables


@pytest.fixture
def spark(spark, monkeypatch):
    """Return a session that splits small files across tasks to exercise both sketch merge stages."""
    monkeypatch.setattr(sketches, "_TASKS_PER_GROUP", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    return session


def test_active_user_estimates_are_within_five_percent(spark, archive):
    data_dir, tables = archive
    users = defaultdict(list)
    for row in tables["silver_history"]:
        day = row["event_ts"].date()
        week_start = day - timedelta(days=day.weekday())
        month_start = day.replace(day=1)
        for period in (
            ("day", day),
            ("week", week_start),
            ("month", month_start),
            ("all", None),
        ):
            users[*period, row["country"]].append(row["user_id"])

    estimates = to_tuples(sketches.approx_active_users(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(users.keys())
    for *key, event_count, estimate in estimates:
        assert event_count == len(users[*key])
        assert estimate == pytest.approx(len(set(users[*key])), rel=0.05)


def test_basket_quantiles_are_observed_amounts_within_rank_tolerance(spark, archive):
    data_dir, tables = archive
    amounts = defaultdict(list)
    for row in tables["silver_history"]:
        if row["event_type"] == ORDER and row["amount"] is not None:
            amounts[row["country"], row["device_type"]].append(row["amount"])

    estimates = to_tuples(sketches.approx_basket_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(amounts.keys())
    for country, device, order_count, *quantiles in estimates:
        ranked = sorted(amounts[country, device])
        tolerance = 0.01 * order_count + 1
        assert order_count == len(ranked) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            first = bisect_left(ranked, quantile) + 1
            last = bisect_right(ranked, quantile)
            assert (
                first <= last
                and first - tolerance <= probability * order_count <= last + tolerance
            )


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, archive
):
    data_dir, tables = archive
    estimates = to_tuples(sketches.approx_heavy_hitters(spark, data_dir))
    for field in sketches.TRAFFIC_FIELDS:
        counts = Counter(
            row[field] for row in tables["bronze_events"] if row[field] is not None
        )
        total = counts.total()
        detected = {value: rest for name, value, *rest in estimates if name == field}
        assert {
            value for value, count in counts.items() if count >= total / 1000
        } <= set(detected)
        for value, (estimate, total_rows) in detected.items():
            assert total_rows == total
            assert abs(estimate - counts[value]) <= total / 2000 <= counts[value]


def test_audience_overlap_error_is_within_five_percent_of_union_size(spark, archive):
    data_dir, tables = archive
    viewers = defaultdict(list)
    for row in tables["silver_history"]:
        if row["event_type"] == VIEW and row["product_id"] is not None:
            viewers[row["product_id"]].append(row["user_id"])
    top_products = sorted(
        viewers, key=lambda product: (-len(viewers[product]), product)
    )[:50]
    audiences = {product: set(viewers[product]) for product in top_products}

    estimates = to_tuples(sketches.approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(top_products), 2)
    )
    for product_a, product_b, approx_union, approx_overlap in estimates:
        overlap = len(audiences[product_a] & audiences[product_b])
        union = len(audiences[product_a]) + len(audiences[product_b]) - overlap
        assert 0 <= approx_overlap <= approx_union
        assert (approx_union, approx_overlap) == pytest.approx(
            (union, overlap), abs=0.05 * union
        )
