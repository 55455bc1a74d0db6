"""Tests comparing operators to brute-force references on data with hot keys, nulls and ties."""

import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise, permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.archives import at
from tests.comparison import assert_same_rows, to_tuples
from tillwater.operators import cooccurrence, top_scores
from tillwater.operators.cooccurrence import (
    find_frequent_itemsets,
    top_cooccurring_items,
)
from tillwater.operators.graphs import (
    connected_components,
    page_rank,
    propagate,
    salt_edges,
)
from tillwater.operators.joins import join_aggregate, join_null_safe
from tillwater.operators.lookback import add_lookback_metrics
from tillwater.operators.ordered import (
    MIN_CHUNK_ROWS_SETTING,
    MaxSoFar,
    MinFromHere,
    Next,
    Previous,
    SumSoFar,
    Total,
    add_window_measures,
)
from tillwater.operators.quantiles import compute_medians, nearest_rank, values_at_ranks
from tillwater.operators.ranking import first_per_key
from tillwater.operators.top_scores import top_unseen_targets
from tillwater.storage.scratch import cached, materialize

KEYS = ("hot", "hot", "hot", None, None, "", "a", "b")


def create_session(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_keyed_rows(count):
    rng = Random(count)
    values = [None, None, *range(-5, 6)]
    return [(rng.choice(KEYS), index, rng.choice(values)) for index in range(count)]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def aggregate_non_null(agg_fn, values):
    non_null_values = [value for value in values if value is not None]
    return agg_fn(non_null_values) if non_null_values else None


@pytest.mark.parametrize("keys", [["key"], []], ids=["per_key", "whole_table"])
@pytest.mark.parametrize("chunk_rows", [1, 40, 10_000])
def test_window_measures_are_independent_of_chunk_size(spark, keys, chunk_rows):
    settings = {MIN_CHUNK_ROWS_SETTING: chunk_rows, "spark.sql.shuffle.partitions": 16}
    rows = make_keyed_rows(400)
    df = create_session(spark, settings).createDataFrame(
        rows, "key string, at int, value long"
    )
    measures = (Previous, Next, SumSoFar, MaxSoFar, MinFromHere, Total)
    result_df = add_window_measures(
        df, keys, ["at"], **{measure.__name__: measure("value") for measure in measures}
    )

    expected = []
    for group in group_by_key(rows).values() if keys else [rows]:
        values = [value for *_, value in group]
        for index, row in enumerate(group):
            prefix = values[: index + 1]
            lag_and_lead = [None, *values][index], [*values, None][index + 1]
            running_sum_and_max = aggregate_non_null(sum, prefix), aggregate_non_null(
                max, prefix
            )
            suffix_min_and_total = aggregate_non_null(
                min, values[index:]
            ), aggregate_non_null(sum, values)
            expected.append(
                (*row, *lag_and_lead, *running_sum_and_max, *suffix_min_and_total)
            )
    assert_same_rows(to_tuples(result_df), expected)


def test_window_measures_split_hot_key_across_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = create_session(spark, settings).range(30_000).withColumn("key", key)
    numbered_df = add_window_measures(df, ["key"], ["id"], place=SumSoFar(lit(1)))
    result_rows = to_tuples(numbered_df.select("key", "place", spark_partition_id()))
    assert (
        max(Counter(partition_id for *_, partition_id in result_rows).values()) < 5_000
    )
    assert sorted(
        row_number for key, row_number, _ in result_rows if key == -1
    ) == list(range(1, 10_001))


def test_lookback_includes_ties_and_excludes_window_start(spark):
    rng = Random(3)
    window_duration = timedelta(seconds=10)
    rows = [
        (
            key,
            f"e_{index:03}",
            at("06-01") + timedelta(seconds=rng.randrange(90)),
            value,
        )
        for key, index, value in make_keyed_rows(300)
    ]
    result_df = add_lookback_metrics(
        spark.createDataFrame(
            rows, "key string, event_id string, event_ts timestamp, value long"
        ),
        ["key"],
        window_duration,
        looks=col("value") >= 0,
        counts=col("value") <= 2,
        sums={"total": col("value")},
        latest={"last_id": col("event_id")},
    )

    expected = []
    for group in group_by_key(row for row in rows if row[3] is not None).values():
        for row in (row for row in group if row[3] >= 0):
            window_rows = [
                (event_ts, event_id, value)
                for _, event_id, event_ts, value in group
                if value <= 2 and row[2] - window_duration < event_ts <= row[2]
            ]
            last_id = max(window_rows)[1] if window_rows else None
            expected.append((*row, sum(value for *_, value in window_rows), last_id))
    assert_same_rows(to_tuples(result_df), expected)


def test_medians_and_ranks_are_exact(spark):
    rows = [*make_keyed_rows(301), ("pair", 0, 1), ("pair", 1, 4), ("unknown", 0, None)]
    df = spark.createDataFrame(rows, "key string, at int, value long")
    groups = {
        key: sorted(value for *_, value in group)
        for key, group in group_by_key(
            row for row in rows if row[2] is not None
        ).items()
    }
    assert_same_rows(
        to_tuples(compute_medians(df, ["key"], "value").select("key", "median")),
        [(key, float(statistics.median(values))) for key, values in groups.items()],
    )
    quantile = Fraction(9, 10)
    assert_same_rows(
        to_tuples(values_at_ranks(df, ["key"], "value", high=nearest_rank(quantile))),
        [
            (key, len(values), values[math.ceil(quantile * len(values)) - 1])
            for key, values in groups.items()
        ],
    )


def test_first_per_key_puts_nulls_last_and_keeps_the_null_key(spark):
    rows = [
        ("a", None, 1),
        ("a", 2, None),
        ("a", 2, 9),
        (None, None, None),
        (None, None, 3),
    ]
    df = spark.createDataFrame(rows, "key string, first int, second int")
    result_df = first_per_key(df, ["key"], ["first", "second"])
    assert_same_rows(to_tuples(result_df), [("a", 2, 9), (None, None, 3)])


def test_null_keys_match_in_a_null_safe_join(spark):
    left_df = spark.createDataFrame(
        [(None, 1), ("", 2), ("a", 3)], "key string, left int"
    )
    right_df = spark.createDataFrame([(None, 4), ("", 5)], "key string, right int")
    joined_df = join_null_safe(left_df, right_df, ["key"], "left")
    assert_same_rows(to_tuples(joined_df), [(None, 1, 4), ("", 2, 5), ("a", 3, None)])


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = create_session(spark, settings).range(0, 90_000, 1, 8).withColumn("key", key)
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def baskets(monkeypatch):
    """Return baskets, about half of which exceed the size threshold for pair enumeration."""
    monkeypatch.setattr(cooccurrence, "SMALL_BASKET", 5)
    rng = Random(5)
    items = ["", '"', "é", "～", "🎁", *"abcdefghi"]
    return [sorted(rng.sample(items, rng.randint(1, 10))) for _ in range(30)]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket int, item string")


def test_cooccurrence_counts_are_exact_for_large_baskets(spark, baskets):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    frequent_pairs = [
        (item, -count, other)
        for (item, other), count in pair_counts.items()
        if count >= 6
    ]
    expected = [
        (item, other, -neg_count, rank)
        for group in group_by_key(sorted(frequent_pairs)).values()
        for rank, (item, neg_count, other) in enumerate(group[:3], start=1)
    ]
    assert_same_rows(
        to_tuples(
            top_cooccurring_items(make_basket_items_df(spark, baskets), 3, at_least=6)
        ),
        expected,
    )


def test_frequent_itemset_counts_are_exact_for_large_baskets(spark, baskets):
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= 4
    ]
    assert {len(itemset) for itemset, _ in expected} == {2, 3, 4}
    assert_same_rows(
        to_tuples(
            find_frequent_itemsets(make_basket_items_df(spark, baskets), 4, at_least=4)
        ),
        expected,
    )


def test_pairs_absent_from_large_baskets_bypass_tiled_counting(spark, monkeypatch):
    def stub_tile_counter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return iter([])

    monkeypatch.setattr(cooccurrence, "SMALL_BASKET", 2)
    monkeypatch.setattr(
        cooccurrence, "_tile_counter", lambda *_, **__: stub_tile_counter
    )
    untiled_df = top_cooccurring_items(
        make_basket_items_df(spark, ["abc", "ab", "ax", "xy"]), 5, at_least=1
    )
    assert {item + other for item, other, *_ in to_tuples(untiled_df)} == {
        "ax",
        "xa",
        "xy",
        "yx",
    }


@pytest.mark.parametrize("depth", [1, 8, 32])
def test_top_unseen_targets_match_brute_force_ranking(spark, depth):
    rng = Random(3)
    edges = [
        (a, b, rng.random() ** 9) for a in range(70) for b in rng.sample(range(70), 60)
    ]
    interests = [
        (user, source, rng.random())
        for user, size in enumerate([1, 2, 3, 5, 8] * 4 + [40, 68, 70])
        for source in rng.sample(range(70), size)
    ]
    scores = Counter()
    for user, source, interest in interests:
        scores.update(
            {(user, b): interest * weight for a, b, weight in edges if a == source}
        )
    seen = {(user, source) for user, source, _ in interests}
    ranking = sorted(
        (a, -score, b) for (a, b), score in scores.items() if (a, b) not in seen
    )
    expected = [
        (user, target, -neg_score, rank)
        for group in group_by_key(ranking).values()
        for rank, (user, neg_score, target) in enumerate(group[:4], start=1)
    ]
    result_df = top_unseen_targets(
        spark.createDataFrame(interests, "chooser int, source int, interest double"),
        spark.createDataFrame(edges, "source int, target int, strength double"),
        count=4,
        depth=depth,
    )
    assert_same_rows(to_tuples(result_df), expected)


def test_top_unseen_targets_prunes_candidates_before_materializing(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(top_scores, "materialize", spy_materialize)
    interests_df = spark.range(200).selectExpr(
        "id AS chooser", "0L AS source", "1D AS interest"
    )
    edges_df = spark.range(1, 101).selectExpr(
        "0L AS source", "id AS target", "1 / id AS strength"
    )
    result_df = top_unseen_targets(interests_df, edges_df, count=2)
    assert_same_rows(
        to_tuples(result_df), [(a, b, 1 / b, b) for a in range(200) for b in (1, 2)]
    )
    assert max(df.count() for df in materialized_dfs) <= 400


def test_top_unseen_targets_are_exact_for_ties_and_users_exceeding_block_size(
    spark, monkeypatch
):
    monkeypatch.setattr(top_scores, "MOST_SOURCES", 20)
    monkeypatch.setattr(top_scores, "BLOCK_LINKS", 256)
    rng = Random(5)
    items = ["", "é", *map(str, range(58))]
    pairs = [(a, b) for a in items[5:] for b in rng.sample(items, 40)]
    edges = [(a, b, 0.5 ** rng.randrange(9)) for a, b in pairs]
    interests = [
        (user, source, float(rng.randint(1, 2)))
        for user, size in enumerate([1, 2, 3, 5, 18] * 6 + [30, 59, 60])
        for source in rng.sample(items, size)
    ]
    interests.append((-1, "unlinked", 1.0))
    scores = Counter()
    for user, source, interest in interests:
        scores.update(
            {(user, b): interest * weight for a, b, weight in edges if a == source}
        )
    seen = {(user, source) for user, source, _ in interests}
    ranking = sorted(
        (a, -score, b) for (a, b), score in scores.items() if (a, b) not in seen
    )
    expected = [
        (user, target, -neg_score, rank)
        for group in group_by_key(ranking).values()
        for rank, (user, neg_score, target) in enumerate(group[:3], start=1)
    ]
    result_df = top_unseen_targets(
        spark.createDataFrame(interests, "chooser int, source string, interest double"),
        spark.createDataFrame(edges, "source string, target string, strength double"),
        count=3,
        depth=16,
    )
    assert_same_rows(to_tuples(result_df), expected)


def test_salting_splits_hub_edges_across_partitions(spark):
    session = create_session(spark, {"spark.sql.shuffle.partitions": 8})
    source = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    edges_df = (
        session.range(900)
        .select(source, "id", lit(0.5))
        .toDF("source", "target", "share")
    )
    with cached(salt_edges(edges_df)[0]) as salted_df:
        partition_counts_df = (
            salted_df.where("source = -1").groupBy(spark_partition_id()).count()
        )
        assert max(count for _, count in to_tuples(partition_counts_df)) < 150
    result_df = propagate(
        session.createDataFrame([(-1, 1.0)], "node long, value double"), edges_df, 1
    )
    assert_same_rows(to_tuples(result_df), [(node, 0.5) for node in range(0, 900, 3)])


def test_connected_components_handles_long_chain_hub_and_self_loop(spark):
    chain = Random(7).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *[(250, spoke) for spoke in range(200, 240)],
        (300, 300),
        (250, 200),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [(node, 0) for node in range(1, 100)]
    expected += [(node, 200) for node in (*range(201, 240), 250)]
    assert_same_rows(to_tuples(components_df), expected)


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 1, 1), (2, 3, 5), (4, 0, 1)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(5, 1 / 5)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )

    edges_df = spark.createDataFrame(edges, "source int, target int, weight long")
    ranks_df = page_rank(edges_df, iterations=7, damping=0.85)
    assert_same_rows(
        to_tuples(ranks_df.select("node", "in_weight", "out_weight", "score")),
        [
            (n, int(weights[:, n].sum()), int(weights[n].sum()), float(scores[n]))
            for n in range(5)
        ],
    )


def test_propagate_runs_exact_number_of_steps(spark):
    cycle_edges = [(node, (node + 1) % 4, 0.5) for node in range(4)]
    edges_df = spark.createDataFrame(
        cycle_edges, "source int, target int, share double"
    )
    initial_df = spark.createDataFrame([(0, 1.0)], "node int, value double")
    assert to_tuples(propagate(initial_df, edges_df, steps=7)) == [(3, 0.5**7)]
