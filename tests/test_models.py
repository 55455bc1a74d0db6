"""Tests for model accuracy on a time-based holdout and invariants that hold for any input."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from tests.archives import (
    to_dataframe,
    at,
    generate_edge_case_tables,
    sample_archive_path,
    make_silver_event,
    write_archive,
)
from tests.cases import concurrent_cases
from tests.comparison import assert_same_rows, to_tuples
from tillwater.models.anomalies import session_anomaly_scores
from tillwater.models.forecast import (
    HALF_LIFE_DAYS,
    forecast_orders,
    order_volume_forecast,
)
from tillwater.models.holdout import CUTOFF, HORIZON
from tillwater.models.imputation import impute_amounts, order_amount_imputation
from tillwater.models.propensity import purchase_propensity
from tillwater.models.recommendations import product_recommendations, recommend
from tillwater.models.segments import user_segments
from tillwater.queries import archive_queries
from tillwater.schema import CART, EVENT_TYPES, ORDER, VIEW

MODELS = {
    name: query
    for name, query in archive_queries().items()
    if ".models." in query.__module__
}
EDGE_CASE_ROWS = generate_edge_case_tables(seed=4)["silver_history"]
PRE_CUTOFF_ROWS = [row for row in EDGE_CASE_ROWS if row["event_ts"] < CUTOFF]


@pytest.fixture(scope="module")
def sample():
    return sample_archive_path("sf0.1")


@pytest.fixture(scope="module")
def sample_events(sample):
    return pd.read_parquet(f"{sample}/silver_history.parquet")


@pytest.fixture
def archive_of(tmp_path_factory):
    return lambda rows: write_archive(
        tmp_path_factory.mktemp("archive"), {"silver_history": rows}
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


@concurrent_cases(MODELS)
def test_models_handle_empty_and_single_event_input(name, spark, folder):
    assert MODELS[name](spark, write_archive(folder / "none", {})).isEmpty()
    tables = {"silver_history": [make_silver_event("a", at("03-01"), event_type=ORDER)]}
    assert (
        len(to_tuples(MODELS[name](spark, write_archive(folder / "one", tables))))
        <= HORIZON.days
    )


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, sample):
    users = to_pandas(purchase_propensity(spark, sample))
    num_buyers = users.ordered.sum()
    num_non_buyers = (~users.ordered).sum()
    auc = (
        users.score.rank()[users.ordered].mean() - (num_buyers + 1) / 2
    ) / num_non_buyers
    assert auc >= 0.72
    assert users.score.mean() == pytest.approx(users.ordered.mean(), abs=0.05)


def test_propensity_scores_all_known_users_without_data_leakage(spark, archive_of):
    scores = to_tuples(purchase_propensity(spark, archive_of(EDGE_CASE_ROWS)))
    pre_cutoff_scores = to_tuples(
        purchase_propensity(spark, archive_of(PRE_CUTOFF_ROWS))
    )
    buyers = {
        row["user_id"]
        for row in EDGE_CASE_ROWS
        if row["event_type"] == ORDER and CUTOFF <= row["event_ts"] < CUTOFF + HORIZON
    }
    assert {user for user, *_ in scores} == {row["user_id"] for row in PRE_CUTOFF_ROWS}
    assert all(0 <= score <= 1 for _, score, _ in scores)
    assert_same_rows(
        scores, [(user, score, user in buyers) for user, score, _ in pre_cutoff_scores]
    )


def test_recommendation_hit_rate_beats_popularity_baseline(
    spark, sample, sample_events
):
    events = sample_events.dropna(subset="product_id")
    training = events[events.event_ts < CUTOFF]
    holdout = events[events.event_ts >= CUTOFF]
    seen, relevant = (
        split.groupby("user_id").product_id.agg(set) for split in (training, holdout)
    )
    user_counts = training.groupby("product_id").user_id.nunique()
    popular_products = sorted(
        user_counts.index, key=lambda product: (-user_counts[product], product)
    )
    recommendations = (
        to_pandas(product_recommendations(spark, sample))
        .groupby("user_id")
        .product_id.agg(set)
    )

    hits = baseline_hits = 0
    for user in relevant.index.intersection(seen.index):
        unseen = (product for product in popular_products if product not in seen[user])
        hits += not relevant[user].isdisjoint(recommendations[user])
        baseline_hits += not relevant[user].isdisjoint(islice(unseen, 10))
    assert hits >= 1.5 * baseline_hits > 0


@pytest.mark.parametrize("count", [10, 40])
def test_recommends_full_list_of_unseen_products_per_user(spark, count):
    seen = defaultdict(set)
    recommendations = defaultdict(list)
    for row in (row for row in EDGE_CASE_ROWS if row["product_id"] is not None):
        seen[row["user_id"]].add(row["product_id"])
    catalog = set().union(*seen.values())
    silver_df = to_dataframe(spark, "silver_history", EDGE_CASE_ROWS)
    for user, *entry in sorted(to_tuples(recommend(silver_df, count))):
        recommendations[user].append(entry)

    assert recommendations.keys() == seen.keys()
    for user, entries in recommendations.items():
        ranks, products, scores = map(list, zip(*entries, strict=True))
        unseen = catalog - seen[user]
        assert ranks == list(range(1, min(count, len(unseen)) + 1))
        assert len(set(products) & unseen) == len(products)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_five_segments_explain_most_of_the_variance(spark, scale):
    users = to_pandas(user_segments(spark, sample_archive_path(scale)))
    features = np.log1p(users[["views", "carts", "orders"]])
    centroids = features.groupby(users.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(users)), users.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((features - features.mean()) ** 2).sum().sum()
    )


def test_users_with_equal_counts_share_a_segment(spark, archive_of):
    users = to_tuples(user_segments(spark, archive_of(EDGE_CASE_ROWS)))
    counts = Counter((row["user_id"], row["event_type"]) for row in EDGE_CASE_ROWS)
    assert_same_rows(
        [row[:4] for row in users],
        {
            (user, *(counts[user, event_type] for event_type in EVENT_TYPES))
            for user, _ in counts
        },
    )
    assert len({row[1:] for row in users}) == len({row[1:4] for row in users})


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    forecast = to_pandas(order_volume_forecast(spark, sample))
    total_abs_error = (forecast.forecast_orders - forecast.actual_orders).abs().sum()
    assert (
        total_abs_error
        <= 0.95 * (forecast.naive_orders - forecast.actual_orders).abs().sum()
    )


def test_forecast_reproduces_weekly_seasonality_without_data_leakage(spark):
    def make_orders(offset, count, country):
        event_ts = CUTOFF + timedelta(days=offset)
        return [
            make_silver_event("e", event_ts, event_type=ORDER, country=country)
        ] * count

    rows = [
        row
        for offset in range(-21, 0)
        for row in make_orders(offset, offset % 7 + 1, None)
    ]
    rows += [
        *make_orders(8, 50, None),
        *make_orders(0, 1, "new"),
        *make_orders(-20_000, 1, "long ago"),
    ]
    forecast_df = forecast_orders(
        to_dataframe(spark, "silver_history", rows), CUTOFF.date()
    )
    expected = []
    for offset in range(HORIZON.days):
        day = CUTOFF.date() + timedelta(days=offset)
        seasonal_count = offset % 7 + 1
        expected.append(
            (None, day, float(seasonal_count), seasonal_count, 50 if offset == 8 else 0)
        )
        expected.append(("long ago", day, 0.0, 0, 0))
    assert_same_rows(to_tuples(forecast_df), expected)


def test_forecast_applies_exponential_decay_to_older_orders(spark):
    rows = [
        make_silver_event(
            "e", CUTOFF - timedelta(days=age), event_type=ORDER, country=country
        )
        for country, age in (("recent", 1), ("old", 1 + 5 * HALF_LIFE_DAYS))
    ]
    forecast_df = forecast_orders(
        to_dataframe(spark, "silver_history", rows), CUTOFF.date()
    )
    totals = dict(to_tuples(forecast_df.groupBy("country").sum("forecast_orders")))
    assert totals["recent"] > 0 and totals["old"] == pytest.approx(
        totals["recent"] / 32
    )


def test_imputation_halves_error_of_global_median_baseline(
    spark, sample, sample_events
):
    training = sample_events.query(
        "event_type == @ORDER and amount > 0 and event_ts < @CUTOFF"
    )
    holdout = to_pandas(order_amount_imputation(spark, sample)).query(
        "role == 'holdout'"
    )
    median_abs_error = (holdout.predicted_amount - holdout.amount).abs().median()
    assert (
        median_abs_error
        <= 0.5 * (training.amount.median() - holdout.amount).abs().median()
    )


def test_imputation_handles_outliers_and_unknown_products(spark):
    def make_order(event_id, day, amount, product="p_1"):
        return make_silver_event(
            event_id, at(day), event_type=ORDER, amount=amount, product_id=product
        )

    training_rows = [make_order("a", "03-01", 20.0), make_order("b", "03-01", 2000.0)]
    training_rows += [
        make_order("c", "03-01", 50.0, "p_2"),
        make_order("d", "03-01", 60.0, None),
    ]
    scoring_rows = [make_order("e", "03-01", 0.0), make_order("f", "05-01", None, None)]
    scoring_rows.append(make_order("g", "04-20", 7.0, "unseen"))
    silver_df = to_dataframe(spark, "silver_history", training_rows + scoring_rows)
    assert_same_rows(
        to_tuples(impute_amounts(silver_df, CUTOFF)),
        [
            ("e", "missing", 0.0, 20.0),
            ("f", "missing", None, 50.0),
            ("g", "holdout", 7.0, 50.0),
        ],
    )
    untrained_df = impute_amounts(
        to_dataframe(spark, "silver_history", scoring_rows), CUTOFF
    )
    assert to_tuples(untrained_df.select("predicted_amount")) == [(None,)] * 3


def test_flags_crawler_and_card_testing_sessions_as_anomalies(spark, archive_of):
    def make_session(user, event_types, gap_seconds):
        return [
            make_silver_event(
                f"{user} {n}",
                at("03-01") + timedelta(seconds=n * gap_seconds),
                user_id=user,
            )
            | {"event_type": event_type, "product_id": f"p_{n}", "amount": 30.0}
            for n, event_type in enumerate(event_types)
        ]

    rows = make_session("crawler", [VIEW] * 200, gap_seconds=1) + make_session(
        "tester", [ORDER] * 9, gap_seconds=20
    )
    for i in range(400):
        event_types = [VIEW] * (i % 7 + 1) + [CART, ORDER][: i % 3]
        rows += make_session(f"shopper_{i}", event_types, gap_seconds=30 + i)
    scores_df = session_anomaly_scores(spark, archive_of(rows)).orderBy(
        desc("anomaly_score")
    )
    ranked = to_tuples(scores_df.select("user_id", "needs_review"))
    assert set(ranked[:2]) == {("crawler", True), ("tester", True)}
    assert sum(flagged for _, flagged in ranked) <= 0.01 * len(ranked)


def test_every_session_gets_a_finite_score(spark, archive_of):
    scores_df = session_anomaly_scores(spark, archive_of(EDGE_CASE_ROWS))
    sessions = {(row["user_id"], row["session_id"]) for row in EDGE_CASE_ROWS}
    assert_same_rows(
        to_tuples(scores_df.select("user_id", "session_id")),
        [(user, session) for user, session in sessions if session is not None],
    )
    assert all(
        0 <= score < math.inf
        for (score,) in to_tuples(scores_df.select("anomaly_score"))
    )
