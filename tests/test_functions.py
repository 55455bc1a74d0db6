"""Tests for the timestamp, money and JSON functions. All malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.archives import NON_OBJECT_LINES, MICROSECOND, at
from tests.comparison import to_tuples
from tillwater.functions.json import (
    explode_members,
    is_json_object,
    json_members,
    with_json_fields,
    with_member,
)
from tillwater.functions.numbers import (
    add_subtotals,
    subtotal_to_double,
    money,
    money_sum,
    rounded_ratio,
    money_subtotal,
    integer_divide,
)
from tillwater.functions.text import is_blank
from tillwater.functions.time import (
    HOUR,
    floor_timestamp,
    parse_timestamp,
    utc_date,
    week_start,
)
from tillwater.schema import event_subschema

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
TEXTS = st.text(' "\\{}[],:a5é🎁\n', max_size=6)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e9, 1e9) | TEXTS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(TEXTS, inner, max_size=3),
    max_leaves=5,
)
OBJECTS = st.lists(st.dictionaries(TEXTS, VALUES, max_size=4), min_size=10, max_size=20)


def evaluate(spark, expression, values, value_type="string"):
    """Load the values into a `value` column, evaluate the expression and collect the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [result for (result,) in to_tuples(df.select(expression))]


def test_timestamps_without_offset_default_to_utc(spark):
    expected = {
        "2026-06-19T22:58:48.123456+00:00": at("06-19 22:58:48.123456"),
        "2026-06-19T22:58:48.1234569Z": at("06-19 22:58:48.123456"),
        "2026-06-19T22:58:48-03:30": at("06-20 02:28:48"),
        "2026-06-19 22:58:48": at("06-19 22:58:48"),
        " \t2026-06-19T22:58:48Z\n": at("06-19 22:58:48"),
        "2026-06-19": at("06-19"),
    }
    assert evaluate(spark, parse_timestamp("value"), expected) == list(
        expected.values()
    )


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "today",
        "2026-02-30",
        "2026-06-19T25:00:00Z",
        "19/06/2026",
        "123456",
    ]
    assert evaluate(spark, parse_timestamp("value"), texts) == [None] * len(texts)


def test_timestamp_truncation_uses_utc_including_before_epoch(spark):
    timestamps = [
        at("06-08"),
        at("06-08") - MICROSECOND,
        datetime(1970, 1, 1, tzinfo=UTC) - MICROSECOND,
    ]

    def evaluate_on_timestamps(expression):
        return evaluate(spark, expression, timestamps, "timestamp")

    days = [date(2026, 6, 8), date(2026, 6, 7), date(1969, 12, 31)]
    mondays = [date(2026, 6, 8), date(2026, 6, 1), date(1969, 12, 29)]
    hours = [at("06-08"), at("06-07 23:00"), datetime(1969, 12, 31, 23, tzinfo=UTC)]
    assert evaluate_on_timestamps(utc_date("value")) == days
    assert evaluate_on_timestamps(week_start("value")) == mondays
    assert evaluate_on_timestamps(floor_timestamp("value", HOUR)) == hours


def test_ratio_uses_decimal_half_up_rounding(spark):
    halved = rounded_ratio(money("value"), 2)
    assert evaluate(spark, halved, [2.01, -2.01, 2.009, None], "double") == [
        1.01,
        -1.01,
        1.0,
        None,
    ]


def test_division_by_zero_is_null(spark):
    assert evaluate(spark, integer_divide(lit(7), col("value")), [2, 0], "long") == [
        3,
        None,
    ]
    assert evaluate(spark, rounded_ratio(lit(7), col("value")), [2, 0], "long") == [
        3.5,
        None,
    ]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2, -0.3], 0.0),
        ([None, None], None),
        ([1e300, None], 1e300),
        ([1e300, 0.07, -1e300], 0.07),
    ],
)
def test_money_sum_edge_cases(spark, amounts, total):
    assert evaluate(spark, money_sum("value"), amounts, "double") == [total]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(-(10**10), 10**10), min_size=20))
def test_sums_of_cents_are_exact(spark, cents):
    total = evaluate(
        spark, money_sum("value"), [cent / 100 for cent in cents], "double"
    )
    assert total == [float(Decimal(sum(cents)) / 100)]


def test_large_subtotals_preserve_cent_precision(spark):
    rows = [(1, 9e14), (1, 9e14), (1, 0.01), (2, -9e14), (2, -9e14)]
    by_day = spark.createDataFrame(rows, "day int, amount double").groupBy("day")
    total_df = by_day.agg(money_subtotal("amount").alias("sum")).agg(
        subtotal_to_double(add_subtotals("sum"))
    )
    assert to_tuples(total_df) == [(0.01,)]


def test_blank_text(spark):
    texts = ["", " \t", "\u2003", " x "]
    assert evaluate(spark, is_blank(col("value")), texts) == [True, True, True, False]


def test_accepts_only_single_complete_json_object(spark):
    texts = [*NON_OBJECT_LINES, "", " ", None, "{}", ' {"a": {"b": [1, "]}"]}} ']
    expected = [False] * (len(texts) - 2) + [True, True]
    assert evaluate(spark, is_json_object(col("value")), texts) == expected
    assert evaluate(spark, json_members(col("value")).isNotNull(), texts) == expected


@HYPOTHESIS_SETTINGS
@given(OBJECTS, st.randoms(use_true_random=False))
def test_corrupted_json_handling_matches_python_parser(spark, objects, rng):
    def corrupt(text):
        offset = rng.randrange(len(text) + 1)
        return (
            text[:offset]
            + rng.choice(["", *'{}[]",: '])
            + text[offset + rng.randrange(2) :]
        )

    def parses_as_dict(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    texts = [
        corrupt(json.dumps({"event_id": "e", **item}))
        for item in objects
        for _ in range(5)
    ]
    expected = [parses_as_dict(text) for text in texts]
    assert evaluate(spark, is_json_object(col("value")), texts) == expected
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_df = with_json_fields(df, "text", event_subschema("event_id")).select(
        "event_id"
    )
    assert to_tuples(parsed_df) == [
        (json.loads(text).get("event_id") if parses_as_dict(text) else None,)
        for text in texts
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        '{"event_id": 7, "amount": 3}': ("7", 3.0),
        '{"amount": "12.5", "event_id": true}': ("true", None),
        '{"amount": "NaN", "event_id": null}': (None, None),
        '{"amount": {"event_id": "x"}, "event_id": [1,{"a":2}]}': ('[1,{"a":2}]', None),
        '{"Event_Id": "a", "amount": 1e2, "other": 1}': (None, 100.0),
        '{"event_id": "a", "amount": 1, "other": tru}': (None, None),
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed_df = with_json_fields(df, "text", event_subschema("event_id", "amount"))
    assert to_tuples(parsed_df.drop("text")) == list(expected.values())


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    values = [
        *(
            "12345678901234567890.5",
            "12345678901234567891.5",
            "123456789012345678901234567890",
        ),
        *("1e999", "-1E+999", "1e-999", "1.50", "-0.0", "1e2"),
        '[1.10,{"amount":2e400,"a\\"1.0":"3.10"},true]',
    ]
    other_fields = {
        "note": 'a\\" 1.0 ' * 20_000,
        "user_id": '7.50 "-2e1\\',
        "amount": 2.5,
    }
    texts = [
        f'{json.dumps(other_fields)[:-1]}, "event_id" : {value} }}' for value in values
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_df = with_json_fields(
        df, "text", event_subschema("event_id", "user_id", "amount")
    )
    assert to_tuples(parsed_df.drop("text")) == [
        (value, other_fields["user_id"], 2.5) for value in values
    ]


@HYPOTHESIS_SETTINGS
@given(OBJECTS)
def test_json_members_round_trip(spark, objects):
    df = spark.createDataFrame(
        list(enumerate(map(json.dumps, objects))), "at int, text string"
    )
    members_df = df.select("at", json_members(col("text")).alias("members"))
    restored = [{} for _ in objects]
    exploded_df = explode_members(members_df, "members").dropna(subset="field")
    for index, key, json_type, text in to_tuples(exploded_df):
        restored[index][key] = (
            text if json_type in ("string", "null") else json.loads(text)
        )
        assert json_type == JSON_TYPES[type(objects[index][key])]
    assert restored == objects


def test_explode_members_deduplicates_keys_and_keeps_rows_without_members(spark):
    df = spark.createDataFrame(
        [('{"a": 1, "a": "x"}',), ("{}",), ("5",)], "text string"
    )
    members_df = df.select(json_members(col("text")).alias("members"))
    expected = [("a", "number", "1"), (None, None, None), (None, None, None)]
    assert to_tuples(explode_members(members_df, "members")) == expected


def test_with_member_distinguishes_missing_from_null_and_strings_from_numbers(spark):
    expected = {
        "{}": (None, None),
        '{"a": null}': ("null", None),
        '{"b": 1, "a": 5}': ("number", "5"),
        '{"a": "5"}': ("string", "5"),
    }
    df = spark.createDataFrame(
        [(text, "a") for text in expected], "text string, key string"
    )
    members_df = with_member(
        df.withColumn("members", json_members(df.text)), "members", "key"
    )
    assert to_tuples(members_df.select("json_type", "value")) == list(expected.values())
