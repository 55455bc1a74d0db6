"""Test that strict PII detection matches reference regexes and boosted trees catch the rest.

All addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_multiset,
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwater.llm.pii import detection
from tillwater.llm.pii.boosting import BoostedTrees, Calibration
from tillwater.llm.pii.examples import generate_synthetic_examples
from tillwater.llm.pii.spans import find_candidate_spans

CARD_NUMBER = "4111 1111 1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *" .-@+(\né٣07a",
    "255",
    "0256",
    "1.2.",
    "a@b.c",
    "+49 30 1234",
    CARD_NUMBER,
    "🙂",
]


def plain_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        passes_luhn = (
            sum((2 * d - 9 * (d > 4)) if i % 2 else d for i, d in enumerate(digits))
            % 10
            == 0
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        n_digits = len(digits)
        return {
            "email": True,
            "card": 16 <= n_digits <= 19 and passes_luhn,
            "phone": 8 <= n_digits <= 15,
        }[kind]

    matches = (
        (kind, m)
        for kind, p in REFERENCE_PATTERNS.items()
        for m in re.finditer(p, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector():
    contexts = [generate_text(n, 40) for n in range(50)]
    return detection.Detector.fit(
        generate_synthetic_examples(contexts, detection.TRAINING_EXAMPLES)
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1)
)
def test_strict_spans_match_reference_patterns(detector, texts):
    detections = detector.find(pa.array(texts))
    assert [[span for span, is_strict in row if is_strict] for row in detections] == [
        *map(plain_spans, texts)
    ]


def test_precision_and_recall_on_unseen_examples(detector):
    texts, ground_truth = zip(
        *generate_synthetic_examples(
            [generate_text("other", 500, "ab ec id of ug")], 1500, seed=9
        )
    )
    predicted = [{span for span, _ in row} for row in detector.find(pa.array(texts))]
    true_positives = sum(
        len(spans & set(expected)) for spans, expected in zip(predicted, ground_truth)
    )
    assert (
        true_positives / sum(map(len, predicted)) > 0.96
        and true_positives / sum(map(len, ground_truth)) > 0.96
    )


def test_redaction(spark, detector):
    redactions = {
        "é🙂 write to jo.doe@mail.example.org.": "é🙂 write to [EMAIL].",
        "write to jodoe [at] example [dot] org today": "write to [EMAIL] today",
        "call (212) 555-0147 now\nssn 123-45-6789": "call [PHONE] now\nssn [NATIONAL_ID]",
        "both +1 (826) 555-0181 192.0.2.204 here": "both [PHONE] [IP] here",
        "paid by 4111111111111112 twice": "paid by [CARD] twice",
        "then password=49b0203a9cc466e6ee was set": "then password=[SECRET] was set",
        "pay to GB82 WEST 1234 5698 7654 32 soon": "pay to [IBAN] soon",
        "the server at 192.0.2.7 is down": "the server at [IP] is down",
        "from 192.0.2.1@example.org on": "from [EMAIL] on",
    }
    non_pii_texts = [
        "order no. 4111111111111112 was sent on 2024-03-17 at 14:05:33",
        "see commit 04dbebab91ab85687d33eeaaf9ac699e1188f962 and ISBN 978-3-1614-8410-0",
        "Licensed under the Apache License, Version 2.0. It has 12 345 678 users.",
    ]
    unchanged_rows = make_edge_case_rows() + [(300, text) for text in non_pii_texts]
    input_df, expected_df = (
        with_conflicting_columns(
            documents(spark, unchanged_rows + [(None, text) for text in texts]),
            "redacted",
        )
        for texts in (redactions, redactions.values())
    )
    assert to_multiset(detection.redact(input_df, detector)) == to_multiset(expected_df)


def test_long_character_runs_take_linear_time_without_overflow(detector):
    texts = [
        "a" * 200_000 + "1",
        "9" * 200_000,
        "0" * 5000 + ".1.2.3",
        "+1" + " " * 100_000,
    ]
    strict_spans = [
        [span for span, is_strict in row if is_strict]
        for row in detector.find(pa.array(texts))
    ]
    assert strict_spans == [[], [], [("ip", 0, 5006)], []]


def test_detects_only_card_number_in_numeric_table(detector):
    text = f"{' '.join(map(str, range(100, 400)))} {CARD_NUMBER} 17"
    card_span = (
        "card",
        text.index(CARD_NUMBER),
        text.index(CARD_NUMBER) + len(CARD_NUMBER),
    )
    assert card_span in find_candidate_spans(text, 0, len(text))
    assert detector.find(pa.array([text])) == [[(card_span, False)]]


def test_every_digit_group_sequence_of_valid_length_is_a_candidate():
    text = " ".join(str(7**n % 10 ** (1 + n % 5)) for n in range(60))
    groups = list(re.finditer(r"[0-9]+", text))
    digit_counts = {"phone": range(7, 16), "national_id": [9], "card": range(13, 20)}
    spans = [(first.start(), last.end()) for first in groups for last in groups]
    assert set(find_candidate_spans(text, 0, len(text))) == {
        (kind, start, end)
        for kind in digit_counts
        for start, end in spans
        if len(text[start:end].replace(" ", "")) in digit_counts[kind]
    }


@pytest.mark.parametrize(
    "lead, kind, values",
    [
        ("phone", "phone", ["020 7946 0958", "020 7946 0959"]),
        ("amex 2024-03-17", "card", ["3782 822463 10005"]),
        ("ssn 1985-03-17", "national_id", ["123 45 6789"]),
    ],
)
def test_detects_number_directly_after_another_number(detector, lead, kind, values):
    text = " ".join([lead, *values])
    expected = [
        (kind, text.index(value), text.index(value) + len(value)) for value in values
    ]
    assert [span for span, _ in detector.find(pa.array([text]))[0]] == expected


def test_personal_data_spans(spark, tmp_path):
    text = f"+49 30 1234567 é 10.0.0.1, {CARD_NUMBER}; a@b.co token = '{'0a1b' * 10}' 1.2.3.256"
    docs = with_conflicting_columns(
        documents(spark, [(1, text), (1, text), (None, None)]), "spans"
    )
    strict_spans = "email:48:54,ip:17:25,card:27:46,phone:0:14"
    digest, empty_digest = (
        hashlib.sha256(x.encode()).hexdigest() for x in (strict_spans, "")
    )
    expected = [(1, 1, 1, 1, 1, digest, f"{strict_spans},secret:64:104")] * 2
    result = detection.personal_data_spans(spark, write_corpus(docs, tmp_path))
    assert to_multiset(result) == to_multiset(
        [*expected, (None, 0, 0, 0, 0, empty_digest, "")]
    )


def test_trees_learn_feature_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 8, (12_000, 4)).astype(float)
    probabilities = np.where((features[:, 0] > 3) ^ (features[:, 2] > 1), 0.9, 0.2)
    labels = rng.random(len(features)) < probabilities
    trees = BoostedTrees.fit(
        features[:8000], labels[:8000], n_trees=15, depth=2, rate=0.5
    )
    calibration = Calibration.fit(trees.margins(features[8000:]), labels[8000:])
    assert (
        np.abs(calibration.chance(trees.margins(features)) - probabilities).mean()
        < 0.03
    )
