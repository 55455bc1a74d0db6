"""Test language identification on held-out documents and segmentation of mixed-language text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.archives import sample_archive_path
from tests.llm.corpora import (
    to_multiset,
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwater.llm import language
from tillwater.llm.arrays import lengths_to_offsets
from tillwater.llm.tables import read_documents

SYLLABLES = {
    "aa": "ka ri to men su lo ve na",
    "bb": "sch ung ei ber ach tz ü keit",
    "ru": "по на ст ов ли ка",
    "hi": "कि ता मे री नु",
}


def generate_language_text(lang: str, n_words: int, seed: object = "test") -> str:
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, 200, n), lang)
        for lang in SYLLABLES
        for n in range(3)
    ]
    rows += [(7, None, "aa"), (8, "123", "no letters"), (9, "unlabelled", None)]
    return language.train_language_model(documents(spark, rows))


def test_viterbi_score_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    scores = -3 * rng.random((3, 9))
    offsets = lengths_to_offsets(rng.integers(0, 7, 40))
    symbols = rng.integers(0, 9, offsets[-1])
    labels = language.viterbi_decode(scores, symbols, offsets, penalty=1.5)

    def score_path(path, sequence):
        return scores[list(path), sequence].sum() - 1.5 * sum(
            a != b for a, b in pairwise(path)
        )

    for start, end in pairwise(offsets):
        sequence = symbols[start:end]
        best_score = max(
            score_path(path, sequence)
            for path in product(range(3), repeat=len(sequence))
        )
        assert score_path(labels[start:end], sequence) == pytest.approx(best_score)


def reference_word_labels(
    scores: np.ndarray, symbols: np.ndarray, penalty: float
) -> list[int]:
    totals = np.zeros(len(scores))
    history = []
    labels = []
    for symbol in symbols:
        totals = np.maximum(totals, totals.max() - penalty) + scores[:, symbol]
        history.append(totals)
    for totals in reversed(history):
        keep_label = labels and totals[labels[-1]] >= totals.max() - penalty
        labels.append(labels[-1] if keep_label else int(totals.argmax()))
    return labels[::-1]


@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
def test_viterbi_matches_sequential_reference_on_long_sequences(penalty):
    rng = np.random.default_rng(penalty)
    scores = -rng.integers(0, 3, (4, 9)).astype(np.float32)
    scores[:, 0] = 0
    ambiguous_sequence = np.array([3, 3, *[0] * 2500, 5, *[0] * 1200])
    sequences = [
        *(rng.integers(0, 9, n) for n in (0, 1, 499, 3000, 0, 1700)),
        ambiguous_sequence,
    ]
    offsets = lengths_to_offsets(np.array([len(sequence) for sequence in sequences]))
    labels = language.viterbi_decode(
        scores, np.concatenate(sequences), offsets, penalty
    )
    for sequence, actual in zip(
        sequences, np.split(labels, offsets[1:-1]), strict=True
    ):
        assert actual.tolist() == reference_word_labels(scores, sequence, penalty)


def test_spans_split_on_passages_and_scripts_but_not_single_words(model):
    segments = [
        (
            "aa",
            f"{generate_language_text('aa', 20)} schung {generate_language_text('aa', 20)}",
        ),
        ("bb", generate_language_text("bb", 12)),
    ]
    segments += [
        ("ru", generate_language_text("ru", 1)),
        ("hi", generate_language_text("hi", 3)),
    ]
    text = ", ".join(segment for _, segment in segments)
    result = model.label(pa.array([text]))
    spans = result["spans"][0].as_py()
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in spans
    ] == segments
    assert result["lang_pred"].to_pylist() == ["aa"] and 0.5 < result["score"][0] < 0.9


def test_edge_case_rows_get_a_language_only_if_they_contain_letters(spark, model):
    assert model.languages == sorted(SYLLABLES)
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (50, "42 \u0301 ?")]),
        "score",
        "spans",
    )
    rows = language.identify_languages(docs, model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(20) if zlib.crc32(str(n).encode()) % 4 == 2]
    corpus_dir = write_corpus(
        documents(
            spark, [(n, generate_language_text("aa", 30), "aa") for n in held_out_ids]
        ),
        tmp_path,
    )
    predictions = language.language_predictions(spark, corpus_dir).drop("spans")
    assert to_multiset(predictions) == to_multiset(
        (n, True, "und", 0.0) for n in held_out_ids
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    sample_dir = sample_archive_path("sf0.01")
    predictions = language.language_predictions(spark, sample_dir)
    joined_df = predictions.join(read_documents(spark, sample_dir), "doc_id")
    is_correct = [
        row.lang == row.lang_pred for row in joined_df.where("held_out").collect()
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.97


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        language.train_language_model(
            documents(spark, [(1, "a", "x"), (2, "b", "y")]), 1
        )
