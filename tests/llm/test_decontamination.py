"""Test that the q-gram filter with banded alignment matches full alignment of every passage."""

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwater.llm import decontamination
from tillwater.llm.decontamination import MatchConfig, PassageIndex

BENCHMARK_ITEMS = [
    generate_text(("item", n), n_words)
    for n, n_words in enumerate([4, 6, 9, 12, 25, 30])
]
BENCHMARK_ITEMS += ["", "Yes.", "ab" * 50]


def plain(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(passage: str, text: str) -> int:
    chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.minimum(costs + 1, np.append(99, costs[:-1] + (chars != char)))
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


@cache
def brute_force(text: str, matching: MatchConfig) -> list[dict]:
    leaks = []
    for item_id, item in enumerate(map(plain, BENCHMARK_ITEMS)):
        passage_len = min(len(item), matching.passage_chars)
        starts = range(len(item) - passage_len + 1)
        edits = [
            min_edit_distance(item[start : start + passage_len], plain(text))
            for start in starts
        ]
        edits = [n for n in edits if n <= matching.edit_budget(passage_len)]
        if edits and passage_len >= matching.min_chars:
            leaks.append(
                {"item_id": item_id, "n_passages": len(edits), "edits": min(edits)}
            )
    return leaks


def make_corrupted_copies(count: int) -> list[str]:
    """Embed randomly edited benchmark excerpts at the start, middle or end of filler text."""
    rng, texts = random.Random(0), []
    for n in range(count):
        chars = list(rng.choice(BENCHMARK_ITEMS)[rng.choice([0, 0, 1, 3, 20]) :])
        for _ in range(rng.randrange(1 + len(chars) // 9)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", "z"])
        texts.append(
            f"{generate_text(n, n % 3 * 4)} {''.join(chars)} {generate_text(-n, n % 2 * 6)}"
        )
    return texts


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(q=4, passage_chars=30, max_edits=5, min_chars=12)],
)
@pytest.mark.parametrize("hits_at_once", [300, 500_000])
def test_leaks_match_brute_force(matching, hits_at_once, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    split_item = [BENCHMARK_ITEMS[3][:40], BENCHMARK_ITEMS[3][40:]]
    texts = [
        BENCHMARK_ITEMS[3][2:],
        *make_corrupted_copies(45),
        *split_item,
        *EDGE_CASE_TEXTS[1:],
        BENCHMARK_ITEMS[3][:-2],
    ]
    index = PassageIndex(
        pa.array(range(len(BENCHMARK_ITEMS))), pa.array(BENCHMARK_ITEMS), matching
    )
    expected = [brute_force(text, matching) for text in texts]
    assert sum(map(bool, expected)) > 15
    assert index.leaks(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("n_edits", [0, 2, 4, 5])
def test_detects_excerpt_at_any_offset_within_edit_budget(n_edits):
    item = BENCHMARK_ITEMS[5].replace(" ", "")
    excerpts = [list(item[start : start + 64]) for start in range(len(item) - 63)]
    # Inject synthetic edits by substituting "x", which appears in no benchmark item.
    for chars in excerpts:
        chars[10 : 11 * n_edits : 11] = "x" * n_edits
    texts = [f"xxxxxxxx{''.join(chars)}xxxxxxxx" for chars in excerpts]
    leaks = PassageIndex(pa.array([7]), pa.array([item]), MatchConfig()).leaks(
        pa.array(texts)
    )
    actual = [
        [(leak["item_id"], leak["edits"]) for leak in row] for row in leaks.to_pylist()
    ]
    assert actual == [[(7, n_edits)] if n_edits <= 4 else []] * len(texts)


def test_matching_ignores_case_whitespace_and_punctuation(spark, tmp_path):
    reformatted = "Intro!! " + "!!\n ".join(BENCHMARK_ITEMS[4].upper().split())
    rows = make_edge_case_rows() + [
        (500, reformatted),
        (None, f"{BENCHMARK_ITEMS[5]} and {BENCHMARK_ITEMS[4]}"),
    ]
    corpus_dir = write_corpus(
        documents(spark, rows),
        tmp_path,
        [*enumerate(BENCHMARK_ITEMS[:8]), (None, None)],
    )
    result = decontamination.benchmark_contamination(spark, corpus_dir)
    clean_rows = [(doc_id, False, 0, "", None) for doc_id, _ in make_edge_case_rows()]
    assert to_multiset(result) == to_multiset(
        [*clean_rows, (500, True, 1, "4", 0), (None, True, 2, "4,5", 0)]
    )


def test_splitting_benchmark_into_blocks_finds_same_leaks(spark):
    docs = documents(
        spark, enumerate([" ".join(BENCHMARK_ITEMS), None, BENCHMARK_ITEMS[4]])
    )
    benchmark = spark.createDataFrame(
        list(enumerate(BENCHMARK_ITEMS)), "item_id long, text string"
    )
    rows = decontamination.add_leaks(docs, benchmark, block_chars=300).collect()
    actual = {row.doc_id: sorted(leak.item_id for leak in row.leaks) for row in rows}
    assert actual == {0: [0, 1, 2, 3, 4, 5, 8], 1: [], 2: [4]}
    with pytest.raises(ValueError, match="block"):
        decontamination.add_leaks(docs, benchmark, block_chars=10)


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, BENCHMARK_ITEMS[4]),
        (1, "clean"),
        (2, None),
        (2, None),
        (None, BENCHMARK_ITEMS[4]),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "leaks")
    benchmark = spark.createDataFrame(
        [(None, BENCHMARK_ITEMS[4])] * 2, "item_id long, text string"
    )
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert to_multiset(clean_docs) == to_multiset(
        row for row in docs.collect() if row.text != BENCHMARK_ITEMS[4]
    )
    assert to_multiset(
        decontamination.drop_contaminated(docs, benchmark.limit(0))
    ) == to_multiset(docs)


def test_rejects_q_too_large_for_qgram_lemma():
    with pytest.raises(ValueError, match="lower q"):
        MatchConfig(q=13)
