"""Removal of repeated word and byte spans matches a brute-force sliding-window search."""

import hashlib
import random
import re
from collections.abc import Sequence
from itertools import groupby

import duckdb
import pytest

from tests.archives import sample_archive_path
from tests.cases import concurrent_cases
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tillwater.llm.dedup import byte_runs, word_runs
from tillwater.llm.dedup.marks import ShuffleLayout
from tillwater.llm.dedup.spill import SpillManager
from tillwater.llm.tables import document_key


def make_repetitive_rows() -> list[tuple]:
    """Build rows with near-window-length passages at every alignment, duplicates and periodic text."""
    rng = random.Random(0)
    passage = generate_text("passage", 70).split()
    rows = []
    for doc_id in rng.sample(range(200, 900), 70):
        start = rng.randrange(30)
        n_words = rng.choice([12, 19, 20, 21, 26, 40])
        excerpt = rng.choice([" ", " ", "\n"]).join(passage[start : start + n_words])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 29)} {excerpt} {generate_text(-doc_id, doc_id % 5)}",
            )
        )
    line = generate_text("line", 40)
    rows += [(1000 + n, f"{n}é{line[: 97 + n]}ü{n}") for n in range(6)]
    rows += [(1100 + n, generate_text("copied", 45)) for n in range(30)]
    rows += [
        (1200, line[:130]),
        (1201, line[130:]),
        (1202, line),
        (1203, f"{line} {line}"),
    ]
    return (
        rows
        + [(101, line), (None, line), (None, f"also {line}")]
        + make_edge_case_rows()
    )


def removal_flags(docs, tokenize, width: int) -> list[tuple[int, Sequence, list[bool]]]:
    """Return each row's ID, tokens and a mask of the tokens covered by a previously seen window."""
    rows = [
        tuple(row) for row in docs.select(*document_key(), "doc_id", "text").collect()
    ]
    seen, flags = set(), {}
    for row in sorted(set(rows), key=lambda row: row[:2]):
        tokens = tokenize((row[3] or "").encode())
        mask = [False] * len(tokens)
        for start in range(len(tokens) - width + 1):
            if (window := tokens[start : start + width]) in seen:
                mask[start : start + width] = [True] * width
            seen.add(window)
        flags[row] = (row[2], tokens, mask)
    return [flags[row] for row in rows]


def flags_to_spans(mask: list[bool]) -> tuple:
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    ]
    return tuple((run[0], run[-1] + 1) for run in runs)


def expected_rows(docs, tokenize, detokenize, width: int) -> list[tuple]:
    return [
        (
            i,
            len(tokens),
            sum(mask),
            flags_to_spans(mask),
            detokenize(x for x, removed in zip(tokens, mask) if not removed),
        )
        for i, tokens, mask in removal_flags(docs, tokenize, width)
    ]


def collect_tuples(result) -> list[tuple]:
    return [(*row[:3], tuple(map(tuple, row[3])), row[4]) for row in result.collect()]


def expected_words(docs, width: int) -> list[tuple]:
    return expected_rows(
        docs, lambda x: tuple(x.split()), lambda x: b" ".join(x).decode(), width
    )


def make_layout(case: str) -> ShuffleLayout:
    """Return a six-bucket layout that needs three shuffle rounds except in the default case."""
    return (
        ShuffleLayout(40_000) if case == "default" else ShuffleLayout(40_000, fan_out=2)
    )


WORD_WINDOWS = {
    "default": word_runs.WordWindows(),
    "single_word_anchors": word_runs.WordWindows(7, 7, (1, 2, 4)),
}
BYTE_SETTINGS = {
    "default": {},
    "all_crowded": {"crowded_segments": 2},
    "narrow_and_spilled": {"width": 30, "crowded_segments": 8},
}


@concurrent_cases(WORD_WINDOWS)
def test_repeated_word_removal_matches_brute_force(name, spark, _folder):
    docs = with_conflicting_columns(documents(spark, make_repetitive_rows()), "marks")
    windows = WORD_WINDOWS[name]
    result = word_runs.remove_repeated_words(docs, windows, make_layout(name))
    assert to_multiset(collect_tuples(result)) == to_multiset(
        expected_words(docs, windows.width)
    )


@concurrent_cases(BYTE_SETTINGS)
def test_repeated_byte_removal_matches_brute_force(name, spark, folder):
    docs = with_conflicting_columns(documents(spark, make_repetitive_rows()), "marks")
    settings = BYTE_SETTINGS[name]
    spill_manager = SpillManager(str(folder), 50_000) if "width" in settings else None
    result = byte_runs.remove_repeated_bytes(
        docs, layout=make_layout(name), space=spill_manager, **settings
    )
    expected = expected_rows(docs, bytes, bytes, settings.get("width", 100))
    assert to_multiset(collect_tuples(result)) == to_multiset(expected)


@concurrent_cases(["words", "bytes"])
def test_queries_match_reference_on_sample_data(name, spark, _folder):
    sample_path = sample_archive_path("sf0.001")
    if name == "words":
        table = duckdb.connect().read_parquet(f"{sample_path}/documents.parquet")
        expected = table.query(
            "documents", word_runs.REPEATED_WORDS_SQL
        ).to_arrow_table()
        assert_same_table(
            word_runs.repeated_word_removal(spark, sample_path).toArrow(), expected
        )
        return
    docs = documents(spark, load_sample_rows(spark))
    expected = [
        (*counts, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in expected_rows(docs, bytes, bytes, 100)
    ]
    assert to_multiset(
        byte_runs.repeated_byte_removal(spark, sample_path)
    ) == to_multiset(expected)


def test_both_passes_share_text_shuffle_exchange(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = word_runs.repeated_word_removal(session, sample_archive_path("sf0.001"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[rank#\w+, tag#\w+, doc_id#\w+, text#", plan)


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError, match="every difference"):
        word_runs.WordWindows(20, 13, (0, 1, 3))
