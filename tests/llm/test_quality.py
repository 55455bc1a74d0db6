"""Quality counts match the reference SQL, and thresholds adapt to each language and source."""

import duckdb
import numpy as np
import pytest

from tests.comparison import assert_same_table
from tests.llm.corpora import (
    to_multiset,
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwater.llm import quality


def make_text_with_symbols(seed: object, interval: int) -> str:
    return " ".join(
        w + "#" * (i % interval == 0)
        for i, w in enumerate(generate_text(seed, 80).split())
    )


def junk(seed: object) -> str:
    """Generate synthetic low-quality text with symbols appended to every word."""
    return " ".join(f"{word}#$%" for word in generate_text(("junk", seed), 80).split())


def get_retained_ids(spark, rows: list[tuple]) -> list[int]:
    filtered_df = quality.filter_by_quality(documents(spark, rows), min_documents=20)
    return sorted(row.doc_id for row in filtered_df.collect())


def test_counts_and_base_rules(spark, tmp_path):
    manual_rows = [
        (900, "a b c a b c d\n \n \na b c a b c d\r\n#é<\n#é<"),
        (901, generate_text(1, 49)),
        (902, generate_text(1, 50)),
        (
            903,
            " ".join(
                [generate_text(2, 15), generate_text(2, 15), generate_text(3, 30)]
            ),
        ),
        (
            904,
            " ".join(
                [generate_text(2, 15), generate_text(2, 15), generate_text(3, 29)]
            ),
        ),
        (905, generate_text(4, 60), None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + manual_rows), "n_words", "kept"
    )
    verdicts = quality.quality_verdicts(spark, write_corpus(docs, tmp_path)).toArrow()
    table = duckdb.connect().read_parquet(f"{tmp_path}/documents.parquet/*.parquet")
    expected = table.query("documents", quality.BASE_COUNTS_SQL).to_arrow_table()
    assert_same_table(verdicts.select(expected.column_names), expected)

    by_id = {row["doc_id"]: row for row in verdicts.to_pylist()}
    assert [by_id[900][name] for name in quality.COUNT_COLUMNS[:5]] == [
        16,
        20,
        4,
        1,
        14,
    ]
    assert [by_id[i]["kept"] for i in (0, 901, 902, 905)] == [False, False, True, True]
    assert [by_id[i]["base_failed"] for i in (903, 904)] == [False, True]


def test_same_text_passes_or_fails_depending_on_source(spark):
    rows = [(n, generate_text(n, 80), "en", "news") for n in range(100)]
    rows += [
        (100 + n, make_text_with_symbols(n, 2 + n % 3), "en", "code") for n in range(20)
    ]
    probe = make_text_with_symbols("probe", 2)
    groups = [("en", "code"), ("en", "news"), ("en", "rare"), (None, None)]
    rows += [(200 + n, probe, *group) for n, group in enumerate(groups)]
    rows += [(None, generate_text("x", 80), None, None)] * 2 + [(300, None), (301, "")]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "kept", "limits", "group_lang", "n_words"
    )

    filtered_df = quality.filter_by_quality(docs, min_documents=20)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id", "kept")) == to_multiset(
        (doc_id, "mine") for doc_id in [*range(120), 200, None, None]
    )


@pytest.mark.parametrize(
    "flood",
    [
        pytest.param([(junk(0), n % 3) for n in range(60)], id="a third are copies"),
        pytest.param([(junk(0), 0)] * 600, id="copies fill a source"),
        pytest.param(
            [(junk(0), n) for n in range(600)], id="a copy in each of many sources"
        ),
        pytest.param(
            [(f"{junk(0)} {n}", n % 3) for n in range(60)], id="a third are near copies"
        ),
        pytest.param(
            [(junk(n), 0) for n in range(60)], id="distinct junk is most of a source"
        ),
    ],
)
def test_low_quality_documents_do_not_skew_thresholds(spark, flood):
    clean_texts = [(generate_text(n, 80), n % 3) for n in range(120)]
    texts = [*clean_texts, (junk("single"), 0), *flood]
    rows = [(n, text, "en", f"site {site}") for n, (text, site) in enumerate(texts)]
    assert get_retained_ids(spark, rows) == [*range(120)]


def test_language_straddling_corpus_threshold_uses_own_thresholds(spark):
    rows = [(n, generate_text(n, 80), "en") for n in range(100)]
    rows += [(100 + n, make_text_with_symbols(n, 8 + n % 9), "de") for n in range(27)]
    assert get_retained_ids(spark, rows) == [*range(127)]


def test_merged_sketches_approximate_global_quartiles(spark):
    lengths = np.arange(3, 43)
    rows = [(int(n), " ".join(f"{i:0{n}}" for i in range(60))) for n in lengths]
    halves = (quality.measure(documents(spark, rows[half::2])) for half in (0, 1))
    first, second = map(quality.sketch_signals, halves)
    limits = (
        quality.compute_adaptive_thresholds(first.union(second))
        .first()
        .limits["word_length"]
    )
    q1, q3 = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert limits == pytest.approx((q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)), rel=0.02)
