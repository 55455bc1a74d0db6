"""Test the corpus pipeline stages, and that every query handles an empty corpus."""

import corpus_pipeline
from tests.cases import concurrent_cases
from tests.llm.corpora import (
    to_multiset,
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwater.llm import decontamination, language, quality
from tillwater.llm.dedup import byte_runs, simhash, word_runs
from tillwater.llm.pii import detection
from tillwater.llm.tokens import byte_bpe, counting, store
from tillwater.llm.tokens.vocabulary import vocabulary_path

STAGES = dict(corpus_pipeline.STAGES)
QUERIES = {
    query.__name__: query
    for query in (
        corpus_pipeline.run,
        detection.personal_data_spans,
        decontamination.benchmark_contamination,
        language.language_predictions,
        quality.quality_verdicts,
        simhash.simhash_groups,
        word_runs.repeated_word_removal,
        byte_runs.repeated_byte_removal,
        counting.token_counts,
        store.token_store_round_trip,
        byte_bpe.byte_bpe_round_trip,
    )
}


def test_pipeline_applies_all_stages_in_sequence(spark, tmp_path):
    clean_texts = {n: generate_text(n, 90) for n in range(10, 30)}
    question = generate_text("question", 30)
    rows = [
        (1, None),
        (2, "too short"),
        (3, " | ".join(generate_text("menu", 80).split())),
        *clean_texts.items(),
        *clean_texts.items(),
        (40, clean_texts[10].replace(" ", "  ")),
        (41, f"{generate_text(41, 60)} {question} {generate_text(-41, 20)}"),
        # The email address is synthetic.
        (42, f"{generate_text(42, 70)} jo.doe@example.org thanks"),
    ]
    corpus_dir = write_corpus(documents(spark, rows), tmp_path, [(0, question)])
    tokens = corpus_pipeline.run(spark, corpus_dir)
    decoded = byte_bpe.decode_ids(tokens, vocabulary_path(byte_bpe.RANKS_FILE))
    expected = {**clean_texts, 42: f"{generate_text(42, 70)} [EMAIL] thanks"}
    assert to_multiset(
        decoded.select("doc_id", "decoded", "round_trips")
    ) == to_multiset((doc_id, text.encode(), True) for doc_id, text in expected.items())


@concurrent_cases(STAGES)
def test_stage_handles_edge_case_rows_and_preserves_schema(name, spark, directory):
    rows = [*make_edge_case_rows(), (200, generate_text(200, 60), None, None)]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "leaks", "token_ids", "decoded", "kept"
    )
    result = STAGES[name](spark, docs, write_corpus(docs, directory, [(None, None)]))
    assert 200 in [row.doc_id for row in result.collect()]
    assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]


@concurrent_cases(QUERIES)
def test_empty_corpus_returns_no_rows(name, spark, directory):
    assert (
        QUERIES[name](spark, write_corpus(documents(spark, []), directory)).collect()
        == []
    )
