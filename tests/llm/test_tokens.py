"""Token counts, byte-level BPE and the token store match the reference tokenizer libraries."""

import hashlib
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tillwater.llm.arrays import Ragged
from tillwater.llm.tokens import byte_bpe, counting, store, varbyte
from tillwater.llm.tokens.memo import EncodingCache, encode_by_words
from tillwater.llm.tokens.vocabulary import SPLIT_PATTERN, vocabulary_path

FRAGMENTS = ["a", "the", "7", "à", "ΟΣ", "İ", "Éß", "?!"]
FRAGMENTS += [" ", "  ", "\n", "\u00a0", "\u2003", "'s", "'", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
        "".join
    ),
    min_size=1,
    max_size=20,
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_path(name)))


@cache
def ranked(name: str) -> tiktoken.Encoding:
    ranks = byte_bpe.read_ranks(vocabulary_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def codec(name: str) -> byte_bpe.PieceCodec:
    return byte_bpe.PieceCodec(
        byte_bpe.serialize_model(byte_bpe.read_ranks(vocabulary_path(name)))
    )


@cache
def counter() -> counting.MergeCounter:
    return counting.MergeCounter(vocabulary_path("byte_bpe_50k.json"))


@cache
def encoder(by_words: bool) -> store.DocumentEncoder:
    return store.DocumentEncoder(vocabulary_path("word_bpe_49k.json"), 2, by_words)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = make_edge_case_rows() + [
        (1000 + doc_id, text) for doc_id, text in load_sample_rows(spark)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_tokens", "token_ids", "decoded", "shard"
    )
    return rows, write_corpus(docs, tmp_path_factory.mktemp("corpus"))


@settings(deadline=None)
@given(TEXTS)
def test_counts_match_reference_tokenizer(texts):
    expected = [len(reference_token_ids("byte_bpe_50k.json", text)) for text in texts]
    assert counter().count_texts(pa.array(texts)).tolist() == expected


def test_token_counts(spark, corpus):
    rows, corpus_dir = corpus
    counts = [len(reference_token_ids("byte_bpe_50k.json", text)) for _, text in rows]
    expected = [
        (i, len((text or "").encode()), n, n > 1024)
        for (i, text), n in zip(rows, counts)
    ]
    assert to_multiset(counting.token_counts(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_counter_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        counting.MergeCounter(vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@settings(deadline=None, max_examples=60)
@given(texts=TEXTS)
def test_codec_matches_tiktoken_and_round_trips(name, texts):
    ids = codec(name).encode(pa.array(texts))
    assert ids.to_pylist() == [ranked(name).encode_ordinary(text) for text in texts]
    assert codec(name).decode(ids).to_pylist() == [text.encode() for text in texts]


def test_codec_handles_token_unreachable_by_merges_and_rank_gap():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    custom_codec = byte_bpe.PieceCodec(byte_bpe.serialize_model(ranks))
    assert custom_codec.encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [300],
        [97, 98, 99, 100],
    ]
    with pytest.raises(ValueError, match="each byte"):
        byte_bpe.serialize_model({b"a": 0})


def test_byte_bpe_round_trip(spark, corpus):
    rows, corpus_dir = corpus
    expected = []
    for doc_id, text in rows:
        ids = ranked("byte_bpe_50k.tiktoken").encode_ordinary(text or "")
        digests = (
            hashlib.sha256(x).hexdigest()
            for x in (pack_token_ids(ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(byte_bpe.byte_bpe_round_trip(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_encoding_is_correct_after_cache_eviction():
    encoding_cache = EncodingCache(
        lambda words: pa.array(words, pa.string()), capacity=5
    )
    for text in [generate_text(seed, 40) for seed in range(5)] + EDGE_CASE_TEXTS[1:]:
        assert (
            "".join(encode_by_words(pa.array([text]), encoding_cache)[0].to_pylist())
            == text
        )


@given(
    st.lists(
        st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)))
    )
)
def test_varbyte_round_trip(lists):
    numbers = Ragged.of_lists(pa.array(lists, pa.list_(pa.uint32())))
    control, data = varbyte.encode(numbers)
    decoded = varbyte.decode(control.values, data.values, numbers.lengths)
    assert decoded.to_lists().to_pylist() == lists


def test_varbyte_layout():
    numbers = Ragged.of_lengths(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255]), np.array([5])
    )
    control, data = varbyte.encode(numbers)
    assert control.values.tolist() == [0b11_10_01_00, 0]
    assert data.values.tolist() == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 255, 0, 0, 0]


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_document_encoder_matches_reference_tokenizer(texts, by_words):
    expected = [[*reference_token_ids("word_bpe_49k.json", text), 2] for text in texts]
    assert encoder(by_words).encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_skips_word_fast_path_when_tokenizer_preserves_case_and_whitespace():
    doc_encoder = store.DocumentEncoder(
        vocabulary_path("byte_bpe_50k.json"), 2, by_words=True
    )
    expected = [
        [*reference_token_ids("byte_bpe_50k.json", text), 2]
        for text in EDGE_CASE_TEXTS[1:]
    ]
    assert (
        doc_encoder.encode(pa.array(EDGE_CASE_TEXTS[1:])).to_lists().to_pylist()
        == expected
    )


def test_token_store_round_trip(spark, corpus):
    rows, corpus_dir = corpus
    stored = sorted(
        store.token_store_round_trip(spark, corpus_dir).collect(), key=lambda r: r.start
    )
    tokenized_docs = [
        (i, [*reference_token_ids("word_bpe_49k.json", text), 2]) for i, text in rows
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, ids in tokenized_docs
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in stored
    ) == to_multiset(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored] == [*non_null_ids, None, None]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored])[:-1],
    ]


def test_sharded_store_ranks_tokens_by_frequency_and_rejects_overwrite(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(
        session, [(doc_id, "zebra zebra zebra cat") for doc_id in range(50)]
    )
    doc_encoder = store.DocumentEncoder(
        vocabulary_path("word_bpe_49k.json"), end_id=70_000
    )
    store.write_token_store(docs, doc_encoder, str(tmp_path))

    zebra, cat = reference_token_ids("word_bpe_49k.json", "zebra cat")
    ranks_df = session.read.parquet(f"{tmp_path}/ranks")
    assert to_multiset(ranks_df) == to_multiset(
        [(zebra, 150, 0), (cat, 50, 1), (70_000, 50, 2)]
    )
    assert session.read.parquet(f"{tmp_path}/shards").count() == 5
    stored = sorted(
        map(tuple, store.read_token_store(session, str(tmp_path)).collect())
    )
    assert stored == [
        (i, 5 * i, 5, [zebra, zebra, zebra, cat, 70_000]) for i in range(50)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        store.write_token_store(docs, doc_encoder, str(tmp_path))
