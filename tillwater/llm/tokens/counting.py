"""Byte-level BPE token counting using vectorized merges over batches of pre-tokens."""

import json
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from tillwater.llm.arrays import (
    Ragged,
    factorize,
    lengths_to_offsets,
    row_indices_at,
    row_sums,
    run_start_mask,
)
from tillwater.llm.batches import apply_text_udf, sanitized_text
from tillwater.llm.tables import read_documents
from tillwater.llm.tokens.memo import CHUNK_BYTES, EncodingCache, encode_by_words
from tillwater.llm.tokens.vocabulary import (
    bytes_to_unicode,
    split_pre_tokens,
    vocabulary_path,
)

CONTEXT_TOKENS = 1024


class MergeCounter:
    """Computes token counts matching Hugging Face `tokenizers` for a given tokenizer JSON file."""

    def __init__(self, tokenizer_file: str | Path):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocabulary, merges = config["model"]["vocab"], config["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._byte_ids = np.array([vocabulary[char] for char in bytes_to_unicode()])
        self._merged_ids = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._no_merge = len(merges)
        pairs = [vocabulary[a] << 32 | vocabulary[b] for a, b in merges] + [
            np.iinfo(np.int64).max
        ]
        self._pairs, self._ranks = np.unique(pairs, return_index=True)
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        self._may_join = np.zeros((256, 256), bool)
        for a, b in merges:
            self._may_join[char_to_byte[a[-1]], char_to_byte[b[0]]] = True
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        counts, offsets = encode_by_words(texts, self._memo)
        return row_sums(counts.to_numpy(), offsets)

    def count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the tokens in each pre-token after applying BPE merges.

        Pre-tokens are split at byte boundaries no merge can cross, so long ones need fewer passes.
        """
        data, offsets = Ragged.of_bytes(pre_tokens)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return row_sums(
            self._merge_in_step(Ragged(data, boundaries)),
            np.searchsorted(boundaries, offsets),
        )

    def _merge_in_step(self, sequences: Ragged) -> np.ndarray:
        """Apply BPE merges to all byte sequences and return the token count of each.

        On each pass, every sequence merges all occurrences of its lowest-ranked pair. Only pairs
        adjacent to a merge are re-ranked, and finished sequences are dropped from the arrays.
        """
        counts = sequences.lengths
        active_rows = np.flatnonzero(counts)
        symbols = self._byte_ids[sequences.values]
        is_last = np.zeros(len(symbols), bool)
        is_last[sequences.offsets[active_rows + 1] - 1] = True
        ranks = self._rank_pairs(symbols, is_last, np.arange(len(symbols)))
        while len(active_rows):
            lengths = counts[active_rows]
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks < self._no_merge
            keep_mask = np.repeat(has_merge, lengths)
            merge_starts = _drop_overlaps(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            counts[active_rows] -= np.bincount(
                row_indices_at(offsets, merge_starts), minlength=len(active_rows)
            )
            symbols[merge_starts] = self._merged_ids[ranks[merge_starts]]
            is_last[merge_starts] = is_last[merge_starts + 1]
            ranks[merge_starts] = ranks[merge_starts - 1] = -1
            keep_mask[merge_starts + 1] = False

            active_rows = active_rows[has_merge]
            symbols = symbols[keep_mask]
            is_last = is_last[keep_mask]
            ranks = ranks[keep_mask]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._rank_pairs(symbols, is_last, stale_positions)
        return counts

    @cached_property
    def _memo(self) -> EncodingCache:
        return EncodingCache(self._count_words)

    def _count_words(self, words: list[str]) -> pa.Array:
        parts = [self._specials.split(word) for word in words]
        n_parts = np.fromiter(map(len, parts), np.int64)
        pre_tokens, offsets = split_pre_tokens(chain.from_iterable(parts))
        indices, distinct = factorize(pa.array(pre_tokens, pa.large_string()))
        bpe_counts = row_sums(
            self.count_pre_tokens(distinct)[indices],
            offsets[lengths_to_offsets(n_parts)],
        )
        return pa.array(bpe_counts + n_parts - 1)

    def _rank_pairs(
        self, symbols: np.ndarray, is_last: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        pair_indices = np.searchsorted(self._pairs, pairs)
        is_mergeable = (self._pairs[pair_indices] == pairs) & ~is_last[positions]
        return np.where(is_mergeable, self._ranks[pair_indices], self._no_merge)


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add `n_tokens`, with no BOS or EOS token added. A special token in the text counts as one.

    Null or empty texts have zero tokens. Rows are counted independently with no shuffle, so ids
    may be null or duplicated. Raises ValueError unless the tokenizer is plain byte-level BPE.
    """
    counter = docs.sparkSession.sparkContext.broadcast(MergeCounter(tokenizer_file))
    n_tokens = apply_text_udf(
        lambda texts: counter.value.count_texts(texts), "long", CHUNK_BYTES
    )
    return docs.withColumn("n_tokens", n_tokens)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    with_counts = count_tokens(
        read_documents(spark, data_dir), vocabulary_path("byte_bpe_50k.json")
    )
    return with_counts.select(
        "doc_id",
        octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so `aaa` merges `aa` only once."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_start) % 2 == 0]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "tokens can be counted only for plain byte-level BPE vocabularies"
        )
