"""Language identification that labels the spans of mixed-language text.

A word is a run of letters in one script, and can only belong to languages that use that script.
It is scored against those languages by naive Bayes over its character n-grams. The Viterbi
algorithm then finds the best label sequence, with a penalty for each language switch.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from tillwater.llm.arrays import (
    Ragged,
    factorize,
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
    run_start_mask,
)
from tillwater.llm.batches import (
    map_batches,
    apply_text_udf,
    iter_text_chunks,
    sanitized_text,
    with_struct_fields,
)
from tillwater.llm.tables import read_documents
from tillwater.llm.text import (
    all_characters,
    code_points,
    combine_hashes,
    lower_case_table,
    window_hashes,
    window_starts,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MAX_LANGUAGES = 400

# The Unicode blocks of each script. Letters outside them share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_MIN_SCRIPT_SHARE = 0.02
_NGRAM_SIZES = (1, 2, 3, 4)
_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
_BACKGROUND_SHARE = 0.02
# Caps how much a single word, such as a proper name, can count against a language.
_MAX_WORD_EVIDENCE = 6.0
_MAX_CHUNK_CELLS = 16 << 20
_SWEEP_STRIDE = 500
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"


class _WordIndex(NamedTuple):
    """The words in a batch of texts, with their positions and their indices into `distinct`."""

    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    distinct: Ragged

    def scripts(self) -> np.ndarray:
        return _script_table()[self.distinct.values[self.distinct.offsets[:-1]]]

    def grams(self) -> Iterator[Ragged]:
        """For each n-gram size, yield the hash buckets of each space-padded distinct word."""
        codes, offsets = self.distinct
        padded = np.insert(codes, np.concatenate([offsets[:-1], offsets[1:]]), ord(" "))
        for width in _NGRAM_SIZES:
            starts = window_starts(lengths_to_offsets(self.distinct.lengths + 2), width)
            hashes = combine_hashes(
                window_hashes(padded, width)[starts.values], np.uint32(width)
            )
            yield Ragged(hashes >> (32 - _BUCKET_BITS), starts.offsets)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of n-gram buckets, and a mask of the scripts each uses."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def label(self, texts: pa.Array, switch_penalty: float = SWITCH_PENALTY) -> dict:
        """Compute the columns that `identify_languages` adds."""
        lang_names = pa.array([*self.languages, UNDETERMINED])
        words = _find_words(texts if self.languages else pa.repeat("", len(texts)))
        labels = viterbi_decode(
            self._word_scores(words), words.numbers, words.offsets, switch_penalty
        )
        row_indices = offsets_to_row_indices(words.offsets)

        flat_indices = row_indices * len(lang_names) + labels
        letter_counts = np.bincount(
            flat_indices, words.lengths, len(texts) * len(lang_names)
        ).reshape(len(texts), -1)
        total_letters = letter_counts.sum(axis=1)

        first_words = np.flatnonzero(run_start_mask(row_indices, labels))
        last_words = np.append(first_words, len(labels))[1:] - 1
        spans = pa.record_batch(
            {
                "start": words.starts[first_words],
                "end": words.starts[last_words] + words.lengths[last_words],
                "lang": lang_names.take(labels[first_words]),
            }
        )
        span_offsets = np.searchsorted(first_words, words.offsets).astype(np.int32)
        return {
            "lang_pred": lang_names.take(
                np.where(
                    total_letters > 0, letter_counts.argmax(axis=1), len(lang_names) - 1
                )
            ),
            "score": letter_counts.max(axis=1) / np.maximum(total_letters, 1),
            "spans": pa.ListArray.from_arrays(span_offsets, spans.to_struct_array()),
        }

    def _word_scores(self, words: _WordIndex) -> np.ndarray:
        """Return a (language, distinct word) score matrix, shifted so each word's maximum is 0."""
        scripts = words.scripts()
        scores = np.zeros((len(self.languages), len(scripts)), np.float32)
        for ngrams in words.grams():
            word_indices = ngrams.rows
            for row, weights in zip(scores, self.log_probabilities):
                row += np.bincount(
                    word_indices, weights.take(ngrams.values), len(row)
                ) / len(_NGRAM_SIZES)
        # If no language is known to use a script, allow it for all languages.
        allowed = (self.uses_script | ~self.uses_script.any(axis=0))[:, scripts]
        scores -= scores.max(axis=0, where=allowed, initial=-np.inf)
        return np.where(allowed, np.maximum(scores, -_MAX_WORD_EVIDENCE), -np.inf)


def viterbi_decode(
    scores: np.ndarray, symbols: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximize the sum of `scores[label, symbol]` for each sequence.

    Each label switch costs `penalty`. Ties go to the path that ends in the lowest label and
    switches earliest.
    """

    # Score the best path ending in each label, relative to the best path overall.
    def forward_step(positions: np.ndarray, previous: np.ndarray | None) -> np.ndarray:
        current = scores.take(symbols[positions], axis=1)
        if previous is not None:
            current += np.maximum(previous, -penalty)
        return current - current.max(axis=0)

    path_scores = _sweep_states(
        forward_step, np.ones((len(scores), len(symbols)), scores.dtype), offsets
    )

    def backtrack_step(
        reverse_positions: np.ndarray, next_labels: np.ndarray | None
    ) -> np.ndarray:
        positions = len(symbols) - 1 - reverse_positions
        best = path_scores.take(positions, axis=1).argmax(axis=0, keepdims=True)
        return (
            best
            if next_labels is None
            else np.where(
                path_scores[next_labels, positions] >= -penalty, next_labels, best
            )
        )

    return _sweep_states(
        backtrack_step, np.full((1, len(symbols)), -1), len(symbols) - offsets
    )[0, ::-1]


def train_language_model(
    labelled_docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a model on the rows that have a `lang` and at least one letter in `text`.

    Tasks pre-aggregate their counts before the shuffle, and the model size per language is fixed.
    More than `max_languages` labels raise ValueError, which bounds the collect and broadcast.
    """
    training_df = labelled_docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    if training_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"more than {max_languages} languages: raise max_languages")
    partial_counts = map_batches(
        training_df, _count_features, "lang string, feature long, n double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    count_matrix = np.zeros((len(languages), _N_BUCKETS + _N_SCRIPTS))
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[lang_indices, totals["feature"].to_numpy()] = totals["n"].to_numpy()
    ngram_freqs, script_freqs = (
        x / x.sum(axis=1, keepdims=True) for x in np.hsplit(count_matrix, [_N_BUCKETS])
    )
    # Smooth towards a shared background so unseen n-grams don't favour low-resource languages.
    background = (ngram_freqs.sum(axis=0) + 1 / _N_BUCKETS) / (len(languages) + 1)
    smoothed = (1 - _BACKGROUND_SHARE) * ngram_freqs + _BACKGROUND_SHARE * background
    return LanguageModel(
        languages, np.log(smoothed, dtype="f4"), script_freqs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add `spans`, `lang_pred` (the language with most letters) and `score` (its share of them).

    Spans have `start`, `end` (code points, exclusive) and `lang`. Ties in letter count are broken
    alphabetically. Null text, text without letters, and any text scored by an empty model get
    `und` with score 0 and no spans. Only `text` is read, and rows are processed independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    chunk_bytes = _MAX_CHUNK_CELLS // max(len(model.languages), 4)
    predictions = apply_text_udf(
        lambda texts: broadcast_model.value.label(texts, switch_penalty),
        _RESULT_SCHEMA,
        chunk_bytes,
    )
    return with_struct_fields(docs, predictions)


def is_held_out() -> Column:
    """Flag a deterministic quarter of the ids as the holdout set for measuring accuracy.

    The result is null for rows without an id, which are also excluded from training.
    """
    return crc32(col("doc_id").cast("string")) % 4 == 2


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def _sweep_states(
    step_fn: Callable, states: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Fill each column of `states` from the previous one, or from None at a sequence start.

    Long sequences are swept speculatively from many positions at once, each treated as a start.
    Each sweep overwrites the next one's states until it reproduces a stored state, where the two
    have converged (Maleki et al., 2014). The result is exact, and since a few words determine the
    language, the step count barely grows with text length. `states` must be initialized with
    sentinel values that `step_fn` cannot produce.
    """
    is_start = np.zeros(states.shape[1] + 1, bool)
    is_start[offsets] = True
    positions = np.union1d(
        np.flatnonzero(is_start[:-1]), np.arange(0, states.shape[1], _SWEEP_STRIDE)
    )
    previous = None
    while len(positions):
        current = step_fn(positions, previous)
        is_active = (current != states.take(positions, axis=1)).any(axis=0) & ~is_start[
            positions + 1
        ]
        states[:, positions] = current
        positions = positions[is_active] + 1
        previous = current.compress(is_active, axis=1)
    return states


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each language's features: n-grams per bucket, followed by letters per script."""
    totals = defaultdict(lambda: np.zeros(_N_BUCKETS + _N_SCRIPTS))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            ngram_counts, script_counts = np.split(totals[lang.as_py()], [_N_BUCKETS])
            for chunk in iter_text_chunks(texts, _MAX_CHUNK_CELLS // 4):
                words = _find_words(texts[chunk])
                word_counts = np.bincount(words.numbers)
                script_counts += np.bincount(
                    words.scripts(), word_counts * words.distinct.lengths, _N_SCRIPTS
                )
                for ngrams in words.grams():
                    ngram_counts += np.bincount(
                        ngrams.values,
                        np.repeat(word_counts, ngrams.lengths),
                        _N_BUCKETS,
                    )
    for lang, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        lang_names = pa.repeat(lang, len(feature_ids))
        yield pa.record_batch(
            {"lang": lang_names, "feature": feature_ids, "n": counts[feature_ids]}
        )


def _find_words(texts: pa.Array) -> _WordIndex:
    codes, offsets = code_points(texts)
    scripts = _script_table().take(codes)
    is_run_start = np.append(run_start_mask(scripts), True)
    is_run_start[offsets] = True
    runs = Ragged(lower_case_table().take(codes), np.flatnonzero(is_run_start))
    is_word = row_sums(_letter_table().take(codes), runs.offsets) > 0
    starts = runs.offsets[:-1][is_word]
    word_offsets = np.searchsorted(starts, offsets)

    word_ids, vocabulary = factorize(runs.to_binary().filter(is_word))
    vocabulary_bytes = Ragged.of_bytes(vocabulary)
    return _WordIndex(
        word_offsets,
        starts - np.repeat(offsets[:-1], np.diff(word_offsets)),
        runs.lengths[is_word],
        word_ids,
        Ragged(vocabulary_bytes.values.view(np.uint32), vocabulary_bytes.offsets // 4),
    )


@cache
def _letter_table() -> np.ndarray:
    return np.strings.isalpha(all_characters())


@cache
def _script_table() -> np.ndarray:
    """Map letters, and marks within a script's blocks, to 1-based script ids; all else to 0."""
    is_letter = _letter_table()
    scripts = np.where(is_letter, _N_SCRIPTS - 1, 0).astype(np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            codes = np.arange(first, last + 1)
            scripts[codes[is_letter[codes]]] = script_id
            for code in codes[~is_letter[codes]]:
                if unicodedata.category(chr(code)).startswith("M"):
                    scripts[code] = script_id
    return scripts
