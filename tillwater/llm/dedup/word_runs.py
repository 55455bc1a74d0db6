"""Deduplicate word sequences across a corpus using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into it by the
same offset, smaller than the period. Two identical windows therefore share a shorter *anchor*
that starts at a cover position in both documents. Only anchors are hashed and compared across the
whole corpus. Shared anchors are then expanded to the windows containing them, and each window is
compared with its earliest occurrence, which avoids pairwise comparison of duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from tillwater.llm.arrays import Ragged, factorize, row_indices_at
from tillwater.llm.batches import map_batches, iter_text_chunks
from tillwater.llm.dedup import marks
from tillwater.llm.tables import read_documents
from tillwater.llm.text import combine_hashes, split_words, window_starts, xxh64

# Windows are treated as equal if they match on 96 bits taken from two independent hashes.
_WINDOW_DTYPE = np.dtype([*marks.ANCHOR_DTYPE.descr, ("check", "<u4")])
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start long, end long>>, kept_text string"
)

REPEATED_WORDS_SQL = r"""
WITH words AS (
  SELECT doc_id, generate_subscripts(list, 1) AS i, unnest(list) AS word
  FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)),
windows AS (
  SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS sequence
  FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
  SELECT doc_id, i, word,
         size = 20 AND row_number() OVER (PARTITION BY sequence ORDER BY doc_id, i) > 1 AS again
  FROM windows),
covered AS (
  SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY i ROWS 19 PRECEDING) AS removed
  FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows of `width` words with a difference cover (by default 4 of every 13 positions)."""

    width: int = 20
    period: int = 13
    cover: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self) -> None:
        differences = {(a - b) % self.period for a in self.cover for b in self.cover}
        if len(differences) < self.period or self.period > self.width:
            raise ValueError(
                "the cover must give every difference, in a period within a window"
            )

    def anchors(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the anchors at cover positions, each representing the windows that contain it."""
        anchor_width = self.width - self.period + 1
        words = split_words(docs["text"])
        starts = window_starts(words.offsets, anchor_width)
        relative_starts = starts.values - np.repeat(words.offsets[:-1], starts.lengths)
        positions = starts.values[
            np.isin(relative_starts % self.period, np.mod(self.cover, self.period))
        ]

        rows = row_indices_at(words.offsets, positions)
        first_starts = np.maximum(positions - self.period + 1, words.offsets[rows])
        counts = (
            np.minimum(positions, words.offsets[rows + 1] - self.width)
            - first_starts
            + 1
        )
        anchors = marks.place(
            marks.ANCHOR_DTYPE, docs, words.offsets, first_starts, counts
        )
        word_ids, vocabulary = factorize(words.items)
        anchors["key"] = _hash_windows_at(
            xxh64(vocabulary, seed=0)[word_ids], positions, anchor_width
        )
        yield anchors.compress(counts > 0)

    def extensions(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield hashed records for the windows that contain a shared anchor."""
        words = split_words(docs["text"])
        positions = np.flatnonzero(marks.coverage_mask(docs["marks"], words.offsets, 1))
        windows = marks.place(
            _WINDOW_DTYPE, docs, words.offsets, positions, np.ones_like(positions)
        )
        word_ids, vocabulary = factorize(words.items)
        windows["key"] = _hash_windows_at(
            xxh64(vocabulary, seed=1)[word_ids], positions, self.width
        )
        windows["check"] = (
            _hash_windows_at(xxh64(vocabulary, seed=2)[word_ids], positions, self.width)
            >> 32
        )
        yield windows

    def cut(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(docs["text"])
        is_removed = marks.coverage_mask(docs["marks"], words.offsets, self.width)
        kept_indices = Ragged(np.arange(len(is_removed)), words.offsets).where(
            ~is_removed
        )
        kept_words = pa.LargeListArray.from_arrays(
            kept_indices.offsets, words.items.take(kept_indices.values)
        )
        kept_text = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].cast(pa.int64()),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(words.offsets) - kept_indices.lengths,
                "removed": marks.removed_spans(docs["marks"], self.width),
                "kept_text": kept_text.cast(pa.string()),
            }
        )


def remove_repeated_words(
    docs: DataFrame,
    windows: WordWindows = WordWindows(),
    layout: marks.ShuffleLayout = marks.ShuffleLayout(),
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Returns each row's `doc_id`, `n_words`, `n_removed`, the `removed` spans of word positions and
    the `kept_text`, joined by single spaces. Windows are matched against the original input and may
    overlap their earlier occurrence. A null or empty text has no words. Documents are ordered by
    `document_key`, so duplicate rows count as one document and get the same result.
    """
    corpus = marks.Corpus(docs, layout)
    anchor_pass = marks.ComparisonPass(
        marks.ANCHOR_DTYPE, windows.anchors, marks.mark_shared
    )
    window_pass = marks.ComparisonPass(
        _WINDOW_DTYPE, windows.extensions, marks.mark_later
    )
    candidates = corpus.marked(anchor_pass, among=corpus.rows, how="inner")

    def remove_marked_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                windows.cut(batch[rows]) for rows in iter_text_chunks(batch["text"])
            )

    return map_batches(
        corpus.marked(window_pass, among=candidates, how="left"),
        remove_marked_words,
        _RESULT_SCHEMA,
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and the SHA-256 of its remaining text."""
    deduplicated = remove_repeated_words(read_documents(spark, data_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def _hash_windows_at(
    word_hashes: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Hash the window of `width` words starting at each of `positions`."""
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(width):
        hashes = combine_hashes(hashes, word_hashes[offset:].take(positions))
    return hashes
