"""Byte-level exact substring deduplication using per-shard suffix arrays.

Shards are partitioned by content, so all duplicates of a window are co-located and no merge is
needed. A window's *minimizer* is its lowest-hashing substring of one third its width. Consecutive
windows with the same minimizer form a *segment*. A first pass finds minimizers that occur more
than once, since only their segments can contain duplicates. Those segments are deduplicated and
shuffled by minimizer. Each shard then sorts its suffixes and identifies duplicates as adjacent
suffixes with a long common prefix.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, sha2, size

from tillwater.llm.arrays import (
    Ragged,
    coalesce_arrays,
    row_indices_at,
    row_sums,
    run_start_mask,
)
from tillwater.llm.batches import map_batches, iter_text_chunks
from tillwater.llm.dedup import marks
from tillwater.llm.dedup.spill import SpillManager
from tillwater.llm.dedup.suffix_sorting import iter_suffixes_descending
from tillwater.llm.tables import read_documents
from tillwater.llm.text import window_hashes, xxh64
from tillwater.storage.scratch import scratch_folder

WINDOW_BYTES = 100
SHARD_LAYOUT = marks.ShuffleLayout(bucket_bytes=8 << 20)
HOT_KEY_SEGMENTS = 4096

_HOT_KEY_SAMPLE_HITS = 16
_MAX_HOT_KEYS = 1_000_000
_WINDOWS_PER_PIECE = 4
_WINDOW_BATCH_SIZE = 1 << 16
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "removed array<struct<start long, end long>>, kept binary"
)


@dataclass(frozen=True)
class _ByteWindows:
    width: int
    space: SpillManager
    crowded: Broadcast | None = None

    @property
    def minimizer_width(self) -> int:
        return self.width // 3

    @cached_property
    def segment(self) -> np.dtype:
        """The segment record dtype. Bytes are padded with 0xFF, which never occurs in UTF-8."""
        max_length = 2 * self.width - self.minimizer_width
        return np.dtype([*marks.ANCHOR_DTYPE.descr, ("bytes", "u1", max_length)])

    def minimizers(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield anchor records for all segments, keyed by minimizer."""
        return self._segments(docs, marks.ANCHOR_DTYPE, self._all_starts(docs))

    def shared_segments(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        start_mask = marks.coverage_mask(
            docs["marks"], Ragged.of_bytes(docs["text"]).offsets, 1
        )
        return self._segments(docs, self.segment, start_mask)

    def surroundings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the minimizer key and content hash of each segment."""
        for docs in batches:
            for segments in self._segments(docs, self.segment, self._all_starts(docs)):
                hashes = {
                    "key": segments["key"],
                    "digest": _hash_rows(segments["bytes"]),
                }
                yield pa.record_batch(
                    {name: x.astype(np.int64) for name, x in hashes.items()}
                )

    def repeats_in_shard(self, chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield marks for windows in a shard's segments that duplicate an earlier window."""
        segments = self.space.concatenate(chunks, np.empty(0, self.segment))
        n_distinct = 0
        for distinct, duplicate_marks in map(
            marks.mark_later, self.space.blocks(segments)
        ):
            segments[n_distinct : n_distinct + len(distinct)] = distinct
            n_distinct += len(distinct)
            yield duplicate_marks
        yield from self._later_windows(self._with_company(segments[:n_distinct]))

    def cut(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        data = Ragged.of_bytes(docs["text"])
        is_removed = marks.coverage_mask(docs["marks"], data.offsets, self.width)
        n_removed = row_sums(is_removed, data.offsets)
        retained_bytes = Ragged.of_lengths(
            data.values[~is_removed], data.lengths - n_removed
        )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].cast(pa.int64()),
                "n_bytes": data.lengths,
                "n_removed": n_removed,
                "removed": marks.removed_spans(docs["marks"], self.width),
                "kept": retained_bytes.to_binary().cast(pa.binary()),
            }
        )

    def _all_starts(self, docs: pa.RecordBatch) -> np.ndarray:
        data = Ragged.of_bytes(docs["text"])
        counts = np.maximum(data.lengths - self.width + 1, 0)
        return marks.run_mask(data.offsets[:-1], counts, len(data.values))

    def _segments(
        self, docs: pa.RecordBatch, dtype: np.dtype, start_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield segments for the window starts in `start_mask`, in size-limited chunks."""
        data, offsets = Ragged.of_bytes(docs["text"])
        (max_length,) = self.segment["bytes"].shape
        for base in range(0, len(data), _WINDOW_BATCH_SIZE):
            starts = np.flatnonzero(start_mask[base : base + _WINDOW_BATCH_SIZE])
            if len(starts) == 0:
                continue
            chunk = np.pad(data[base : base + starts[-1] + self.width], (0, max_length))
            boundaries, keys = self._group_starts(chunk, starts)
            counts = np.diff(boundaries, append=len(starts))
            records = marks.place(
                dtype, docs, offsets, base + starts[boundaries], counts
            )
            records["key"] = keys
            if dtype == self.segment:
                in_segment = np.arange(max_length) < counts[:, None] + self.width - 1
                segment_bytes = sliding_window_view(chunk, max_length)[
                    starts[boundaries]
                ]
                records["bytes"] = np.where(in_segment, segment_bytes, 0xFF)
            yield records

    def _group_starts(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group windows into segments and return each segment's first index in `starts` and key.

        To reduce skew, segments with a hot minimizer are split into pieces of a few windows,
        keyed by the bytes those windows share. Identical windows still get the same key, but the
        hot minimizer's load is spread across shards.
        """
        anchors = _minimizer_positions(data, self.minimizer_width, self.width)[starts]
        is_boundary = run_start_mask(anchors, starts - np.arange(len(starts)))
        keys = _hash_rows(
            sliding_window_view(data, self.minimizer_width)[anchors[is_boundary]]
        )
        is_hot = (
            _count_occurrences(keys, self.crowded.value if self.crowded else keys[:0])
            > 0
        )
        if not is_hot.any():
            return np.flatnonzero(is_boundary), keys

        segment_ids = np.cumsum(is_boundary) - 1
        key_starts = starts + (anchors - starts) % _WINDOWS_PER_PIECE
        boundaries = np.flatnonzero(
            is_boundary | (is_hot[segment_ids] & run_start_mask(key_starts))
        )
        keys = keys[segment_ids[boundaries]]
        is_split = is_hot[segment_ids[boundaries]]
        key_width = self.width - _WINDOWS_PER_PIECE + 1
        keys[is_split] = _hash_rows(
            sliding_window_view(data, key_width)[key_starts[boundaries[is_split]]]
        )
        return boundaries, keys

    def _with_company(self, segments: np.ndarray) -> np.ndarray:
        """Drop segments with a unique key, since windows within a segment are all distinct."""
        keys = self.space.concatenate(
            self.space.blocks(segments["key"]), np.empty(0, np.uint64)
        )
        keys.sort()
        chunks = (
            x.compress(_count_occurrences(x["key"], keys) > 1)
            for x in self.space.blocks(segments)
        )
        return self.space.concatenate(chunks, segments[:0])

    def _later_windows(self, segments: np.ndarray) -> Iterator[np.ndarray]:
        """Suffix-sort the concatenated segments and mark all but each window's first occurrence."""
        offsets = self.space.zeros(len(segments) + 1)
        np.add(segments["count"], self.width - 1, out=offsets[1:])
        np.cumsum(offsets, out=offsets)
        text = (
            block["bytes"][block["bytes"] != 0xFF]
            for block in self.space.blocks(segments)
        )
        suffixes = map(
            np.column_stack, iter_suffixes_descending(text, self.width, self.space)
        )

        pending_run = np.empty(0, marks.ANCHOR_DTYPE)
        n_runs = 0
        for positions, lcp in map(
            np.transpose, coalesce_arrays(suffixes, 16 * self.space.block)
        ):
            run_ids = n_runs + np.cumsum(lcp < self.width)
            n_runs = run_ids[-1]
            is_candidate = (lcp == self.width) | np.append(lcp[1:] == self.width, True)
            positions = positions[is_candidate]
            run_ids = run_ids[is_candidate]
            segment_ids = row_indices_at(offsets, positions)
            relative_positions = positions - offsets[segment_ids]
            # Suffixes near the end of a segment cross into the next one and are not valid windows.
            is_window = relative_positions < segments["count"][segment_ids]

            windows = np.ones(is_window.sum(), marks.ANCHOR_DTYPE)
            for field in ("rank", "tag", "start"):
                windows[field] = segments[field][segment_ids[is_window]]
            windows["start"] += relative_positions[is_window]
            windows["key"] = run_ids[is_window]
            earliest, duplicate_marks = marks.mark_later(
                np.concatenate([pending_run, windows])
            )
            pending_run = earliest[earliest["key"] == n_runs]
            yield duplicate_marks


def remove_repeated_bytes(
    docs_df: DataFrame,
    width: int = WINDOW_BYTES,
    layout: marks.ShuffleLayout = SHARD_LAYOUT,
    space: SpillManager | None = None,
    crowded_segments: int = HOT_KEY_SEGMENTS,
) -> DataFrame:
    """Remove every window of `width` bytes that duplicates an earlier window in the corpus.

    Returns each row's `doc_id`, `n_bytes`, `n_removed`, the `removed` spans and the `kept` bytes,
    which may begin or end mid-character. Windows are matched against the original input, may
    overlap their earlier occurrence and never cross documents. Null or empty texts have no bytes.
    Documents are ordered by `document_key`, so duplicate rows count as one document and get the
    same result.

    Large shards spill to `space`, which defaults to the shared scratch folder if it is a mounted
    path. Minimizers with roughly `crowded_segments` or more distinct segments are treated as hot
    keys and spread across all shards.
    """
    if width < _WINDOWS_PER_PIECE:
        raise ValueError(f"a window needs at least {_WINDOWS_PER_PIECE} bytes")
    corpus = marks.Corpus(docs_df, layout)
    windows = _ByteWindows(width, space or _shared_workspace(docs_df.sparkSession))
    skew_aware = replace(
        windows, crowded=_find_hot_minimizers(corpus.rows, windows, crowded_segments)
    )

    minimizer_pass = marks.ComparisonPass(
        marks.ANCHOR_DTYPE, windows.minimizers, marks.mark_shared
    )
    shard_pass = marks.ComparisonPass(
        skew_aware.segment,
        skew_aware.shared_segments,
        marks.mark_later,
        skew_aware.repeats_in_shard,
    )
    candidates_df = corpus.marked(minimizer_pass, among=corpus.rows, how="inner")

    def remove_marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                windows.cut(batch[chunk]) for chunk in iter_text_chunks(batch["text"])
            )

    return map_batches(
        corpus.marked(shard_pass, among=candidates_df, how="left"),
        remove_marked,
        _RESULT_SCHEMA,
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of removed duplicate bytes and a digest of the remainder."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _shared_workspace(spark: SparkSession) -> SpillManager:
    spill_dir = scratch_folder(spark, "spill")
    return SpillManager(
        spill_dir.removeprefix("file:") if spill_dir.startswith("file:") else None
    )


def _find_hot_minimizers(
    df: DataFrame, windows: _ByteWindows, min_segments: int
) -> Broadcast:
    """Find hot minimizers and broadcast their sorted keys (at most 8 MB).

    Like range partition bounds, the keys are estimated from a sample because they only determine
    where windows are compared. The choice of keys does not affect the result.
    """
    sample_df = df.sample(min(_HOT_KEY_SAMPLE_HITS / min_segments, 1.0), seed=0)
    segments_df = map_batches(sample_df, windows.surroundings, "key long, digest long")
    counts_df = segments_df.distinct().groupBy("key").count()
    counts_df = counts_df.where(col("count") >= min(_HOT_KEY_SAMPLE_HITS, min_segments))
    hot_keys = (
        counts_df.orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()["key"]
        .to_numpy()
    )
    return df.sparkSession.sparkContext.broadcast(np.sort(hot_keys.astype(np.uint64)))


def _minimizer_positions(data: np.ndarray, gram_width: int, width: int) -> np.ndarray:
    """Return the position of each window's lowest-hashing n-gram, taking the leftmost on ties."""
    hashes = window_hashes(data.astype(np.uint32), gram_width)
    rolling_min = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    n_covered, n_grams = 1, width - gram_width + 1
    while n_covered < n_grams:
        step = min(n_covered, n_grams - n_covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_covered += step
    return rolling_min & 0x7FFFFFFF


def _count_occurrences(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, keys, "right") - np.searchsorted(
        sorted_keys, keys
    )


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    return xxh64(Ragged.of_matrix(matrix).to_binary(), seed=0)
