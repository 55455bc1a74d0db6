"""Shuffle matching text fragments by key and join the comparison results back to each document.

A *mark* is a range of consecutive window start positions in a document. A *record* is a mark with
a `key` and optional extra fields describing its text. There are hundreds of records per document,
so they are shuffled as compressed arrays, one row per task and bucket, rather than one row each.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tillwater.llm.arrays import (
    Ragged,
    coalesce_arrays,
    factorize,
    row_indices_at,
    run_start_mask,
)
from tillwater.llm.batches import map_batches, iter_text_chunks, sanitized_text
from tillwater.llm.tables import document_key
from tillwater.llm.text import combine_hashes

MARK_DTYPE = np.dtype(
    [("rank", "<i8"), ("tag", "<i4"), ("start", "<i4"), ("count", "<i4")]
)
ANCHOR_DTYPE = np.dtype([*MARK_DTYPE.descr, ("key", "<u8")])

_BUFFER_BYTES = 24 << 20
_PACK_SCHEMA = "bucket long, settled boolean, size long, pack binary"
# Anchor hash collisions cost extra work but do not affect correctness, so a truncated key is enough.
_ANCHOR_KEY_MASK = (1 << 48) - 1

Reducer = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ComparisonPass:
    """One pass over the corpus that compares records with the same key.

    `propose` generates records from a chunk of documents. `fold` reduces any set of records to
    those that still need comparing, plus the marks that are already final. It also runs as a
    map-side combiner, so a task sends a passage once however many of its documents repeat it.
    `conclude` yields the remaining marks from all records in a bucket, by default using `fold`.
    """

    record: np.dtype
    propose: Callable[[pa.RecordBatch], Iterator[np.ndarray]]
    fold: Reducer
    conclude: Callable[[Iterator[np.ndarray]], Iterator[np.ndarray]] | None = None


@dataclass(frozen=True)
class ShuffleLayout:
    """Shuffle sizing: one bucket per `bucket_bytes` of text, at most `fan_out` targets per task.

    With more buckets than `fan_out`, records are shuffled in several hops to keep payloads large.
    """

    bucket_bytes: int = 16 << 20
    fan_out: int = 4096


class Corpus:
    """Documents keyed by `document_key`, and the shuffle plan for bucketing their records."""

    def __init__(self, docs: DataFrame, layout: ShuffleLayout):
        self.rows = docs.select(
            *document_key(), "doc_id", sanitized_text().alias("text")
        )
        n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(n_bytes // layout.bucket_bytes, n_partitions)
        self._hops = [_ShuffleHop(n_buckets, stride=1)]
        while (stride := self._hops[0].stride * layout.fan_out) < n_buckets:
            self._hops.insert(0, _ShuffleHop(n_buckets, stride))

    def marked(
        self, comparison: ComparisonPass, among: DataFrame, how: str
    ) -> DataFrame:
        """Run `comparison` on the documents in `among` and join the resulting `marks` to the corpus.

        Marks are a flat list of starts and counts. Every such join partitions the documents the
        same way, so Spark shuffles their text only once per query. Rows are sorted so that a
        retried task reduces and emits exactly the same records as the original attempt.
        """
        first_hop = self._hops[0]

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[rows]
                for batch in batches
                for rows in iter_text_chunks(batch["text"])
            )
            candidates = (
                part for chunk in chunks for part in comparison.propose(chunk)
            )
            for records, marks in map(
                comparison.fold, coalesce_arrays(candidates, _BUFFER_BYTES)
            ):
                yield first_hop.pack_records(records)
                yield first_hop.pack_marks(marks)

        def reduce_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            final_marks: list[np.ndarray] = []
            parts = coalesce_arrays(
                _unpack_records(batches, comparison.record, final_marks), _BUFFER_BYTES
            )
            finalize = comparison.conclude or partial(
                _reduce_chunks, fold=comparison.fold
            )
            return map(
                first_hop.pack_marks,
                coalesce_arrays(chain(finalize(parts), final_marks), _BUFFER_BYTES),
            )

        record_buckets = self._deliver(
            map_batches(among, map_partition, _PACK_SCHEMA), comparison.record
        )
        mark_buckets = self._deliver(
            record_buckets.applyInArrow(reduce_bucket, _PACK_SCHEMA), MARK_DTYPE
        )
        marks = mark_buckets.applyInArrow(
            _group_marks_by_document, "rank long, tag int, marks array<int>"
        )
        return self.rows.join(marks, ["rank", "tag"], how).sortWithinPartitions(
            "rank", "tag"
        )

    def _deliver(self, packed: DataFrame, dtype: np.dtype) -> GroupedData:
        for hop in self._hops[1:]:
            packed = packed.groupBy("bucket").applyInArrow(
                hop.relay(dtype), _PACK_SCHEMA
            )
        return packed.groupBy("bucket")


@dataclass(frozen=True)
class _ShuffleHop:
    """One shuffle stage, which routes records to within `stride` of their target bucket."""

    n_buckets: int
    stride: int

    def pack_records(self, records: np.ndarray) -> pa.RecordBatch:
        return _serialize_buckets(
            records, self._next_stop(records["key"]), settled=False
        )

    def pack_marks(self, marks: np.ndarray) -> pa.RecordBatch:
        marks = merge_marks(marks)
        doc_hashes = combine_hashes(
            marks["rank"].astype(np.uint64), marks["tag"].astype(np.uint64)
        )
        return _serialize_buckets(
            marks, self._next_stop(doc_hashes >> 32), settled=True
        )

    def relay(self, dtype: np.dtype) -> Callable:
        def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(
                    self.pack_records,
                    coalesce_arrays(_deserialize_buckets(batch, dtype), _BUFFER_BYTES),
                )
                yield from map(
                    self.pack_marks,
                    coalesce_arrays(_deserialize_marks(batch), _BUFFER_BYTES),
                )

        return rebucket

    def _next_stop(self, hashes: np.ndarray) -> np.ndarray:
        salt = TaskContext.get().partitionId() % self.stride
        return hashes % self.n_buckets // self.stride * self.stride + salt


def place(
    dtype: np.dtype,
    docs: pa.RecordBatch,
    offsets: np.ndarray,
    positions: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Build records for `positions` in a chunk whose documents start at `offsets`."""
    rows = row_indices_at(offsets, positions)
    records = np.zeros(len(positions), dtype)
    records["rank"], records["tag"] = (
        docs["rank"].to_numpy()[rows],
        docs["tag"].to_numpy()[rows],
    )
    records["start"], records["count"] = positions - offsets[rows], counts
    return records


def mark_shared(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate anchors by key and mark every anchor whose key occurs more than once."""
    anchors["key"] &= _ANCHOR_KEY_MASK
    group_ids, _ = factorize(np.ascontiguousarray(anchors["key"]))
    is_shared = np.bincount(group_ids)[group_ids] > 1
    is_first = run_start_mask(np.maximum.accumulate(group_ids))
    return anchors.compress(is_first), to_marks(anchors.compress(is_shared))


def mark_later(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate records that differ only in position: keep the earliest and mark the rest."""
    group_ids = _factorize_by_bytes(records, slice(MARK_DTYPE.itemsize, None))
    earliest = np.arange(len(records))
    for field in ("rank", "tag", "start"):
        values = records[field][earliest].astype(np.int64)
        candidate_groups = group_ids[earliest]
        group_min = np.full(len(records), np.iinfo(np.int64).max)
        np.minimum.at(group_min, candidate_groups, values)
        earliest = earliest[values == group_min[candidate_groups]]
    # Duplicate rows produce records tied for the earliest position. Keep one and mark none of them.
    _, unique_indices = np.unique(group_ids[earliest], return_index=True)
    return records.take(earliest[unique_indices]), np.delete(
        to_marks(records), earliest
    )


def to_marks(records: np.ndarray) -> np.ndarray:
    return records[list(MARK_DTYPE.names)].astype(MARK_DTYPE)


def merge_marks(marks: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent marks, sorted by start within each document."""
    doc_codes = _factorize_by_bytes(marks, slice(MARK_DTYPE.fields["start"][1]))
    sort_keys = doc_codes << 32 | marks["start"]
    order = np.argsort(sort_keys)
    first_indices, lengths = _merge_runs(sort_keys[order], marks["count"][order])
    merged = marks.take(order[first_indices])
    merged["count"] = lengths
    return merged


def marked_runs(
    marks: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and length of each maximal run covered by marked windows of `width`."""
    ragged = Ragged.of_lists(marks)
    rows = ragged.rows[::2]
    starts = ragged.values[::2]
    counts = ragged.values[1::2]
    first_indices, lengths = _merge_runs(rows << 32 | starts, counts + (width - 1))
    return rows[first_indices], starts[first_indices].astype(np.int64), lengths


def coverage_mask(marks: pa.Array, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask of the chunk positions covered by a marked window of `width`."""
    rows, starts, lengths = marked_runs(marks, width)
    return run_mask(offsets[rows] + starts, lengths, offsets[-1])


def run_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside the given sorted runs."""
    boundaries = np.column_stack([starts, starts + lengths]).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def removed_spans(marks: pa.Array, width: int) -> pa.ListArray:
    """Return the runs from `marked_runs` as a list of `start`, `end` structs per row."""
    rows, starts, lengths = marked_runs(marks, width)
    spans = pa.record_batch(
        {"start": starts, "end": starts + lengths}
    ).to_struct_array()
    offsets = np.searchsorted(rows, np.arange(len(marks) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, spans)


def _merge_runs(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs that overlap or touch, returning each merged run's first index and length."""
    if len(starts) == 0:
        return starts, starts
    max_ends = np.maximum.accumulate(starts + lengths)
    first_indices = np.flatnonzero(np.append(True, starts[1:] > max_ends[:-1]))
    return (
        first_indices,
        max_ends[np.append(first_indices[1:], len(starts)) - 1] - starts[first_indices],
    )


def _factorize_by_bytes(records: np.ndarray, byte_range: slice) -> np.ndarray:
    return factorize(
        Ragged.of_matrix(_to_byte_matrix(records)[:, byte_range]).to_binary()
    )[0]


def _to_byte_matrix(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.itemsize)


def _reduce_chunks(parts: Iterable[np.ndarray], fold: Reducer) -> Iterator[np.ndarray]:
    reduced = None
    for part in parts:
        reduced, marks = fold(
            part if reduced is None else np.concatenate([reduced, part])
        )
        yield marks


def _group_marks_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    marks = np.empty(0, MARK_DTYPE)
    incoming_marks = (part for batch in batches for part in _deserialize_marks(batch))
    for part in coalesce_arrays(incoming_marks, _BUFFER_BYTES):
        marks = merge_marks(np.concatenate([marks, part]))
    doc_starts = np.flatnonzero(run_start_mask(marks["rank"], marks["tag"]))
    flat_values = np.column_stack([marks["start"], marks["count"]]).ravel()
    mark_lists = Ragged(flat_values, 2 * np.append(doc_starts, len(marks))).to_lists()
    ranks = marks["rank"][doc_starts]
    tags = marks["tag"][doc_starts]
    yield pa.record_batch({"rank": ranks, "tag": tags, "marks": mark_lists})


def _unpack_records(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, marks_out: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the records in serialized batches, appending any marks to `marks_out`."""
    for batch in batches:
        marks_out += _deserialize_marks(batch)
        yield from _deserialize_buckets(batch, dtype)


def _serialize_buckets(
    records: np.ndarray, buckets: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Serialize one row per bucket, byte-transposing numeric fields so their zeros compress well."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    sizes = np.diff(bucket_starts, append=len(order))
    payloads = []
    for start, size in zip(bucket_starts, sizes):
        rows = _to_byte_matrix(records.take(order[start : start + size]))
        numeric_bytes, extra_bytes = np.hsplit(rows, [ANCHOR_DTYPE.itemsize])
        payloads.append(
            pa.compress(
                numeric_bytes.T.tobytes() + extra_bytes.tobytes(), "zstd", asbytes=True
            )
        )
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]].astype(np.int64),
            "settled": np.full(len(bucket_starts), settled),
            "size": sizes,
            "pack": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_marks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return _deserialize_buckets(batch, MARK_DTYPE, settled=True)


def _deserialize_buckets(
    batch: pa.RecordBatch, dtype: np.dtype, settled: bool = False
) -> Iterator[np.ndarray]:
    n_planes = min(dtype.itemsize, ANCHOR_DTYPE.itemsize)
    for row in batch.to_pylist():
        if row["settled"] == settled:
            size = row["size"]
            data = pa.decompress(row["pack"], size * dtype.itemsize, "zstd")
            numeric_bytes, extra_bytes = np.split(
                np.frombuffer(data, np.uint8), [size * n_planes]
            )
            records = np.empty(size, dtype)
            _to_byte_matrix(records)[:, :n_planes] = numeric_bytes.reshape(
                n_planes, size
            ).T
            _to_byte_matrix(records)[:, n_planes:] = extra_bytes.reshape(
                size, dtype.itemsize - n_planes
            )
            yield records
