"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

If two fingerprints differ in at most k bits and the bits are split into more than k blocks, at
most k blocks differ. Fingerprints are bucketed by each combination of blocks that could match, and
Hamming distances are checked within each bucket. Oversized buckets are split the same way on the
bits that still vary among their members, which bounds bucket size without missing any match.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    shiftleft,
    struct,
)
from pyspark.sql.types import AtomicType

from tillwater.llm.arrays import (
    Ragged,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from tillwater.llm.batches import map_batches, apply_text_udf
from tillwater.llm.tables import document_key, read_documents
from tillwater.llm.text import split_words, xxh64
from tillwater.operators.graphs import connected_components
from tillwater.operators.joins import join_aggregate, union_all
from tillwater.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MATCHING_BLOCKS = 3
BUCKET_SIZE = 256

_FINGERPRINT_BITS = 64
_SEED = 42
_BUCKET_KEYS = ["mask", "bits"]
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_TEXT_BATCH_SIZE = 4096


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `fingerprint`, a long with the bits that are set in more than half of the shingle hashes.

    ASCII letters are lowercased. A text shorter than `shingle_words` is treated as one shingle.
    Null texts and texts with no words get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        chunks = (
            texts.slice(start, _TEXT_BATCH_SIZE)
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        return np.concatenate([_simhash(chunk, shingle_words) for chunk in chunks])

    return docs.withColumn("fingerprint", apply_text_udf(compute_fingerprints, "long"))


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs within `max_distance` bits.

    Identical fingerprints are one node, and each bucket emits a spanning forest instead of all pairs.
    """
    # Any bucket larger than this has enough varying bits to fill every block of another split.
    bucket_size = max(bucket_size, 2**max_distance)
    masks = array([lit(mask).cast("long") for mask in _initial_masks(max_distance)])
    entries = _assign_buckets(fingerprints.select("fingerprint").distinct(), masks)
    small_buckets = []
    while not (
        oversized := _find_oversized_buckets(entries, max_distance, bucket_size)
    ).isEmpty():
        small_buckets.append(entries.join(oversized, _BUCKET_KEYS, "left_anti"))
        entries = materialize(
            _assign_buckets(
                entries.join(oversized, _BUCKET_KEYS), col("finer")
            ).distinct()
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [carryover, [column.to_numpy() for column in batch.columns]]
            )
            bucket_starts = np.flatnonzero(run_start_mask(rows[0], rows[1]))
            carryover = rows[:, bucket_starts[-1] :]
            yield _build_spanning_forest(
                rows[2], np.append(bucket_starts, rows.shape[1]), max_distance
            )

    # Sort by every column so that a retried task produces the same spanning forest.
    members = (
        union_all([*small_buckets, entries])
        .select(*_BUCKET_KEYS, "fingerprint")
        .repartition(*_BUCKET_KEYS)
    )
    return map_batches(
        members.sortWithinPartitions(members.columns),
        verify_candidates,
        "a long, b long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum ID in its group.

    Null and empty texts form one group. Rows that share an ID are grouped independently by text.
    Rows with null IDs are included, but `component_id` is null only if every ID in the group is null.
    """
    fingerprinted = add_fingerprints(docs, shingle_words).select(
        "doc_id", "fingerprint"
    )
    return _add_component_min(
        materialize(fingerprinted), "doc_id", "component_id", max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the first by `document_key`.

    Ties on ID and text are broken by the remaining atomic columns, in ascending order.
    """
    key = struct(*document_key()).alias("key")
    fingerprinted = materialize(
        add_fingerprints(docs, shingle_words).select(key, "fingerprint")
    )
    grouped = _add_component_min(fingerprinted, "key", "first", max_distance)
    canonical_keys = grouped.where(col("key") == col("first")).select("key.*")

    atomic_cols = [
        col("row")[f.name] for f in docs.schema if isinstance(f.dataType, AtomicType)
    ]
    row_number = F.row_number().over(
        Window.partitionBy("rank", "tag").orderBy(atomic_cols)
    )
    ranked = docs.select(*document_key(), struct("*").alias("row")).withColumn(
        "turn", row_number
    )
    return (
        ranked.where("turn = 1")
        .join(canonical_keys, ["rank", "tag"], "left_semi")
        .select("row.*")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    widths = np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    word_indices = Ragged.of_lengths(
        concat_ranges(concat_ranges(words.offsets[:-1], n_shingles), widths), widths
    )
    shingles = pa.LargeListArray.from_arrays(
        word_indices.offsets, words.items.take(word_indices.values)
    )
    hashes = xxh64(pc.binary_join(shingles, pa.scalar(b" ", pa.large_binary())), _SEED)

    # A per-text histogram of each byte's values is much cheaper than summing individual bits.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _add_component_min(
    df: DataFrame, value_col: str, output_col: str, max_distance: int
) -> DataFrame:
    """Add `output_col`, the minimum `value_col` in the connected component of each `fingerprint`."""
    nodes = materialize(
        df.groupBy("fingerprint").agg(F.min(value_col).alias(output_col))
    )
    roots = connected_components(build_similarity_edges(nodes, max_distance)).toDF(
        "fingerprint", "root"
    )
    nodes = nodes.join(roots, "fingerprint", "left")
    nodes = nodes.withColumn("root", coalesce("root", "fingerprint"))
    component_min = nodes.groupBy("root").agg(F.min(output_col).alias(output_col))
    return df.join(
        join_aggregate(nodes.drop(output_col), component_min, ["root"]).drop("root"),
        "fingerprint",
    )


def _initial_masks(max_distance: int) -> list[int]:
    """Return a signed long mask per combination of matching blocks (by default 20, of about 32 bits)."""
    n_blocks = max_distance + MATCHING_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(start, _FINGERPRINT_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, MATCHING_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    exploded = df.select(explode(masks).alias("mask"), "fingerprint")
    return exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _find_oversized_buckets(
    entries: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return buckets over `bucket_size`, with `finer` masks that each add a block of varying bits."""
    varying_mask = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    bucket_stats = entries.groupBy(_BUCKET_KEYS).agg(
        count("*").alias("size"), varying_mask
    )
    all_bits = array(
        [shiftleft(lit(1).cast("long"), bit) for bit in range(_FINGERPRINT_BITS)]
    )
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def extend_mask(block: int) -> Column:
        bits = F.filter(
            varying_bits, lambda _, index: index % (max_distance + 1) == block
        )
        return aggregate(bits, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    finer_masks = array(
        [extend_mask(block) for block in range(max_distance + 1)]
    ).alias("finer")
    return materialize(
        bucket_stats.where(col("size") > bucket_size).select(*_BUCKET_KEYS, finer_masks)
    )


def _build_spanning_forest(
    fingerprints: np.ndarray, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Self-join each bucket and link each fingerprint to the smallest in its connected component."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bucket_ends = offsets[1:][offsets_to_row_indices(offsets)]
    left, step = np.arange(len(fingerprints)), 1
    while len(left := left[left + step < bucket_ends[left]]):
        distances = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + step]).view(np.uint64)
        )
        matches = left[distances <= max_distance]
        roots = _union_roots(roots, node_ids[matches], node_ids[matches + step])
        step += 1
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each pair in `a`, `b`, keeping the smaller root."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
