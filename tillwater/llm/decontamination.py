"""Detect benchmark passages in a corpus using approximate string matching.

By the q-gram lemma, a passage of m characters and a text within k edits of it share at least
m + 1 - q(k + 1) q-grams, all on k + 1 adjacent diagonals. Shared q-grams are counted in
overlapping bands of diagonals (Rasmussen et al., 2006), and only regions that reach this
threshold are verified by banded alignment. The filter has no false negatives.

Before comparison, texts are lowercased and each run of non-alphanumeric characters is collapsed
to a single space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)

from tillwater.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    chunk_row_ranges,
    concat_ranges,
    row_indices_at,
    run_start_mask,
)
from tillwater.llm.batches import apply_text_udf, unique_column_name, sanitized_text
from tillwater.llm.tables import read_benchmark, read_documents
from tillwater.llm.text import (
    all_characters,
    code_points,
    lower_case_table,
    window_hashes,
    window_starts,
)
from tillwater.storage.scratch import StageMaterializer

BLOCK_CHARS = 4_000_000

_LEAKS_TYPE = "array<struct<item_id: long, n_passages: long, edits: long>>"
_SPACE, _GAP = 32, 0
_HITS_AT_ONCE = 500_000
_ALIGNMENT_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds. A leak is a benchmark passage found in a text within `max_edits`.

    A passage is any `passage_chars` consecutive characters of an item. A shorter item is a single
    passage with a proportionally smaller edit budget, capped so that one q-gram stays intact.
    Items shorter than `min_chars`, such as "yes", are ignored because they would match by chance.
    """

    q: int = 11
    passage_chars: int = 64
    max_edits: int = 4
    min_chars: int = 24

    def __post_init__(self) -> None:
        if (
            self.q > self.min_chars
            or self.q * (self.max_edits + 1) > self.passage_chars
        ):
            raise ValueError(
                "the edits could destroy every q-gram of a passage: lower q"
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            lengths * self.max_edits // self.passage_chars, lengths // self.q - 1
        )


class PassageIndex:
    """An inverted q-gram index over concatenated benchmark items.

    Each passage is identified by its start position.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, config: MatchConfig):
        self._matching = config
        self._item_ids = item_ids
        items = normalize_texts(texts)
        items = items.where(np.repeat(items.lengths >= config.min_chars, items.lengths))
        self._codes, self._offsets = items

        self._length = np.minimum(items.lengths, config.passage_chars)
        self._budget = config.edit_budget(self._length)
        self._needed = self._length + 1 - config.q * (self._budget + 1)

        positions = window_starts(self._offsets, config.q).values
        hashes = window_hashes(self._codes, config.q)[positions]
        self._grams, counts = np.unique(hashes, return_counts=True)
        self._postings = Ragged.of_lengths(positions[np.argsort(hashes)], counts)
        self._sieve_shift = max(27 - len(self._grams).bit_length(), 6)
        self._sieve = np.zeros(1 << (32 - self._sieve_shift), bool)
        self._sieve[self._grams >> self._sieve_shift] = True

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's matched items, with passage counts and minimum edit distances."""
        # Separate the texts with gaps too wide for an alignment to cross.
        gap_width = self._matching.max_edits + 1
        normalized = normalize_texts(texts)
        codes = np.insert(
            normalized.values, np.repeat(normalized.offsets[1:], gap_width), _GAP
        )
        offsets = lengths_to_offsets(normalized.lengths + gap_width)

        # A copied item matches at every position, so pack (text, passage, edits) into one integer.
        shape = (len(texts) + 1, len(self._codes) + 1, self._matching.max_edits + 1)
        packed = [np.empty(0, np.int64)]
        for text_positions, item_positions in self._hits(codes):
            regions = self._regions(text_positions, item_positions)
            for start in range(0, len(regions), _ALIGNMENT_BATCH_SIZE):
                passages, min_diagonals = regions[
                    start : start + _ALIGNMENT_BATCH_SIZE
                ].T
                items = row_indices_at(self._offsets, passages)
                edits, midpoints = self._align(
                    codes, passages, self._length[items], min_diagonals
                )
                matches = np.array(
                    [row_indices_at(offsets, midpoints), passages, edits]
                )
                within_budget = edits <= self._budget[items]
                packed.append(
                    np.unique(np.ravel_multi_index(matches[:, within_budget], shape))
                )
        matches = np.unravel_index(np.unique(np.concatenate(packed)), shape)
        return self._per_item(*matches, len(texts))

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and item positions of shared q-grams, in batches overlapping by a passage."""
        hashes = window_hashes(codes, self._matching.q)
        text_positions = np.flatnonzero(self._sieve.take(hashes >> self._sieve_shift))
        gram_indices = np.searchsorted(self._grams, hashes[text_positions])
        is_shared = (
            self._grams.take(gram_indices, mode="clip") == hashes[text_positions]
        )
        text_positions = text_positions[is_shared]
        gram_indices = gram_indices[is_shared]
        starts = self._postings.offsets[gram_indices]
        counts = self._postings.offsets[gram_indices + 1] - starts
        overlap = self._matching.passage_chars + self._matching.max_edits
        for start, end in chunk_row_ranges(lengths_to_offsets(counts), _HITS_AT_ONCE):
            batch = slice(
                start,
                np.searchsorted(text_positions, text_positions[end - 1] + overlap),
            )
            item_positions = self._postings.values[
                concat_ranges(starts[batch], counts[batch])
            ]
            yield np.repeat(text_positions[batch], counts[batch]), item_positions

    def _regions(self, at: np.ndarray, item_positions: np.ndarray) -> np.ndarray:
        """Return candidate (passage, lowest diagonal) pairs for bands with enough q-gram hits."""
        step = self._matching.max_edits + 1
        shift = len(self._codes) + step
        keys = (at - item_positions + shift) // step << 32 | item_positions
        keys = np.sort(np.concatenate([keys, keys - (1 << 32)]))

        # Starting at each hit, the required number of hits in its band must fit in one passage.
        items = row_indices_at(self._offsets, keys & 0xFFFFFFFF)
        last_required = np.arange(len(keys)) + self._needed[items] - 1
        span = (
            np.append(keys, np.iinfo(np.int64).max).take(last_required, mode="clip")
            - keys
        )
        slack = self._length[items] - self._matching.q - span
        keys = keys[slack >= 0]
        items = items[slack >= 0]
        slack = slack[slack >= 0]

        bands = keys >> 32 << 32
        max_starts = keys & 0xFFFFFFFF
        starts = bands + np.maximum(max_starts - slack, self._offsets[items])
        ends = (
            bands
            + np.minimum(max_starts, self._offsets[items + 1] - self._length[items])
            + 1
        )
        # Starts and ends are both sorted, so clipping to the previous end removes any overlap.
        starts[1:] = np.maximum(starts[1:], ends[:-1])
        regions = concat_ranges(starts, np.maximum(ends - starts, 0))
        return np.column_stack([regions & 0xFFFFFFFF, (regions >> 32) * step - shift])

    def _align(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        min_diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and text midpoint of each passage's best banded alignment."""
        band_width = 2 * (self._matching.max_edits + 1)
        steps = np.arange(lengths.max() + band_width)[:, None]
        passage_codes = self._codes.take(starts + steps, mode="clip")
        # Positions before the first text wrap around to the gap after the last text.
        text_codes = codes.take(starts + min_diagonals + steps, mode="wrap")

        diagonals = np.arange(band_width, dtype=np.int16)[:, None]
        costs = np.zeros((band_width, len(starts)), np.int16)
        for row in range(lengths.max()):
            row_costs = costs + (
                text_codes[row : row + band_width] != passage_codes[row]
            )
            row_costs[:-1] = np.minimum(row_costs[:-1], costs[1:] + 1)
            with_insertions = np.minimum.accumulate(row_costs - diagonals) + diagonals
            costs = np.where(row < lengths, with_insertions, costs)
        midpoints = starts + min_diagonals + costs.argmin(axis=0) + lengths // 2
        return costs.min(axis=0), midpoints % len(codes)

    def _per_item(
        self, texts: np.ndarray, passages: np.ndarray, edits: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Aggregate matches by text and item. Input must be sorted by text, passage and edits."""
        is_best = run_start_mask(texts, passages)
        texts = texts[is_best]
        items = row_indices_at(self._offsets, passages[is_best])
        edits = edits[is_best]
        group_starts = np.flatnonzero(run_start_mask(texts, items))
        fields = {
            "item_id": self._item_ids.take(items[group_starts]),
            "n_passages": np.diff(group_starts, append=len(texts)),
            "edits": np.minimum.reduceat(edits, group_starts),
        }
        offsets = np.searchsorted(texts[group_starts], np.arange(n_texts + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )


def normalize_texts(texts: pa.Array) -> Ragged:
    """Return each text's normalized code points, with leading and trailing spaces trimmed."""
    codes, offsets = code_points(texts)
    codes = _normalization_table().take(codes)
    is_alnum = codes != _SPACE
    follows_alnum = np.concatenate([[False], is_alnum])
    follows_alnum[offsets] = False
    codes, offsets = Ragged(codes, offsets).where(is_alnum | follows_alnum[:-1])
    last_positions = offsets[1:][np.diff(offsets) > 0] - 1
    trailing = last_positions[codes[last_positions] == _SPACE]
    return Ragged(
        np.delete(codes, trailing), offsets - np.searchsorted(trailing, offsets)
    )


def add_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
    name: str = "leaks",
) -> DataFrame:
    """Add an array column of matched items, each with `item_id`, `n_passages` and minimum `edits`.

    Null or empty texts and items never match. Rows in both tables are processed independently,
    so ids may be null or duplicated. The corpus is never shuffled: the benchmark is broadcast in
    blocks of about `block_chars`, with one pass over the corpus per block.
    """
    materializer = StageMaterializer()
    for block_id, block in enumerate(_iter_benchmark_blocks(benchmark_df, block_chars)):
        index = PassageIndex(
            *(column.combine_chunks() for column in block.columns), config
        )
        leaks = _leaks_column(docs_df.sparkSession.sparkContext.broadcast(index))
        if block_id:
            docs_df = materializer.advance(docs_df)
            leaks = concat(name, leaks)
        docs_df = docs_df.withColumn(name, leaks)
    return docs_df


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark passage, leaving other rows unchanged."""
    name = unique_column_name(docs_df, "leaks")
    return (
        add_leaks(docs_df, benchmark_df, config, name=name)
        .where(size(name) == 0)
        .drop(name)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status, matched items and minimum edit distance."""
    leaks_df = add_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(array_sort("leaks.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        array_min("leaks.edits").alias("min_edits"),
    )


def _leaks_column(index: Broadcast) -> Column:
    return apply_text_udf(lambda texts: index.value.leaks(texts), _LEAKS_TYPE)


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_chars: int
) -> Iterator[pa.Table]:
    """Yield the items in one or more blocks, checking sizes before collecting to the driver."""
    items_df = benchmark_df.select(
        col("item_id").cast("long"), sanitized_text().alias("text")
    )
    n_chars = coalesce(F.sum(length("text") + 1), lit(0)).alias("n_chars")
    n_blocks = items_df.agg(n_chars).first().n_chars // block_chars + 1
    block_key = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    oversized_df = (
        items_df.groupBy(block_key).agg(n_chars).where(col("n_chars") > 4 * block_chars)
    )
    if n_blocks > 1 and not oversized_df.isEmpty():
        raise ValueError(
            "some benchmark items do not fit into a block: raise block_chars"
        )
    for block_id in range(n_blocks):
        yield items_df.where(block_key == block_id).toArrow()


@cache
def _normalization_table() -> np.ndarray:
    return np.where(
        np.strings.isalnum(all_characters()), lower_case_table(), np.uint32(_SPACE)
    )
