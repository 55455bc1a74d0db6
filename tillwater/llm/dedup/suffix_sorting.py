"""Build a shard's suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

This follows Bingmann, Fischer and Osipov (2013). A leftmost S-type (LMS) position, or *valley*,
starts a run of equal symbols with larger symbols on both sides. Given the sorted LMS suffixes, two
priority queue scans induce the order of the rest: each dequeued suffix enqueues the one starting a
symbol earlier. The LMS suffixes are sorted by recursing on the ranks of the LMS substrings.

Suffixes are stored as rows of `key, position, lcp`, where `lcp` is the capped length of the prefix
shared with the previous suffix. The text is read-only, and memory-mapped if large.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwater.llm.arrays import lengths_to_offsets
from tillwater.llm.dedup.spill import BucketQueue, SpillManager

_KEY, _POSITION, _COMMON = range(3)
_RISING, _FALLING = 1, -1
_EMPTY_POSITIONS = np.empty(0, np.int64)
_EMPTY_SUFFIXES = np.empty((0, 3), np.int64)


def iter_suffixes_descending(
    parts: Iterable[np.ndarray], max_lcp: int, space: SpillManager
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of the bytes in `parts` in descending order, one block at a time.

    Each block holds the suffix positions and each one's LCP with the previous suffix, up to `max_lcp`.
    """
    padding = np.zeros(max_lcp, np.uint8)
    padded = space.concatenate(chain(parts, [padding]), padding[:0])
    if len(padded) > max_lcp:
        level = _Level(padded[:-max_lcp], np.arange(256), space)
        for suffixes in level.sort(_LcpTracker(padded, max_lcp)):
            yield suffixes[:, _POSITION], suffixes[:, _COMMON]


class _LcpTracker:
    """Computes LCPs directly for LMS suffixes and at key boundaries, and induces the rest."""

    def __init__(self, padded: np.ndarray, max_lcp: int):
        self._windows = sliding_window_view(padded, max_lcp)
        self._size = len(padded) - max_lcp
        self._cap = max_lcp

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differs = self._windows[a] != self._windows[b]
        first_mismatch = differs.argmax(axis=1)
        lengths = np.where(
            differs[np.arange(len(a)), first_mismatch], first_mismatch, self._cap
        )
        return np.minimum(lengths, self._size - np.maximum(a, b))

    def begin_scan(self) -> None:
        self._last = _EMPTY_SUFFIXES
        # For each byte value, the minimum LCP since a suffix starting with it was last enqueued.
        self._least = np.zeros(256, np.int64)

    def settle(self, dequeued: np.ndarray) -> None:
        """Set the LCP of a key's first suffix, as queued LCPs are only valid within the same key."""
        if len(self._last) == 0 or self._last[0, _KEY] >> 1 != dequeued[0, _KEY] >> 1:
            dequeued[0, _COMMON] = 0
        elif self._last[0, _KEY] != dequeued[0, _KEY]:
            dequeued[:1, _COMMON] = self.compare(
                self._last[:, _POSITION], dequeued[:1, _POSITION]
            )
        self._last = dequeued[-1:]

    def induce(
        self, dequeued: np.ndarray, sources: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Induce LCPs of suffixes with the same first symbol: 1 + the minimum between their sources."""
        lcp = np.append(dequeued[:, _COMMON], self._cap).astype(
            np.min_scalar_type(self._cap)
        )
        induced = np.empty(len(sources), np.int64)
        min_lcp = np.minimum(self._least, lcp.min())
        order = np.argsort(symbols, kind="stable")
        offsets = lengths_to_offsets(np.bincount(symbols))
        for symbol in np.flatnonzero(np.diff(offsets)).tolist():
            indices = order[offsets[symbol] : offsets[symbol + 1]]
            range_min = np.minimum.reduceat(
                lcp, np.concatenate([[0], sources[indices] + 1])
            )
            range_min[0] = min(range_min[0], self._least[symbol])
            induced[indices], min_lcp[symbol] = range_min[:-1], range_min[-1]
        self._least = min_lcp
        return np.minimum(induced + 1, self._cap)


@dataclass(frozen=True)
class _Level:
    """One recursion level. Each pivot gets its own queue buckets; few suffixes fall between pivots."""

    text: np.ndarray
    pivots: np.ndarray
    space: SpillManager

    def sort(self, lcp_tracker: _LcpTracker | None = None) -> Iterator[np.ndarray]:
        """Return all suffixes in descending order, as an iterator of blocks."""
        lms_positions = self.space.concatenate(self._valleys(), _EMPTY_POSITIONS)
        sorted_lms = self._ascending(self._at_valleys(self._induce_from(lms_positions)))
        reduced = self._name(lms_positions, sorted_lms)
        if reduced.text.max(initial=0) < len(lms_positions):
            sorted_lms = self._ascending(
                lms_positions[rows[:, _POSITION]] for rows in reduced.sort()
            )
        return self._induce_from(sorted_lms, lcp_tracker)

    def _valleys(self) -> Iterator[np.ndarray]:
        run_starts = np.zeros(1, np.int64)
        for start in range(0, len(self.text), self.space.block):
            block = self.text[start : start + self.space.block + 1]
            run_starts = np.concatenate(
                [run_starts[-2:], start + 1 + np.flatnonzero(block[1:] != block[:-1])]
            )
            symbols = self.text[run_starts]
            yield run_starts[1:-1][
                (symbols[1:-1] < symbols[:-2]) & (symbols[1:-1] < symbols[2:])
            ]

    def _at_valleys(self, descending: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        for suffixes in descending:
            positions = _filter_induced(suffixes)[:, _POSITION]
            yield positions[
                (positions > 0) & (self.text[positions - 1] > self.text[positions])
            ]

    def _ascending(self, descending: Iterable[np.ndarray]) -> np.ndarray:
        return self.space.concatenate(descending, _EMPTY_POSITIONS)[::-1]

    def _name(self, lms_positions: np.ndarray, sorted_lms: np.ndarray) -> "_Level":
        """Build the reduced text by replacing each LMS substring with its 1-based dense rank."""
        reduced_text = self.space.zeros(len(lms_positions))
        pivots = [0]
        previous = sorted_lms[:1]
        for block in self.space.blocks(sorted_lms):
            positions = np.concatenate([previous, block])
            lms_indices = np.searchsorted(lms_positions, positions)
            # The last LMS substring runs to the end of the text and is unique. Only it has length 0 here.
            lengths = lms_positions.take(lms_indices + 1, mode="clip") - positions
            differs = (lengths[1:] != lengths[:-1]) | (positions[1:] == positions[:-1])
            pending_pairs, step = np.flatnonzero(~differs), 0
            while len(pending_pairs):
                mismatch = (
                    self.text[positions[pending_pairs] + step]
                    != self.text[block[pending_pairs] + step]
                )
                differs[pending_pairs[mismatch]] = True
                pending_pairs = pending_pairs[
                    ~mismatch & (lengths[pending_pairs] > step)
                ]
                step += 1
            ranks = pivots[-1] + np.cumsum(differs)
            reduced_text[lms_indices[1:]] = ranks
            pivots.append(ranks[-1])
            previous = block[-1:]
        return _Level(reduced_text, np.array(pivots), self.space)

    def _induce_from(
        self, lms_positions: np.ndarray, lcp_tracker: _LcpTracker | None = None
    ) -> Iterator[np.ndarray]:
        """Induce L-type suffixes from the LMS suffixes, then S-type suffixes from the L-type ones."""

        def iter_lms_seeds() -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
            previous = lms_positions[:1]
            for block in self.space.blocks(lms_positions):
                yield block, (
                    lcp_tracker.compare(np.concatenate([previous, block[:-1]]), block)
                    if lcp_tracker
                    else 0
                )
                previous = block[-1:]

        def iter_l_type_seeds() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ascending = map(
                _filter_induced, self._scan(iter_lms_seeds(), _RISING, lcp_tracker)
            )
            previous_lcp = [0]
            for rows in self.space.blocks(
                self.space.concatenate(ascending, _EMPTY_SUFFIXES)[::-1]
            ):
                yield rows[:, _POSITION], np.concatenate(
                    [previous_lcp, rows[:-1, _COMMON]]
                )
                previous_lcp = rows[-1:, _COMMON]

        return self._scan(iter_l_type_seeds(), _FALLING, lcp_tracker)

    def _scan(
        self, seeds: Iterable, sign: int, lcp_tracker: _LcpTracker | None
    ) -> Iterator[np.ndarray]:
        """Yield seed and induced suffixes in order. Keys are `2 * sign * symbol`, plus 1 for seeds."""
        queue = BucketQueue(
            np.unique(2 * sign * self.pivots[:, None] + [0, 1, 2]), self.space
        )
        if sign == _RISING:
            queue.push(self._suffixes(np.array([len(self.text) - 1]), sign))
        for positions, lcp in seeds:
            rows = self._suffixes(positions, sign)
            rows[:, _KEY] += 1
            rows[:, _COMMON] = lcp
            queue.push(rows)
        if lcp_tracker:
            lcp_tracker.begin_scan()

        for dequeued, key_range in queue.drain():
            if key_range.stop - key_range.start > 1:
                dequeued = self._complete_lane(dequeued, sign, key_range.stop)
                sources, induced = self._predecessors(dequeued, sign, key_range.stop)
            else:
                sources, induced = self._predecessors(dequeued, sign, key_range.start)
            if lcp_tracker:
                lcp_tracker.settle(dequeued)
                symbols = self.text[induced[:, _POSITION]]
                induced[:, _COMMON] = lcp_tracker.induce(dequeued, sources, symbols)
            queue.push(induced)
            yield dequeued

    def _suffixes(self, positions: np.ndarray, sign: int) -> np.ndarray:
        rows = np.zeros((len(positions), 3), np.int64)
        rows[:, _KEY], rows[:, _POSITION] = (
            self.text[positions] * np.int64(2 * sign),
            positions,
        )
        return rows

    def _predecessors(
        self, suffixes: np.ndarray, sign: int, min_key: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the source indices and rows of predecessors whose key is at least `min_key`."""
        positions = suffixes[:, _POSITION] - 1
        sources = np.flatnonzero(
            (positions >= 0) & (self.text[positions] * np.int64(2 * sign) >= min_key)
        )
        return sources, self._suffixes(positions[sources], sign)

    def _complete_lane(
        self, dequeued: np.ndarray, sign: int, end_key: int
    ) -> np.ndarray:
        """Sort a multi-key bucket, including all suffixes it induces within its own key range.

        Within a key, dequeued suffixes come first, followed by induced ones in source order.
        Pointer doubling along the source chains finds this order without iterating over keys.
        """
        generations = [dequeued]
        sources = [np.arange(len(dequeued))]
        offset = 0
        while len(frontier := generations[-1]):
            source_indices, induced = self._predecessors(
                frontier, sign, frontier[:, _KEY]
            )
            in_bucket = induced[:, _KEY] < end_key
            generations.append(induced.compress(in_bucket, axis=0))
            sources.append(offset + source_indices[in_bucket])
            offset += len(frontier)
        bucket = np.concatenate(generations)
        ancestors = np.concatenate(sources)

        tiebreakers = np.minimum(np.arange(len(bucket)), len(dequeued))
        ranks = (bucket[:, _KEY] - bucket[:, _KEY].min()) * len(bucket) + tiebreakers
        while True:
            order = np.argsort(ranks)
            is_new_rank = np.diff(ranks[order]) > 0
            if is_new_rank.all():
                return bucket.take(order, axis=0)
            ranks[order] = lengths_to_offsets(is_new_rank)
            ranks = ranks * len(bucket) + ranks[ancestors]
            ancestors = ancestors[ancestors]


def _filter_induced(suffixes: np.ndarray) -> np.ndarray:
    return suffixes.compress(suffixes[:, _KEY] & 1 == 0, axis=0)
