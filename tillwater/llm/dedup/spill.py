"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import IO, NamedTuple

import numpy as np

from tillwater.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class SpillManager:
    """Spills each array or queue to a file in `folder` once it exceeds about `memory_bytes`.

    Spill files are anonymous, so they are cleaned up even if the task fails. If `folder` is None,
    everything stays in memory.
    """

    folder: str | None
    memory_bytes: int = 32 << 20

    @property
    def block(self) -> int:
        """Number of items to process at a time."""
        return max(self.memory_bytes // 256, 4)

    def must_spill(self, n_bytes: int) -> bool:
        return self.folder is not None and n_bytes > self.memory_bytes

    def new_file(self) -> IO[bytes]:
        return tempfile.TemporaryFile(dir=self.folder)

    def blocks(self, array: np.ndarray) -> Iterator[np.ndarray]:
        return (
            array[start : start + self.block]
            for start in range(0, len(array), self.block)
        )

    def zeros(self, size: int) -> np.ndarray:
        if not self.must_spill(8 * size):
            return np.zeros(size, np.int64)
        with self.new_file() as file:
            return np.asarray(np.memmap(file, np.int64, "w+", shape=size))

    def concatenate(self, parts: Iterable[np.ndarray], empty: np.ndarray) -> np.ndarray:
        """Concatenate `parts`, memory-mapping large results. `empty` sets the dtype and row shape."""
        parts, buffered, n_bytes = iter(parts), [empty], 0
        for part in parts:
            buffered.append(part)
            if self.must_spill(n_bytes := n_bytes + part.nbytes):
                break
        else:
            return np.concatenate(buffered)
        with self.new_file() as file:
            file.writelines(part.tobytes() for part in buffered)
            buffered.clear()
            file.writelines(part.tobytes() for part in parts)
            file.flush()
            return np.asarray(np.memmap(file, empty.dtype, "r+")).reshape(
                -1, *empty.shape[1:]
            )


class _SpilledArray(NamedTuple):
    offset: int
    shape: tuple[int, int]


class BucketQueue:
    """A monotone priority queue of integer rows, keyed by their first column.

    `bounds` range-partitions the keys into buckets. Each bucket preserves insertion order, so a
    single-key bucket needs no sorting and can be any size. Multi-key buckets must fit in memory.
    """

    def __init__(self, bounds: np.ndarray, space: SpillManager):
        self._bounds = np.concatenate(
            [[np.iinfo(np.int64).min], bounds, [np.iinfo(np.int64).max]]
        )
        self._space = space
        self._held: dict[int, list[np.ndarray]] = defaultdict(list)
        self._spilled: dict[int, deque[_SpilledArray]] = defaultdict(deque)
        self._held_bytes = 0
        self._file: IO[bytes] | None = None

    def push(self, rows: np.ndarray) -> None:
        buckets = np.searchsorted(self._bounds, rows[:, 0], "right")
        order = np.argsort(
            buckets.astype(np.min_scalar_type(len(self._bounds))), kind="stable"
        )
        offsets = lengths_to_offsets(np.bincount(buckets))
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            self._held[bucket].append(
                rows.take(order[offsets[bucket] : offsets[bucket + 1]], axis=0)
            )
        self._held_bytes += rows.nbytes
        if self._space.must_spill(self._held_bytes):
            self._spill()

    def drain(self) -> Iterator[tuple[np.ndarray, range]]:
        """Yield rows from the lowest bucket with its key range. Rows may be pushed while draining."""
        while self._held or self._spilled:
            bucket = min(self._held.keys() | self._spilled.keys())
            key_range = range(self._bounds[bucket - 1], self._bounds[bucket])
            if key_range.stop - key_range.start > 1:
                yield np.concatenate(list(self._take(bucket))), key_range
            else:
                for rows in self._take(bucket):
                    yield from (
                        (block, key_range) for block in self._space.blocks(rows)
                    )
        if self._file:
            self._file.close()

    def _take(self, bucket: int) -> Iterator[np.ndarray]:
        while bucket in self._spilled or bucket in self._held:
            if bucket in self._spilled:
                offset, shape = self._spilled[bucket].popleft()
                if not self._spilled[bucket]:
                    del self._spilled[bucket]
                rows = np.empty(shape, np.int64)
                self._file.seek(offset)
                self._file.readinto(rows)
            else:
                rows = np.concatenate(self._held.pop(bucket))
                self._held_bytes -= rows.nbytes
            yield rows

    def _spill(self) -> None:
        self._file = self._file or self._space.new_file()
        for bucket in list(self._held):
            rows = np.concatenate(self._held.pop(bucket))
            self._spilled[bucket].append(
                _SpilledArray(self._file.seek(0, os.SEEK_END), rows.shape)
            )
            self._file.write(rows)
        self._held_bytes = 0
