"""Memoized word-level encoding, which avoids re-encoding the many repeated words in a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwater.llm.arrays import Ragged, factorize
from tillwater.llm.text import Words, is_space

WORD_CACHE_SIZE = 600_000
CHUNK_BYTES = 5 << 20

EncodeFn = Callable[[pa.Array], pa.Array]

# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Lookup table of two-byte suffixes that may end a UTF-8 whitespace character.
_MAY_END_SPACE = is_space(np.arange(1 << 16) & 0xFF)
_MAY_END_SPACE[
    [int.from_bytes(chr(code).encode()[-2:]) for code in _UNICODE_SPACES]
] = True


def split_at_word_ends(texts: pa.Array) -> Words:
    """Split texts losslessly where ASCII whitespace follows a known non-whitespace character."""
    data, offsets = Ragged.of_bytes(texts)
    space_positions = np.flatnonzero(is_space(data))
    preceding_bytes = (
        data.take(space_positions - 2, mode="clip").astype(np.uint16) << 8
        | data[space_positions - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[~_MAY_END_SPACE[preceding_bytes]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        Ragged(data, boundaries).to_binary(), np.searchsorted(boundaries, offsets)
    )


def encode_by_words(texts: pa.Array, encode: EncodeFn) -> tuple[pa.Array, np.ndarray]:
    """Encode each word with its leading whitespace; return the results and per-text offsets."""
    words = split_at_word_ends(texts)
    indices, distinct = factorize(words.items)
    return encode(distinct.cast(pa.large_string())).take(indices), words.offsets


def encode_ids_by_words(texts: pa.Array, encode: EncodeFn) -> Ragged:
    """Return each text's token ids by concatenating the per-word id lists from `encode`."""
    id_lists, offsets = encode_by_words(texts, encode)
    ids = Ragged.of_lists(id_lists)
    return Ragged(ids.values, ids.offsets[offsets])


class EncodingCache:
    """An LRU cache of up to `capacity` results of `encode`. Strings in a call must be distinct."""

    _LONGEST_KEPT = 64

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], capacity: int = WORD_CACHE_SIZE
    ):
        self._encode = encode
        self._capacity = capacity
        self._known = pa.array([], pa.large_string())
        self._results = encode([])

    def __call__(self, keys: pa.Array) -> pa.Array:
        key_indices = pc.index_in(self._known, value_set=keys).fill_null(-1).to_numpy()
        is_unused = key_indices < 0
        result_indices = np.full(len(keys), -1)
        result_indices[key_indices[~is_unused]] = np.flatnonzero(~is_unused)
        miss_indices = np.flatnonzero(result_indices < 0)
        result_indices[miss_indices] = len(self._known) + np.arange(len(miss_indices))
        encoded_misses = self._encode(
            keys.take(miss_indices).to_numpy(zero_copy_only=False).tolist()
        )
        results = pa.concat_arrays([self._results, encoded_misses]).take(result_indices)

        is_cacheable = pc.less_equal(pc.binary_length(keys), self._LONGEST_KEPT)
        self._known, self._results = (
            pa.concat_arrays([recent.filter(is_cacheable), cached.filter(is_unused)])[
                : self._capacity
            ]
            for recent, cached in ((keys, self._known), (results, self._results))
        )
        return results
