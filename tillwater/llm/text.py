"""Vectorized word splitting, character lookups and hashing for batches of text."""

import sys
from functools import cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from tillwater.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

# The odd integer nearest to 2^64 divided by the golden ratio, chosen for good bit mixing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of text i are `items[offsets[i]:offsets[i + 1]]`, as bytes."""

    items: pa.LargeBinaryArray
    offsets: np.ndarray


def is_space(codes: np.ndarray) -> np.ndarray:
    """Test each code for space, tab, line feed, vertical tab, form feed or carriage return."""
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def split_words(texts: pa.Array) -> Words:
    """Split each text into words on runs of ASCII whitespace."""
    data, offsets = Ragged.of_bytes(texts)
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    items = Ragged.of_lengths(data[in_word], inclusive_ends - starts + 1).to_binary()
    return Words(items, np.searchsorted(starts, offsets))


def window_starts(offsets: np.ndarray, width: int) -> Ragged:
    """Return the start positions of all sliding windows of size `width` that fit in each row."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return Ragged.of_lengths(concat_ranges(offsets[:-1], counts), counts)


def code_points(texts: pa.Array) -> Ragged:
    strings = texts.to_pylist()
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return Ragged(codes, lengths_to_offsets(np.fromiter(map(len, strings), np.int64)))


def all_characters() -> np.ndarray:
    """Return every code point as a string, for building lookup tables with `np.strings`."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def lower_case_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase code point."""
    characters = all_characters()
    is_upper_or_title = np.strings.isupper(characters) | np.strings.istitle(characters)
    characters[is_upper_or_title] = np.strings.lower(characters[is_upper_or_title])
    return characters.view(np.uint32)


def xxh64(items: pa.Array, seed: int) -> np.ndarray:
    """Compute the XXH64 hash of each byte string."""
    hashes = map(xxh64_intdigest, items.to_numpy(zero_copy_only=False), repeat(seed))
    return np.fromiter(hashes, np.uint64, len(items))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` unsigned integers by repeatedly doubling the width."""
    hashes, current_width = values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned integers, preserving the input bit width."""
    bits = 8 * first.itemsize
    multiplier = first.dtype.type(_HASH_MULTIPLIER >> (64 - bits))
    mixed = first * multiplier
    mixed += second
    mixed ^= mixed >> (bits // 2 - 1)
    mixed *= multiplier
    return mixed
