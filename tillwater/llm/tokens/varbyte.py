"""Stream VByte encoding of 32-bit integers, with separate control bytes (Lemire et al., 2018).

Each value takes one to four little-endian data bytes. A control byte holds the lengths of four
values, two bits each, low bits first. Rows are encoded separately so they decode independently.
"""

import numpy as np

from tillwater.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, row_sums

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# Lookup tables by control byte: which of its four values' 16 bytes are stored, and how many.
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_STORED_BYTE_COUNTS = _LENGTHS.sum(axis=1).astype(np.uint8)


def encode(rows: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each row as control and data bytes, zero-padding it to a multiple of four values."""
    group_offsets, value_mask = _group_layout(rows.lengths)
    padded = np.zeros(len(value_mask), "<u4")
    padded[value_mask] = rows.values
    extra_bytes = sum((padded >> bits > 0).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[slot::4] << shift for slot, shift in enumerate(_SHIFTS))
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )
    return Ragged(control, group_offsets), Ragged.of_lengths(
        data, row_sums(_STORED_BYTE_COUNTS[control], group_offsets)
    )


def decode(control: np.ndarray, data: np.ndarray, row_lengths: np.ndarray) -> Ragged:
    """Decode concatenated control and data bytes into rows of `row_lengths` values."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    _, value_mask = _group_layout(row_lengths)
    return Ragged.of_lengths(padded.view("<u4")[value_mask], row_lengths)


def _group_layout(row_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets, in groups of four values, and a mask of the non-padding slots."""
    group_offsets = lengths_to_offsets((row_lengths + 3) // 4)
    value_mask = np.ones(4 * group_offsets[-1], bool)
    value_mask[
        concat_ranges(4 * group_offsets[:-1] + row_lengths, -row_lengths % 4)
    ] = False
    return group_offsets, value_mask
