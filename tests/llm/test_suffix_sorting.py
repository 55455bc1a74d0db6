"""Induced sorting matches a naive sort on suffix order and longest common prefix (LCP) lengths."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_text
from tillwater.llm.dedup.spill import SpillManager
from tillwater.llm.dedup.suffix_sorting import iter_suffixes_descending

CAP = 12


def assert_sorted(text: bytes, spill_manager: SpillManager) -> None:
    order = sorted(range(len(text)), key=lambda offset: text[offset:], reverse=True)
    prefixes = [b""] + [text[offset : offset + CAP] for offset in order]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    blocks = iter_suffixes_descending(
        np.array_split(np.frombuffer(text, np.uint8), 3), CAP, spill_manager
    )
    assert [pair for block in blocks for pair in zip(*block)] == list(
        zip(order, lcp_lengths)
    )


def fibonacci_word(min_length: int) -> bytes:
    """Return a Fibonacci word, a worst case for the recursion depth of induced sorting."""
    shorter, longer = b"b", b"a"
    while len(longer) < min_length:
        shorter, longer = longer, longer + shorter
    return longer


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"ab", b"cab", b"\0", b"\xff"]), max_size=60)
)
def test_sorts_short_texts(fragments):
    assert_sorted(b"".join(fragments), SpillManager(None))


@pytest.mark.parametrize("memory_bytes", [2000, 1 << 20])
@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a" * 300,
        b"ab" * 400,
        fibonacci_word(2500),
        (generate_text(1, 90) * 5).encode(),
    ],
    ids=["empty", "one run", "periodic", "fibonacci", "repeated prose"],
)
def test_sorts_pathological_texts_in_memory_and_on_disk(text, memory_bytes, tmp_path):
    assert_sorted(text, SpillManager(str(tmp_path), memory_bytes))
    assert not list(tmp_path.iterdir())


def test_peak_memory_stays_well_below_array_size(tmp_path):
    size = 600_000
    spill_manager = SpillManager(str(tmp_path), memory_bytes=1 << 18)
    text = np.frombuffer(bytes(random.Random(0).choices(b"abcd", k=size)), np.uint8)
    assert_sorted(b"loads what sorting imports", spill_manager)
    tracemalloc.start()
    total = sum(
        int(offsets.sum())
        for offsets, _ in iter_suffixes_descending(
            spill_manager.blocks(text), CAP, spill_manager
        )
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total == size * (size - 1) // 2
    assert peak < 24 * size / 5
