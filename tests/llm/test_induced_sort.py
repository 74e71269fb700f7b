"""Tests that induced sorting builds correct suffix and LCP arrays under any memory budget."""

import os
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.induced_sort import build_suffix_array
from starmill.llm.spill import SuffixQueue, Workspace
from tests.llm.samples import prose


def _assert_sorted(data, space):
    text = bytes(data) + b"\0"
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), max(text) + 1, space
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ]
    assert lcp.tolist() == [0, *expected_lcp]


@settings(max_examples=150, deadline=None, database=None)
@given(
    runs=st.lists(
        st.tuples(st.lists(st.integers(1, 4), max_size=7), st.integers(1, 12)),
        max_size=6,
    ),
    block_size=st.integers(1, 40),
    page_size=st.integers(1, 40),
)
def test_sorts_repetitive_texts_on_disk(tmp_path_factory, runs, block_size, page_size):
    data = [symbol for symbols, repeats in runs for symbol in symbols * repeats]
    _assert_sorted(
        data, Workspace(str(tmp_path_factory.getbasetemp()), 16, block_size, page_size)
    )


def _fibonacci_word(length):
    previous, current = b"a", b"ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize(
    "data",
    [
        b"a" * 700,
        bytes(range(1, 250)),
        _fibonacci_word(1500),
        prose(1, 150).encode() * 3,
    ],
    ids=["one symbol", "ascending", "deepest recursion", "prose"],
)
def test_sorts_pathological_texts_in_memory(data):
    _assert_sorted(data, Workspace())


def test_sorts_text_exceeding_memory_budget(tmp_path):
    text = np.frombuffer(prose(1, 40_000).encode() * 2 + b"\0", np.uint8)
    expected = build_suffix_array(text, 250, Workspace())
    tracemalloc.start()
    actual = build_suffix_array(
        text, 250, Workspace(str(tmp_path), 4096, block=2048, page=16_384)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(actual, expected)
    assert peak_bytes < sum(array.nbytes for array in actual) / 4
    assert not list(tmp_path.iterdir())


def test_queue_spills_to_disk_and_pops_in_order(tmp_path):
    space = Workspace(str(tmp_path), 64, page=16)
    ranks = np.random.default_rng(1).permutation(200)
    with space.file() as spill_file:
        queue = SuffixQueue(200, space, spill_file)
        for batch in np.sort(ranks.reshape(20, 10)):
            queue.push(batch, batch + 1000, batch % 7)
        assert spill_file.tell() > space.memory_bytes
        popped = []
        while queue.popped < 200:
            popped += zip(*queue.pop())
    assert popped == [(rank + 1000, rank % 7) for rank in range(200)]
