"""Tests for the external suffix sort against a naive in-memory sort."""

import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.induced_sort import COMMON, POSITION, sort_suffixes
from matchlake.llm.spill import BucketQueue, SpillManager
from tests.llm.samples import generate_text


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    symbols=st.lists(st.integers(0, 39), min_size=1, max_size=60),
    alphabet_size=st.sampled_from([1, 2, 3, 40]),
    repeats=st.integers(1, 5),
    max_lcp=st.sampled_from([1, 4, 200]),
    buffer_bytes=st.sampled_from([64, 20_000, 1 << 25]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    symbols, alphabet_size, repeats, max_lcp, buffer_bytes
):
    text = [symbol % alphabet_size for symbol in symbols] * repeats
    blocks = sort_suffixes(
        np.array(text, np.uint16), alphabet_size, max_lcp, SpillManager(buffer_bytes)
    )
    actual = np.concatenate(list(blocks), axis=1)
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    expected_lcp = [
        min(max_lcp, len(commonprefix([text[a:], text[b:]])))
        for a, b in pairwise(expected_order)
    ]
    assert actual[POSITION].tolist() == expected_order
    assert actual[COMMON].tolist() == [0, *expected_lcp]


def test_empty_text_has_no_suffixes():
    assert list(sort_suffixes(np.empty(0, np.uint8), 256, 5, SpillManager(1024))) == []


def test_peak_memory_is_below_suffix_array_size():
    data = "".join(generate_text(seed % 90, 2500) for seed in range(100)).encode()
    text = np.frombuffer(data, np.uint8)
    suffix_count = 0
    last_prefix = b"\xff"
    tracemalloc.start()
    for block in sort_suffixes(text, 256, 50, SpillManager(1 << 20)):
        suffix_count += block.shape[1]
        first_prefix = data[block[POSITION, 0] : block[POSITION, 0] + 50]
        assert first_prefix <= last_prefix and block[COMMON, 0] == len(
            commonprefix([first_prefix, last_prefix])
        )
        last_prefix = data[block[POSITION, -1] : block[POSITION, -1] + 50]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert suffix_count == len(data)
    assert peak_bytes < 4 * len(data)


def test_bucket_queue_preserves_fifo_order_across_spills():
    queue = BucketQueue(SpillManager(100), 2, np.int32)
    for value in range(200):
        queue.push(value % 3, np.array([[value], [-value]]))
    assert queue.pop(1).tolist() == [list(range(1, 200, 3)), list(range(-1, -200, -3))]
    assert queue.pop(1).size == 0
    queue.close()
