"""Test the task-local index structures against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, takewhile

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortspark.llm.batches import flatten_bytes
from cohortspark.llm.extraction import count_pages_per_substring
from cohortspark.llm.suffixes import (
    build_bounded_lcp_array,
    find_repeat_starts,
    stable_argsort,
    build_suffix_array,
)
from cohortspark.llm.words import sliding_window_argmin

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
symbol_lists = st.lists(st.integers(0, 2), max_size=90)
byte_string_lists = st.lists(symbol_lists.map(bytes), min_size=1, max_size=5)


@hypothesis_settings
@given(st.lists(st.sampled_from([0, 1, 2**40, 2**62])))
def test_sort_order_is_stable(keys):
    assert stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@hypothesis_settings
@given(symbol_lists, st.none() | st.integers(1, 50), st.sampled_from([1, 2**25]))
def test_suffix_array(symbols, depth, spacing):
    suffix_array, differs_from_previous = build_suffix_array(
        np.array(symbols, np.int64) * spacing, depth
    )
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:][:depth]
    )
    assert differs_from_previous[1:].tolist() == [
        symbols[a:][:depth] != symbols[b:][:depth] for a, b in pairwise(suffix_array)
    ]


@hypothesis_settings
@given(symbol_lists, st.integers(1, 9))
def test_lcp_array_is_exact_up_to_limit(symbols, limit):
    text = np.array([*symbols, 0])
    suffix_array, _ = build_suffix_array(text)
    common_prefixes = [
        takewhile(lambda pair: pair[0] == pair[1] != 0, zip(text[a:], text[b:]))
        for a, b in pairwise(suffix_array)
    ]
    assert build_bounded_lcp_array(text, suffix_array, limit).tolist() == [
        0,
        *(min(len(list(prefix)), limit) for prefix in common_prefixes),
    ]


@hypothesis_settings
@given(byte_string_lists, st.integers(1, 9))
def test_find_repeat_starts(texts, length):
    windows = [
        text[start : start + length] for text in texts for start in range(len(text))
    ]
    counts = Counter(windows)
    expected = [len(window) == length and counts[window] > 1 for window in windows]
    assert (
        find_repeat_starts(
            *flatten_bytes(pa.array(texts, pa.binary())), length
        ).tolist()
        == expected
    )


@hypothesis_settings
@given(byte_string_lists, st.integers(1, 6))
def test_count_pages_per_substring(pages, length):
    tokens, offsets = flatten_bytes(pa.array(pages, pa.binary()))
    windows = [
        page[start : start + length] for page in pages for start in range(len(page))
    ]
    expected = [
        sum(window in page for page in pages) if len(window) == length else 1
        for window in windows
    ]
    assert (
        count_pages_per_substring(
            tokens.astype(np.int32), np.diff(offsets), length
        ).tolist()
        == expected
    )


@hypothesis_settings
@given(symbol_lists, st.integers(1, 12))
def test_sliding_window_argmin(values, width):
    expected = [
        start + np.argmin(values[start : start + width]) for start in range(len(values))
    ]
    assert (
        sliding_window_argmin(np.array(values, np.uint64) << 40, width).tolist()
        == expected
    )
