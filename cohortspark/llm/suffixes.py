"""Suffix array construction and Burrows-Wheeler transform (BWT) based repeat detection for a task-local chunk."""

from __future__ import annotations

import numpy as np

from cohortspark.llm.batches import key_change_mask


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, using a single packed sort if key and index fit in 64 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64) << np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed.view(np.int64) & (2**index_bits - 1)


def _sort_by_prefix(
    symbols: np.ndarray, prefix_len: int, symbol_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.zeros(len(symbols), np.int64)
    for shift in range(prefix_len):
        keys <<= symbol_bits
        keys[: len(symbols[shift:])] += symbols[shift:]
        keys[: len(symbols[shift:])] += 1
    order = stable_argsort(keys)
    return order.astype(np.int32), key_change_mask(keys[order])


def build_suffix_array(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and a mask of suffixes that differ from their predecessor.

    If `depth` is set, only the first `depth` symbols of each suffix are compared. Symbols must be non-negative
    integers. A suffix sorts before any longer suffix that it is a prefix of.
    """
    size = len(symbols)
    depth = max(size, 1) if depth is None else depth
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_len = min(depth, max((63 - size.bit_length()) // symbol_bits, 1))
    suffix_array, boundary_mask = _sort_by_prefix(symbols, prefix_len, symbol_bits)
    rank = np.zeros(size + 1, np.int32)
    positions = np.arange(size, dtype=np.int32)
    suffixes = suffix_array
    is_group_start = boundary_mask
    while prefix_len < depth and len(positions):
        rank[suffixes] = np.maximum.accumulate(positions * is_group_start) + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = np.cumsum(is_group_start[is_tied])
        step = min(prefix_len, depth - prefix_len)
        keys *= size + 1
        keys += rank[np.minimum(suffixes + step, size)]
        order = stable_argsort(keys)
        suffixes = suffixes[order]
        is_group_start = key_change_mask(keys[order])
        suffix_array[positions], boundary_mask[positions] = suffixes, is_group_start
        prefix_len += step
    return suffix_array, boundary_mask


class _WaveletMatrix:
    """Wavelet matrix over the BWT. Each level sorts by one bit, least significant first, so traversing all levels
    splits an interval into one suffix array interval per symbol."""

    def __init__(self, bwt: np.ndarray):
        self.zeros_before = []
        for bit in range(int(bwt.max()).bit_length()):
            is_zero = (bwt >> bit) & 1 == 0
            self.zeros_before.append(
                np.concatenate([[0], np.cumsum(is_zero)]).astype(np.int32)
            )
            bwt = np.concatenate([bwt[is_zero], bwt[~is_zero]])

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step, returning the non-empty intervals of all one-symbol left extensions."""
        for zeros in self.zeros_before:
            low_zeros = zeros.take(low)
            high_zeros = zeros.take(high)
            low = np.concatenate([low_zeros, low - low_zeros + zeros[-1]])
            high = np.concatenate([high_zeros, high - high_zeros + zeros[-1]])
            non_empty = np.flatnonzero(low < high)
            low = low.take(non_empty)
            high = high.take(non_empty)
        return low, high


def build_bounded_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at `limit`.

    Symbol 0 terminates every string, including the last, and never matches. Uses breadth-first search (Beller, Gog,
    Ohlebusch and Schnattinger, 2013): step n extends intervals backwards to substrings of n + 1 symbols, and a
    previously unvisited interval end is a boundary with LCP n. Only those intervals are extended further, so each
    boundary is visited once. Boundaries still unvisited at the limit lie within long repeats.
    """
    lcp = np.full(len(symbols) + 1, limit, np.int32)
    counts = np.bincount(symbols)
    n_strings = counts[0]
    boundaries = np.union1d(np.arange(n_strings), np.cumsum(counts)).astype(np.int32)
    lcp[boundaries] = 0
    wavelet_matrix = _WaveletMatrix(symbols[suffix_array - 1])
    low, high = boundaries[:-1], boundaries[1:]
    for length in range(1, limit):
        low, high = wavelet_matrix.extend(low, high)
        unvisited = np.flatnonzero((high > n_strings) & (lcp.take(high) == limit))
        if not len(unvisited):
            break
        low = low.take(unvisited)
        high = high.take(unvisited)
        lcp[high] = length
    return lcp[:-1]


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the bytes that start a repeated `length`-byte substring. Substrings never span strings."""
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    symbols = np.insert(alphabet[data], offsets[1:], 0)
    suffix_array, _ = build_suffix_array(symbols)
    repeat_ranks = np.flatnonzero(
        build_bounded_lcp_array(symbols, suffix_array, length) == length
    )
    is_repeat_start = np.zeros(len(symbols), bool)
    is_repeat_start[suffix_array[repeat_ranks]] = is_repeat_start[
        suffix_array[repeat_ranks - 1]
    ] = True
    return is_repeat_start[symbols > 0]
