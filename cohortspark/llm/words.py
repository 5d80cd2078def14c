"""Word tokenisation, shingling and content-defined anchors for a task-local chunk of texts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cohortspark.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded words. `codes` (into `vocabulary`) and `starts` (byte offsets) are per word, `counts` per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def _word_byte_masks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the bytes that belong to a word and of the byte boundaries that fall inside a word."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return in_word, continues_word


def word_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    in_word, continues_word = _word_byte_masks(data, offsets)
    return np.diff(
        np.searchsorted(np.flatnonzero(in_word & ~continues_word[:-1]), offsets)
    )


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Tokenise on ASCII whitespace and lowercase A-Z. `starts` holds byte offsets into the concatenated texts."""
    data, offsets = flatten_bytes(texts)
    in_word, continues_word = _word_byte_masks(data, offsets)
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = data[in_word]
    word_bytes |= ((word_bytes >= ord("A")) & (word_bytes <= ord("Z"))).view(
        np.uint8
    ) << 5
    encoded = to_binary_array(
        word_bytes, sizes_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return TokenisedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        np.diff(np.searchsorted(starts, offsets)),
    )


def hash_values(values: pa.Array) -> np.ndarray:
    as_bytes = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def shingle_counts(word_counts: np.ndarray, width: int) -> np.ndarray:
    """Count the shingles per text. A text with fewer than `width` words has one, or none if it has no words."""
    return np.maximum(word_counts - width + 1, word_counts > 0)


def _shingle_columns(
    word_values: np.ndarray, word_counts: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return one array of word values per position within a shingle, zero-padding short texts."""
    padded = np.insert(word_values, np.repeat(np.cumsum(word_counts), width - 1), 0)
    starts = concat_ranges(
        sizes_to_offsets(word_counts + width - 1)[:-1],
        shingle_counts(word_counts, width),
    )
    return [padded[i:].take(starts) for i in range(width)]


def shingle_hashes(words: TokenisedTexts, width: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle, in text order. Hashes are stable across chunks."""
    hashes, *columns = _shingle_columns(
        hash_values(words.vocabulary).take(words.codes), words.counts, width
    )
    for column in columns:
        hashes *= HASH_MULTIPLIER
        hashes += column
    return splitmix64_mix(hashes)


def shingle_ids(words: TokenisedTexts, width: int) -> np.ndarray:
    """Return a collision-free id for each shingle, in text order. Ids are only comparable within this chunk."""
    ids, *columns = _shingle_columns(
        words.codes.astype(np.int64) + 1, words.counts, width
    )
    for column in columns:
        ids = np.unique(
            ids * (len(words.vocabulary) + 1) + column, return_inverse=True
        )[1]
    return ids


def make_rolling_hasher(
    words: TokenisedTexts,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps word spans (starts, lengths) to 64-bit hashes that are stable across chunks.

    Uses a polynomial rolling hash, so a span of any length is hashed in O(1) from prefix sums.
    """
    bases = (HASH_MULTIPLIER, pow(int(HASH_MULTIPLIER), -1, 2**64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(words.codes), base, np.uint64)) for base in bases
    )
    prefix_sums = np.insert(
        np.cumsum(hash_values(words.vocabulary).take(words.codes) * powers), 0, 0
    )
    return lambda starts, lengths: splitmix64_mix(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in the window of `width` hashes starting at each position.

    Only the upper 32 bits are compared, and ties go to the leftmost index. Identical windows select the same
    relative offset wherever they occur, which makes it a content-defined anchor.
    """
    packed = np.full(
        (len(hashes) // width + 2) * width, np.iinfo(np.uint64).max, np.uint64
    )
    packed[: len(hashes)] = hashes
    packed.view(np.uint32)[::2] = np.arange(len(packed), dtype=np.uint32)
    blocks = packed.reshape(-1, width)
    suffix_min = np.empty_like(blocks)
    np.minimum.accumulate(blocks[:, ::-1], axis=1, out=suffix_min[:, ::-1])
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 :]
    return np.minimum(
        suffix_min.ravel()[: len(hashes)], prefix_min[: len(hashes)]
    ).astype(np.uint32)
