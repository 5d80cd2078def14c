"""SentencePiece encoding (via suffix-array matching) and decoding.

The distinct words in a chunk of texts are concatenated and indexed with a suffix array. Binary search finds the range
of each piece's occurrences, which form the edges of a lattice over the text. The edges are sorted by position and
relaxed from left to right.

The BPE encoding is not the highest-scoring path, but the unique path on which every adjacent pair of pieces is
compatible, meaning that no merge crosses their boundary. An edge therefore updates its end position only if it is
compatible with the piece ending at its start. The resulting ids match the SentencePiece library exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cohortspark.llm.batches import (
    to_binary_array,
    byte_lengths,
    chunk_bounds,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
    make_text_udf,
)
from cohortspark.llm.frames import with_struct_fields
from cohortspark.llm.piece_vocabulary import SPACE_MARKER, PieceVocabulary
from cohortspark.llm.suffixes import stable_argsort, build_suffix_array

# Bytes of distinct words indexed per suffix array.
_INDEX_BYTES = 100_000
_DECODE_CHUNK_TOKENS = 250_000
_PAIR_CACHE_SIZE = 1_048_573

# Safe as sentinels because neither byte occurs in valid UTF-8.
_SEPARATOR, _ABOVE_ALL = 0xFE, b"\xff"
_SPACE = ord(" ")


class _Encoder:
    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.lengths = np.array(
            [len(surface) for surface in vocabulary.surfaces], np.int32
        )
        self.width = int(self.lengths.max()) + 1
        surfaces = [vocabulary.surfaces[i] for i in vocabulary.ids]
        self.lowest = np.array(surfaces, f"S{self.width}")
        self.highest = np.array(
            [surface + _ABOVE_ALL for surface in surfaces], f"S{self.width}"
        )
        self.remembered = np.full(_PAIR_CACHE_SIZE, -1, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " "), ""
        )
        data, offsets = flatten_bytes(
            pc.if_else(pa.array(byte_lengths(texts) > 0), normalised, "")
        )
        is_space = data == _SPACE
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        chunks = chunk_bounds(byte_lengths(words.dictionary) + 1, _INDEX_BYTES)
        encoded = [
            self._encode_words(words.dictionary[start:stop]) for start, stop in chunks
        ]
        word_tokens = (
            pa.chunked_array(encoded, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        bounds = word_tokens.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(bounds, word_tokens.values)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        text = np.insert(data, offsets[1:], _SEPARATOR)
        starts, pieces = self._edges(text)

        # Split the lattice into independent segments at positions that no edge crosses.
        max_ends = np.arange(1, len(text) + 1, dtype=np.int32)
        np.maximum.at(max_ends, starts, starts + self.lengths.take(pieces))
        split_points = np.concatenate(
            [
                [0],
                np.flatnonzero(
                    np.maximum.accumulate(max_ends) == np.arange(1, len(text) + 1)
                )
                + 1,
            ]
        )
        depth = np.append(
            np.arange(len(text)) - np.repeat(split_points[:-1], np.diff(split_points)),
            0,
        ).astype(np.int32)

        last_piece = self._relax(text, starts, pieces, depth)
        on_path = np.zeros(len(text) + 1, bool)
        ends = split_points[1:][text[split_points[1:] - 1] != _SEPARATOR]
        while len(ends):
            on_path[ends] = True
            ends = ends - self.lengths[last_piece[ends]]
            ends = ends[depth[ends] > 0]
        path = np.flatnonzero(on_path)
        bounds = np.searchsorted(path, offsets + np.arange(len(offsets))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(bounds, last_piece[path])

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and piece id of every vocabulary match in `text`."""
        suffix_array, _ = build_suffix_array(text, self.width)
        padded = np.concatenate([text, np.zeros(self.width, np.uint8)])
        prefixes = np.ndarray(len(text), self.lowest.dtype, padded, strides=1)[
            suffix_array
        ]
        first_match = np.searchsorted(prefixes, self.lowest)
        counts = np.searchsorted(prefixes, self.highest) - first_match
        return suffix_array.take(concat_ranges(first_match, counts)), np.repeat(
            self.vocabulary.ids, counts
        )

    def _relax(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        pieces: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        """Return the last piece of the encoding up to each position, using byte fallback where no piece matches.

        All segments are processed together, one offset at a time.
        """
        last_piece = np.concatenate([[0], self.vocabulary.byte_ids[text]]).astype(
            np.int32
        )
        edge_depth = depth.take(starts)
        edge_order = stable_argsort(edge_depth)
        counts = np.bincount(edge_depth)
        for low, high in pairwise(sizes_to_offsets(counts[counts > 0])):
            start = starts.take(edge_order[low:high])
            piece = pieces.take(edge_order[low:high])
            if low:
                compatible_idx = np.flatnonzero(
                    self._stay_apart(last_piece.take(start), piece)
                )
                start = start.take(compatible_idx)
                piece = piece.take(compatible_idx)
            last_piece[start + self.lengths.take(piece)] = piece
        return last_piece

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Call `PieceVocabulary.stay_apart` through a fixed-size pair cache. Each entry's low bit holds the result."""
        pair_keys = left.astype(np.int64) * len(self.lengths) + right
        entries = self.remembered.take(pair_keys % _PAIR_CACHE_SIZE)
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = 2 * new_keys + self.vocabulary.stay_apart(
                *np.divmod(new_keys, len(self.lengths))
            )
            self.remembered[new_keys % _PAIR_CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1


class _Decoder:
    def __init__(self, vocabulary: PieceVocabulary):
        self.surfaces = pa.array(vocabulary.surfaces, pa.binary())
        self.opens_word = vocabulary.opens_word

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        sizes = pc.list_value_length(tokens).fill_null(0).to_numpy()
        chunks = chunk_bounds(sizes + 1, _DECODE_CHUNK_TOKENS)
        return pa.concat_arrays(
            [
                self._decode(tokens[start:stop], sizes[start:stop])
                for start, stop in chunks
            ]
        )

    def _decode(self, tokens: pa.ListArray, sizes: np.ndarray) -> pa.Array:
        ids = tokens.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (ids >= 0) & (ids < len(self.surfaces))
        data, token_offsets = flatten_bytes(
            self.surfaces.take(pa.array(ids, mask=~in_vocabulary))
        )
        offsets = token_offsets[sizes_to_offsets(sizes)]

        # Strip the leading space added during encoding.
        starts = offsets[:-1][np.diff(offsets) > 0]
        leading_spaces = starts[
            self.opens_word[
                ids[np.searchsorted(token_offsets, starts, side="right") - 1]
            ]
        ]
        texts = to_binary_array(
            np.delete(data, leading_spaces),
            offsets - np.searchsorted(leading_spaces, offsets),
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


def with_tokens(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode back to the original text).

    The round trip fails only if the text contains the SentencePiece space marker. Texts of any length are encoded in
    full without a shuffle; null and empty texts have no tokens. Ties in merge rank go to the leftmost merge.
    Duplicate rows are preserved. Empty input returns an empty DataFrame.
    """

    def make_encode_fn():
        encoder = _Encoder(vocabulary)
        decoder = _Decoder(vocabulary)

        def encode(texts: pa.Array) -> pa.Array:
            tokens = encoder.encode(texts)
            return to_struct_array(
                token_ids=tokens,
                n_tokens=pc.list_value_length(tokens).cast(pa.int64()),
                round_trip=pc.equal(decoder.decode(tokens), texts.fill_null("")),
            )

        return encode

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return with_struct_fields(docs, make_text_udf(make_encode_fn, schema)("text"))


def with_decoded_text(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add `text`, decoded from `token_ids`.

    Null and empty lists decode to an empty string. Control pieces, null ids and out-of-vocabulary ids are skipped,
    and invalid UTF-8 bytes decode to the replacement character.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Decoder(vocabulary).decode, batches)

    return df.withColumn("text", arrow_udf(decode, "string")("token_ids"))
