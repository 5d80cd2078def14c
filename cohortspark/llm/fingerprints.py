"""Document fingerprinting with one-permutation MinHash, using only built-in Spark functions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin probes the others in its own random order and copies the first non-empty value
(optimal densification; Shrivastava, 2017). Only a few low-order bits per bin are stored (Li and König, 2010).
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    from_json,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from cohortspark.llm.frames import evaluate_once, extract_words

_PACK_BITS = 32
_PACK_DIGITS = _PACK_BITS // 4


def _large_literal(value: list, schema: str) -> Column:
    """Build a large literal from a single JSON string, which Spark constant-folds."""
    return from_json(lit(json.dumps(value)), schema)


@dataclass(frozen=True)
class FingerprintConfig:
    """MinHash settings: `bins` values of `bits` bits each, over lowercased shingles of `shingle_words` words."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 4

    def __post_init__(self):
        if (
            self.bins < _PACK_BITS
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 32, and bits one from 1 to 16"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint as a lowercase hex string. Text shorter than a shingle is treated as one shingle."""
        minima = self._bin_minima(
            evaluate_once(extract_words(lower(text)), self._shingle_hashes)
        )
        return evaluate_once(evaluate_once(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null.

        The estimate is corrected for chance collisions between the stored bits of unrelated bins.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, _PACK_BITS, self.bits))

        def count_mismatched_bins(pack_index: Column) -> Column:
            hex_chunks = [
                substring(side, pack_index * _PACK_DIGITS + 1, _PACK_DIGITS)
                for side in (left, right)
            ]
            left_bits, right_bits = [
                conv(chunk, 16, 10).cast("long") for chunk in hex_chunks
            ]
            return evaluate_once(left_bits.bitwiseXOR(right_bits), count_nonzero_bins)

        def count_nonzero_bins(xor_bits: Column) -> Column:
            shifted = [shiftright(xor_bits, shift) for shift in range(self.bits)]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        n_mismatches = aggregate(
            self._packs(),
            lit(0),
            lambda acc, pack_index: acc + count_mismatched_bins(pack_index),
        )
        similarity = 1 - n_mismatches / (self.bins * (1 - 0.5**self.bits))
        return evaluate_once(
            similarity, lambda value: when(value < 0, 0.0).otherwise(value)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
        )
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start, self.shingle_words))
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        Hashes are made even and sorted together with each bin's upper bound, which is odd and acts as an end sentinel.
        """
        bin_width = 2**64 // self.bins
        sentinels = _large_literal(
            [-(2**63) + (i + 1) * bin_width - 1 for i in range(self.bins)],
            "array<bigint>",
        )
        sorted_values = sort_array(
            concat(transform(hashes, lambda value: value.bitwiseAND(-2)), sentinels)
        )

        def take_first_per_bin(values: Column) -> Column:
            return F.filter(
                values, lambda _, i: (i == 0) | (get(values, i - 1).bitwiseAND(1) == 1)
            )

        return transform(
            evaluate_once(sorted_values, take_first_per_bin),
            lambda value: when(value.bitwiseAND(1) == 0, value),
        )

    def _probe_order(self, bin_index: int) -> list[int]:
        other_bins = [other for other in range(self.bins) if other != bin_index]
        return [
            bin_index,
            *sorted(
                other_bins,
                key=lambda other: hashlib.sha256(
                    f"{bin_index} {other}".encode()
                ).digest(),
            ),
        ]

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins and return the stored bits of every bin.

        Each value is rehashed with its bin index so that bins sharing a value have independent collisions.
        """

        def compute_bin_bits(probe_order: Column) -> Column:
            value = coalesce(
                *[minima[probe_order[attempt]] for attempt in range(self.bins)]
            )
            return xxhash64(value, probe_order[0]).bitwiseAND(2**self.bits - 1)

        probe_orders = _large_literal(
            [self._probe_order(bin_index) for bin_index in range(self.bins)],
            "array<array<int>>",
        )
        return transform(probe_orders, compute_bin_bits)

    def _packs(self) -> Column:
        return sequence(lit(0), lit(self.bins * self.bits // _PACK_BITS - 1))

    def _packed(self, values: Column) -> Column:
        bins_per_pack = _PACK_BITS // self.bits

        def encode_pack(pack_index: Column) -> Column:
            bin_values = F.slice(values, pack_index * bins_per_pack + 1, bins_per_pack)
            packed = aggregate(
                bin_values,
                lit(0).cast("long"),
                lambda acc, x: shiftleft(acc, self.bits) + x,
            )
            return lpad(F.hex(packed), _PACK_DIGITS, "0")

        return lower(concat_ws("", transform(self._packs(), encode_pack)))


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    scheme: FingerprintConfig = FingerprintConfig(),
) -> DataFrame:
    """Add `output_col` with the fingerprint of the full text in `text_col`, without a shuffle.

    Identical texts, including duplicate rows, get identical fingerprints. Null, empty and blank texts all share one.
    Empty input returns an empty DataFrame.
    """
    return docs.withColumn(output_col, scheme.fingerprint(col(text_col)))
