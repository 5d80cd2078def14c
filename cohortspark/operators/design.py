"""Per-task design matrix aggregates for linear models with a few numeric features and many indicators.

Low-cardinality terms are bundled so that a single code identifies a row's combination of levels. Column sums then take
one histogram per bundle and cross products one per pair of bundles, regardless of the number of indicators.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np

from cohortspark.operators.arrays import register_pickle_by_value

register_pickle_by_value(__name__)


class _Bundle(NamedTuple):
    """Jointly encoded terms: `codes` has one code per row, and `columns` maps a code to each term's active column."""

    codes: np.ndarray
    columns: np.ndarray

    def joined(self, other: _Bundle) -> _Bundle:
        left_codes, right_codes = np.divmod(
            np.arange(len(self.columns) * len(other.columns)), len(other.columns)
        )
        columns = np.hstack([self.columns[left_codes], other.columns[right_codes]])
        return _Bundle(self.codes * len(other.columns) + other.codes, columns)

    def among(self, index_map: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row codes, per-code indicators and output indices for the columns selected by `index_map`.

        The last entry of `index_map` is the sentinel for unselected columns.
        """
        indices = index_map[self.columns]
        sentinel = index_map[-1]
        is_active = (indices < sentinel).any(axis=1)
        used_indices = np.unique(indices[indices < sentinel])
        indicators = np.zeros((1 + is_active.sum(), len(used_indices) + 1))
        np.put_along_axis(
            indicators[1:], used_indices.searchsorted(indices[is_active]), 1, axis=1
        )
        return (
            (is_active.cumsum() * is_active).take(self.codes),
            indicators[:, :-1].copy(),
            used_indices,
        )


class DesignMatrix:
    """An `n_rows` by `size` design matrix. Column 0 is the intercept, and `numbers` holds numeric columns by index.

    Each item of `levels` is a one-hot encoded term: its first column and each row's offset from it, or -1 for no level.
    """

    def __init__(
        self,
        size: int,
        n_rows: int,
        numbers: Mapping[int, np.ndarray],
        levels: Iterable[tuple[int, np.ndarray]],
    ):
        self.size = size
        self._bundles = []
        term_bundles = []
        self._numeric = np.array([0, *numbers])
        self._numbers = np.array([np.ones(n_rows), *numbers.values()])
        for start, offsets in levels:
            offsets = offsets.astype(np.intp)
            domain = np.arange(offsets.min(), offsets.max() + 1)
            term_bundles.append(
                _Bundle(
                    offsets - domain[0],
                    np.where(domain < 0, size, start + domain)[:, None],
                )
            )
        for bundle in sorted(term_bundles, key=lambda b: len(b.columns)):
            # Keep the joint histogram of two bundles from growing much larger than the row count.
            if (
                self._bundles
                and (len(self._bundles[-1].columns) * len(bundle.columns)) ** 2
                <= 2 * n_rows
            ):
                bundle = self._bundles.pop().joined(bundle)
            self._bundles.append(bundle)

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `coefficients`."""
        total = coefficients[self._numeric] @ self._numbers
        padded = np.append(coefficients, 0)
        for codes, columns in self._bundles:
            total += padded[columns].sum(axis=1).take(codes)
        return total

    def sums(self, weights: np.ndarray, squared: bool = False) -> np.ndarray:
        """Return each column's weighted sum, or its weighted sum of squares if `squared` is set."""
        sums = np.zeros(self.size + 1)
        sums[self._numeric] = (self._numbers**2 if squared else self._numbers) @ weights
        for codes, columns in self._bundles:
            code_sums = np.bincount(codes, weights, len(columns))
            sums += np.bincount(
                columns.ravel(), code_sums.repeat(columns.shape[1]), len(sums)
            )
        return sums[:-1]

    def cross_products(self, selected: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a weighted Gram matrix per row of `weights`. The `selected` columns must include column 0."""
        index_map = np.full(self.size + 1, len(selected))
        index_map[selected] = np.arange(len(selected))
        is_selected = index_map[self._numeric] < len(selected)
        numeric_values = self._numbers[is_selected]
        numeric_indices = index_map[self._numeric[is_selected]]
        bundles = [
            b.among(index_map)
            for b in self._bundles
            if index_map[b.columns].min() < len(selected)
        ]
        half_grams = np.zeros((len(weights), len(selected), len(selected)))
        for half_gram, row_weights in zip(half_grams, weights):
            weighted = numeric_values * row_weights
            half_gram[numeric_indices[:, None], numeric_indices] = (
                weighted @ numeric_values.T / 2
            )
            for codes, onehot, indices in bundles:
                code_sums = np.array(
                    [
                        np.bincount(codes, w, len(onehot))
                        for w in (row_weights, *weighted)
                    ]
                )
                half_gram[indices[:, None], indices] = (
                    onehot.T * code_sums[0] @ onehot / 2
                )
                half_gram[numeric_indices[:, None], indices] = code_sums[1:] @ onehot
        for (codes, onehot, indices), (
            other_codes,
            other_onehot,
            other_indices,
        ) in combinations(bundles, 2):
            pairs = codes * len(other_onehot) + other_codes
            for half_gram, row_weights in zip(half_grams, weights):
                hist = np.bincount(
                    pairs, row_weights, len(onehot) * len(other_onehot)
                ).reshape(-1, len(other_onehot))
                half_gram[indices[:, None], other_indices] = (
                    onehot.T @ hist @ other_onehot
                )
        return half_grams + half_grams.transpose(0, 2, 1)
