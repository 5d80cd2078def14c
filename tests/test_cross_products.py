"""Test cross products of sparse columns against a dense matrix reference."""

from __future__ import annotations

import numpy as np
import pytest

from cohortspark.operators.arrays import cross_products


@pytest.mark.parametrize(
    ("n_rows", "size"), [(1, 50), (500, 1), (500, 120), (500, 184)]
)
def test_matches_dense_result_with_frequent_rare_and_excluded_columns(n_rows, size):
    rng = np.random.default_rng(0)
    column_indices = np.column_stack(
        [
            rng.integers(*bounds, n_rows)
            for bounds in ((0, 1), (1, 4), (4, 34), (34, 184))
        ]
    )
    values = rng.normal(size=column_indices.shape) * (
        rng.random(column_indices.shape) < 0.9
    )
    dense = np.zeros((n_rows, 184))
    np.put_along_axis(dense, column_indices, values, axis=1)

    compute_gram_matrix = cross_products(np.minimum(column_indices, size), values, size)
    for weights in rng.random((2, n_rows)):
        np.testing.assert_allclose(
            compute_gram_matrix(weights),
            (dense.T * weights @ dense)[:size, :size],
            atol=1e-10,
        )
