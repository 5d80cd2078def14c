"""Vectorised evaluation of model terms on Arrow batches, used by training and validation tasks.

Each function matches its term's SQL expression, except that a missing level is encoded as -1 instead of null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortspark.operators.arrays import register_pickle_by_value, to_lists

register_pickle_by_value(__name__)

Values = Callable[[pa.RecordBatch], np.ndarray]


def _is_null(name: str, rows: pa.RecordBatch) -> np.ndarray:
    return rows[name].is_null().to_numpy(zero_copy_only=False)


def filled(name: str, fill: float, rows: pa.RecordBatch) -> np.ndarray:
    return rows[name].fill_null(fill).to_numpy()


def standard_scores(
    name: str, mean: float | None, spread: float | None, rows: pa.RecordBatch
) -> np.ndarray:
    return (
        np.zeros(len(rows))
        if spread is None
        else (filled(name, mean, rows) - mean) / spread
    )


def missing_marks(name: str, rows: pa.RecordBatch) -> np.ndarray:
    return _is_null(name, rows).astype(np.int32) - 1


def positions(
    name: str, values: Sequence[str | None], rows: pa.RecordBatch
) -> np.ndarray:
    return (
        pc.index_in(rows[name], pa.array(values, rows[name].type))
        .fill_null(-1)
        .to_numpy()
    )


def interval_numbers(
    name: str, edges: Sequence[float], rows: pa.RecordBatch
) -> np.ndarray:
    return np.where(
        _is_null(name, rows), 0, 1 + np.searchsorted(edges, filled(name, 0.0, rows))
    )


def without_first(levels: Values, rows: pa.RecordBatch) -> np.ndarray:
    return np.maximum(levels(rows) - 1, -1)


def picked(
    numbers: Sequence[float], levels: Values, rows: pa.RecordBatch
) -> np.ndarray:
    return np.append(numbers, 0.0)[levels(rows)]


def scaled(factor: float, numbers: Values, rows: pa.RecordBatch) -> np.ndarray:
    return factor * numbers(rows)


def cells_of_cuts(
    cuts: Sequence[tuple[str, float | None, str | None]], rows: pa.RecordBatch
) -> np.ndarray:
    """Return a bitmask for each row, with one bit per split in `cuts`.

    A bit is set if the predictor is at most the threshold, equals the category or, if neither is given, is null.
    """
    bitmasks = 0
    for name, threshold, category in cuts:
        if threshold is not None:
            matches = filled(name, np.nan, rows) <= threshold
        else:
            matches = positions(name, [category], rows) == 0
        bitmasks = 2 * bitmasks + matches
    return bitmasks


def side_by_side(terms: Sequence[Values], rows: pa.RecordBatch) -> np.ndarray:
    return np.array([term(rows) for term in terms]).T.copy()


def slots(
    terms: Sequence[Values], n_levels: Sequence[int], rows: pa.RecordBatch
) -> np.ndarray:
    """Return each term's level as a 1-based index into the levels of all terms, or 0 for a missing level."""
    levels = np.array([term(rows) for term in terms], np.int32)
    offsets = np.cumsum([1, *n_levels], dtype=np.int32)
    return ((levels + offsets[:-1, None]) * (levels >= 0)).T.copy()


def labelled(columns: Mapping[str, Values], rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return a batch with `label` (1 for leavers) and the evaluated `columns`. Matrices become array columns."""
    features = {name: fn(rows) for name, fn in columns.items()}
    features |= {
        name: to_lists(array.ravel(), array.shape[1])
        for name, array in features.items()
        if array.ndim > 1
    }
    return pa.record_batch({"label": 1.0 - rows["retained"].to_numpy(), **features})
