"""Numeric work inside tasks: array columns as NumPy matrices, and adding up the tasks' partial results."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from cohortspark.operators.staging import collect_summary


def register_pickle_by_value(module_name: str) -> None:
    """Send the module's code along with the tasks that use it, so executors need not have this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)

ROWS_PER_BATCH = 2_048

# A column that is set in this share of the rows is cheaper to multiply whole than entry by entry.
DENSITY_THRESHOLD = 0.03


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int = ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches of at most `n_rows`, for work that makes each row much wider."""
    for batch in batches:
        yield from (
            batch.slice(start, n_rows) for start in range(0, len(batch), n_rows)
        )


def uniform_by_key(keys: np.ndarray, stream: int) -> np.ndarray:
    """The `stream`-th draw from (0, 1) for each unsigned 64-bit key, by the SplitMix64 generator."""
    bits = keys + np.uint64((stream + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2**52


def to_matrix(column: pa.Array) -> np.ndarray:
    """A non-empty column of equally long arrays, one row each. Null elements become NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_lists(elements: pa.Array | np.ndarray, width: int) -> pa.Array:
    """A column of arrays that each hold the next `width` of the flat `elements`. NaN becomes null."""
    offsets = np.arange(0, len(elements) + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(elements, from_pandas=True))


def indices_by_value(column: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Each distinct value of a column without nulls, with the positions that hold it."""
    encoded = column.dictionary_encode()
    codes = encoded.indices.to_numpy()
    for code, value in enumerate(encoded.dictionary.to_pylist()):
        yield value, np.flatnonzero(codes == code)


def cross_products(
    places: np.ndarray, values: np.ndarray, size: int
) -> Callable[[np.ndarray], np.ndarray]:
    """The function from non-negative row weights to the weighted cross products of `size` mostly empty columns.

    A row holds its `values` in the columns that its `places` name, each at most once. Place `size` stands for none.
    """
    places = np.where(values != 0, places, size)
    side = size + 1
    is_dense = np.bincount(places.ravel(), minlength=side)[
        :size
    ] >= DENSITY_THRESHOLD * len(places)
    dense = np.flatnonzero(is_dense)
    position = np.full(side, len(dense))
    position[dense] = np.arange(len(dense))
    design = np.zeros((len(places), len(dense) + 1))
    design.ravel()[
        position[places] + design.shape[1] * np.arange(len(places))[:, None]
    ] = values

    is_sparse = np.r_[~is_dense, False][places]
    row, entry = np.divmod(np.flatnonzero(is_sparse), places.shape[1])
    pairs = (places[row, entry, None] * side + places[row]).ravel()
    amounts = values[row, entry, None] * values[row]

    def weighted_by(weights: np.ndarray) -> np.ndarray:
        products = np.bincount(
            pairs, (amounts * weights[row, None]).ravel(), side**2
        ).reshape(side, side)
        products = products.astype(float, copy=False)
        scaled = design * np.sqrt(weights)[:, None]
        of_dense = products.T[dense]
        of_dense[:, dense] = (scaled.T @ scaled)[:-1, :-1]
        products[dense] = of_dense
        return products[:-1, :-1]

    return weighted_by


def collect_sums(
    partials: DataFrame, by: Sequence[str], column: str
) -> dict[tuple, np.ndarray]:
    """Add up an array column element by element for each of a few keys, and fetch the sums."""
    sums = partials.groupBy(*by).agg(Summarizer.sum(array_to_vector(partials[column])))
    return {tuple(key): total.toArray() for *key, total in collect_summary(sums)}


def sum_over_partitions(
    rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """The total, flattened, of the equally large arrays that `task` makes of each partition of some rows."""

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"sums": [task(batches).ravel()]})

    return collect_sums(
        rows.mapInArrow(partial_sums, "sums array<double>"), [], "sums"
    )[()]
