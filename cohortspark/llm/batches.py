"""Size-bounded chunking of Arrow batches, and NumPy helpers for ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# A task uses tens of times this much memory. A single text above this size is never split across chunks.
CHUNK_BYTES = 1024**2
_ROW_BYTES = 64

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few chunks, unless the session already sets a limit.

    With Spark's default, a batch of long texts is tens of megabytes, and the JVM and Python each buffer several.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, 4 * CHUNK_BYTES)


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of `values`. Empty segments sum to 0."""
    sums = np.zeros((len(sizes), *values.shape[1:]), values.dtype)
    sums[sizes > 0] = np.add.reduceat(values, sizes_to_offsets(sizes)[:-1][sizes > 0])
    return sums


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any of `keys` differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into contiguous bytes and value offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def chunk_bounds(
    sizes: np.ndarray, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split rows into (start, stop) chunks by size. A chunk may exceed `limit` by less than its last row's size."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    return pairwise([*np.flatnonzero(key_change_mask(chunk_ids)).tolist(), len(sizes)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Slice `batches` into chunks that each hold about `CHUNK_BYTES` of `payload_col`."""
    for batch in batches:
        for start, stop in chunk_bounds(byte_lengths(batch[payload_col]) + _ROW_BYTES):
            yield batch.slice(start, stop - start)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], payload_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of complete groups with their group offsets. Rows must be sorted by the integer `keys`.

    The caller must ensure that every group fits in a task's memory.
    """

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(key_change_mask(*(batch[key].to_numpy() for key in keys)))

    pending_group = None
    for chunk in iter_chunks(batches, payload_col):
        rows = (
            chunk
            if pending_group is None
            else pa.concat_batches([pending_group, chunk])
        )
        starts = find_group_starts(rows)
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
        pending_group = rows.slice(starts[-1])
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_text_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF over text. Each task calls `transform_factory` once and applies the result to every chunk."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for texts in batches:
            for start, stop in chunk_bounds(byte_lengths(texts) + _ROW_BYTES):
                yield transform(texts[start:stop])
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)
