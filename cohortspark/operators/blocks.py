"""Store rows as serialised Arrow blocks for NumPy tasks that read them repeatedly.

Spark pays a per-value serialisation cost to send rows to Python, which outweighs the computation in most passes. A
block is a single binary value, so that cost is paid once instead of on every pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortspark.operators.arrays import register_pickle_by_value
from cohortspark.operators.staging import checkpoint_eagerly

register_pickle_by_value(__name__)

ROWS_PER_BLOCK = 65_536

Step = Callable[[pa.RecordBatch], pa.RecordBatch]

_BLOCK_COLUMN = "_block"


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialise each block written by `pack_blocks` into a batch. Other batches pass through unchanged."""
    for batch in batches:
        if _BLOCK_COLUMN not in batch.schema.names:
            yield batch
            continue
        for block in batch[_BLOCK_COLUMN]:
            yield from pa.ipc.open_stream(
                block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )


def _rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of `batch_size`, with a smaller final batch for any remainder."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        while n_buffered >= batch_size:
            combined = pa.concat_batches(buffered)
            yield combined.slice(0, batch_size)
            buffered = [combined.slice(batch_size)]
            n_buffered = n_buffered - batch_size
    if n_buffered:
        yield pa.concat_batches(buffered)


def _blocks(
    step: Step | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for batch in _rebatch(unpack_blocks(batches), ROWS_PER_BLOCK):
        batch = step(batch) if step else batch
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({_BLOCK_COLUMN: [sink.getvalue().to_pybytes()]})


def pack_blocks(df: DataFrame, step: Step | None = None) -> DataFrame:
    """Checkpoint `df` as blocks, each optionally transformed by `step`, preserving partitioning and row order.

    `df` may already be packed. Tasks read the result with `unpack_blocks`.
    """
    return checkpoint_eagerly(
        df.mapInArrow(partial(_blocks, step), f"{_BLOCK_COLUMN} binary")
    )
