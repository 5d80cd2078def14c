"""Run multiple iterative fits in shared passes over the data.

A fit is written as a generator. It yields a task that maps a partition's rows to an array, and receives the flattened
sum of those arrays. Fitting all folds and hyperparameter settings therefore takes as many Spark jobs as the slowest
fit, and fits on the same table share one scan. A table is no longer read once all its fits have finished.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortspark.operators.arrays import collect_sums, register_pickle_by_value
from cohortspark.operators.blocks import unpack_blocks
from cohortspark.operators.staging import union_all

register_pickle_by_value(__name__)

Result = TypeVar("Result")
Task = Callable[[Iterable[pa.RecordBatch]], np.ndarray]
Fitting = Generator[Task, np.ndarray, Result]

# The tasks of one pass, keyed by table number and then by fit number.
Pass = Mapping[int, Mapping[int, Task]]

_TABLE_NO_COLUMN = "_table_no"


def _split_batches_by_table(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at table boundaries, since Spark may coalesce partitions of several small tables into one task."""
    for batch in batches:
        starts = np.flatnonzero(
            np.diff(batch[_TABLE_NO_COLUMN].to_numpy(), prepend=-1)
        ).tolist()
        yield from (
            batch.slice(start, stop - start)
            for start, stop in pairwise([*starts, len(batch)])
        )


def _compute_partial_sums(
    tasks: Pass, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table_no, table_batches in groupby(
        _split_batches_by_table(batches),
        lambda batch: batch[_TABLE_NO_COLUMN][0].as_py(),
    ):
        table_batches = (
            list(unpack_blocks(table_batches))
            if len(tasks[table_no]) > 1
            else unpack_blocks(table_batches)
        )
        for fit_no, task in tasks[table_no].items():
            yield pa.record_batch(
                {"fit_no": [fit_no], "sums": [task(table_batches).ravel()]}
            )


def _totals(union_df: DataFrame, tasks: Pass) -> dict[int, np.ndarray]:
    active_df = union_df.filter(col(_TABLE_NO_COLUMN).isin(*tasks))
    partial_sums_df = active_df.mapInArrow(
        partial(_compute_partial_sums, tasks), "fit_no bigint, sums array<double>"
    )
    return {
        fit_no: total
        for (fit_no,), total in collect_sums(
            partial_sums_df, ["fit_no"], "sums"
        ).items()
    }


def run_fits(fits: Sequence[tuple[DataFrame, Fitting[Result]]]) -> list[Result]:
    """Return the result of each fit on its table. Tables must be materialised, non-empty and have the same columns.

    They may all be packed into blocks. When several fits share a table, each task holds a full partition in memory.
    """
    if not fits:
        return []
    table_numbers = {
        df: table_no for table_no, df in enumerate(dict.fromkeys(df for df, _ in fits))
    }
    union_df = union_all(
        df.withColumn(_TABLE_NO_COLUMN, lit(table_no))
        for df, table_no in table_numbers.items()
    )
    results = {}
    totals = dict.fromkeys(range(len(fits)))
    while totals:
        tasks = defaultdict(dict)
        for fit_no, total in totals.items():
            df, fitting = fits[fit_no]
            try:
                task = fitting.send(total)
            except StopIteration as stop:
                results[fit_no] = stop.value
            else:
                tasks[table_numbers[df]][fit_no] = task
        totals = _totals(union_df, tasks) if tasks else {}
    if len(results) < len(fits):
        raise ValueError("Nothing can be fitted to a table without rows")
    return [results[fit_no] for fit_no in range(len(fits))]


def run_fit(df: DataFrame, fitting: Fitting[Result]) -> Result:
    return run_fits([(df, fitting)])[0]
