"""Materialise intermediate results and transfer small datasets between Spark and the Python driver.

Results are written to storage shared by all executors, so they survive executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.sources import folders

SUMMARY_ROW_LIMIT = 500_000
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Compute `df` immediately and truncate its lineage, preserving partitioning and row order."""
    folders.get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to Parquet and read it back, so that later passes benefit from column and partition pruning."""
    path = folders.make_unique_path(
        _scratch_dir.get() or folders.get_checkpoint_folder(df.sparkSession), "staged"
    )
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `build_fn`, then delete the intermediate data it materialised in the same thread."""
    with folders.scratch_folder(spark) as scratch_path:
        token = _scratch_dir.set(scratch_path)
        try:
            df = build_fn()
        finally:
            _scratch_dir.reset(token)
        return materialise(df)


def collect_summary(summary_df: DataFrame, limit: int = SUMMARY_ROW_LIMIT) -> list[Row]:
    """Collect a summary whose size does not grow with the data. Raise ValueError if it exceeds `limit` rows."""
    rows = summary_df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected a summary of at most {limit} rows; columns: {summary_df.columns}"
        )
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from small local data such as model parameters, using Arrow to bypass Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def map_concurrently(
    spark: SparkSession, fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `fn`, which runs Spark jobs, to each item in a thread pool to keep the cluster fully utilised."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap per item so that each call gets its own copy of the job properties, which Spark mutates as it runs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
