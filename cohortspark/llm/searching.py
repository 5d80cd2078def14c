"""Shared helpers for exact search: size-bounded query blocks, and per-task and global top-k selection.

The searched rows are never shuffled. Each query block is sent to them, and each task returns at most `k` hits
per query, regardless of ties.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
)

from cohortspark.llm.frames import NULL_ID_SENTINEL
from cohortspark.operators.ordering import with_running_totals
from cohortspark.operators.staging import materialise
from cohortspark.sources import folders

# Target size of a query block, including space for hits. A block may exceed it by less than the size of its last query.
QUERY_BLOCK_BYTES = 16 * 1024**2

HIT_SCHEMA = "query_no bigint, query_id bigint, hit_id bigint, score bigint"

_NO_SCORE = np.iinfo(np.int64).min
_HIT_BYTES = 16


class TopKHits:
    """Per-task accumulator of each query's top `k` hits, ordered by descending score, then ascending id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.ids = np.full((n_queries, k), NULL_ID_SENTINEL, np.int64)
        self.scores = np.full((n_queries, k), _NO_SCORE, np.int64)

    @property
    def floors(self) -> np.ndarray:
        """The minimum score a new hit needs to be considered, for each query."""
        return self.scores[:, -1]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_candidate = scores >= self.floors[query_idx]
        updated_idx = np.unique(query_idx[is_candidate])
        query_idx = np.append(updated_idx.repeat(self.k), query_idx[is_candidate])
        ids = np.append(self.ids[updated_idx], ids[is_candidate])
        scores = np.append(self.scores[updated_idx], scores[is_candidate])
        order = np.lexsort((ids, ~scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(self.k)
        ]
        self.ids[updated_idx], self.scores[updated_idx] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )

    def to_batch(self, query_ids: pa.Array) -> pa.RecordBatch:
        hit_idx = np.nonzero(self.scores > _NO_SCORE)
        hits = {"hit_id": self.ids[hit_idx], "score": self.scores[hit_idx]}
        return pa.record_batch(
            {"query_no": hit_idx[0], "query_id": query_ids.take(hit_idx[0]), **hits}
        )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy(desc("score"), "hit_id")
    )
    ranked = hits.select(
        "query_id",
        rank.alias("rank"),
        nullif("hit_id", lit(NULL_ID_SENTINEL)).alias("hit_id"),
        "score",
    )
    return ranked.filter(col("rank") <= k)


def ranked_hits(
    queries: DataFrame,
    n_bytes: Column,
    k: int,
    search_fn: Callable[[pa.Table], DataFrame],
) -> DataFrame:
    """Return `query_id`, `rank`, `hit_id` and `score` for each query's top `k` hits.

    `n_bytes` is the size of a query. `search_fn` takes one block of `queries` and returns per-task hits as `HIT_SCHEMA`.
    """
    if k < 1:
        raise ValueError("k must be positive")
    sized_queries = queries.withColumn(
        "size", coalesce(n_bytes.cast("long"), lit(0)) + _HIT_BYTES * (k + 1)
    )
    n_blocks = math.ceil(
        (sized_queries.agg(F.sum("size")).first()[0] or 0) / QUERY_BLOCK_BYTES
    )
    if n_blocks <= 1:
        return _merge_top_k(search_fn(queries.toArrow()), k)

    with_running_size = with_running_totals(
        materialise(sized_queries.withColumn("row", monotonically_increasing_id())),
        ["size"],
        ["row"],
    )
    blocks = materialise(
        with_running_size.withColumn(
            "block", expr(f"(running_size - size) DIV {QUERY_BLOCK_BYTES}")
        ),
        "block",
    )
    path = folders.new_run_folder(queries.sparkSession, "hits")
    for block_id in range(n_blocks):
        hits = _merge_top_k(
            search_fn(
                blocks.filter(col("block") == block_id)
                .select(queries.columns)
                .toArrow()
            ),
            k,
        )
        hits.write.mode("append").parquet(path)
    return queries.sparkSession.read.schema(hits.schema).parquet(path)
