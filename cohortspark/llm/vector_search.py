"""Exact top-k inner product search by score-at-a-time traversal of an impact-ordered index (Anh and Moffat, 2006).

Each task indexes its vectors one shard at a time. Each component is a posting whose impact is its value quantised to a
few significant bits. Postings with the same dimension and impact form a segment. Queries scan the segments in
descending impact order and add each segment's contribution to the accumulators of its vectors.

A vector's residual consists of its unscanned components and the quantisation error of the scanned ones. By the
Cauchy-Schwarz inequality, the residual norm times the query norm bounds the accumulator error, regardless of sign.
The scan terminates early once these bounds prune all but a few candidates, which are then rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    floor,
    lit,
    transform,
    when,
)

from cohortspark.llm.batches import (
    key_change_mask,
    chunk_bounds,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from cohortspark.llm.frames import NULL_ID_SENTINEL, non_null_id
from cohortspark.llm.searching import HIT_SCHEMA, TopKHits, ranked_hits

IMPACT_BITS = 3

# Rescoring is cheaper than scanning further once there are at most this many candidates per hit.
RESCORED_PER_HIT = 16

# Components per shard and per query group, sized so that their accumulators fit in one core's cache.
SHARD_COMPONENTS = 2**19
GROUP_COMPONENTS = 2**14
_VECTOR_OVERHEAD = 64
_RESCORE_BATCH_SIZE = 2**16


class RaggedVectors(NamedTuple):
    """Variable-length integer vectors whose components are stored in one flat array."""

    ids: np.ndarray
    lengths: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, vectors: pa.Array) -> RaggedVectors:
        lengths = pc.list_value_length(vectors).to_numpy().astype(np.int64)
        return cls(ids.to_numpy(), lengths, vectors.flatten().to_numpy())

    @property
    def dimensions(self) -> np.ndarray:
        return concat_ranges(np.zeros_like(self.lengths), self.lengths)

    def as_columns(self) -> np.ndarray:
        columns = np.zeros((self.lengths.max(), len(self.ids)), np.int64)
        columns[self.dimensions, sizes_to_segment_ids(self.lengths)] = self.values
        return columns


def _quantise(values: np.ndarray) -> np.ndarray:
    mantissa, exponent = np.frexp(values)
    return np.ldexp(np.round(np.ldexp(mantissa, IMPACT_BITS)), exponent - IMPACT_BITS)


def _top_k_lower_bound(k: int, scores: np.ndarray) -> np.ndarray:
    """Return a lower bound on each column's k-th highest score: the k-th highest maximum of disjoint groups of rows."""
    if (n_groups := min(len(scores), RESCORED_PER_HIT * k)) < k:
        return np.full(scores.shape[1], -np.inf, scores.dtype)
    group_maxima = (
        scores[len(scores) % n_groups :]
        .reshape(-1, n_groups, scores.shape[1])
        .max(axis=0)
    )
    return np.partition(group_maxima, -k, axis=0)[-k]


class ImpactIndex:
    """Impact-ordered inverted index for one shard. Methods take `queries` as a matrix with one row per dimension."""

    def __init__(self, vectors: RaggedVectors):
        dimensions = vectors.dimensions
        impacts = _quantise(vectors.values)
        postings = np.flatnonzero(impacts)
        postings = postings[np.lexsort((impacts[postings], dimensions[postings]))]
        dimensions = dimensions[postings]
        impacts = impacts[postings]
        values = vectors.values[postings].astype(float)
        self.vectors = vectors
        self.members = sizes_to_segment_ids(vectors.lengths)[postings]
        self.starts = np.flatnonzero(key_change_mask(dimensions, impacts))
        self.sizes = np.diff(self.starts, append=len(postings))
        self.dimensions, self.impacts, self.squares = (
            dimensions[self.starts],
            impacts[self.starts],
            values**2,
        )
        self.norms = np.sqrt(self._per_member(self.members, self.squares))
        self.rounding = self._per_member(self.members, (values - impacts) ** 2)

    def _per_member(
        self, vector_indices: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        return np.bincount(vector_indices, weights, len(self.vectors.ids))

    def _tiers(self, queries: np.ndarray) -> list[np.ndarray]:
        """Sort the segments that affect any query by descending score impact and split them into power-of-two tiers."""
        weights = np.append(np.abs(queries).max(axis=1), 0)
        impacts = (
            np.abs(self.impacts) * weights[np.minimum(self.dimensions, len(queries))]
        )
        order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        return np.split(
            order, np.flatnonzero(key_change_mask(np.frexp(impacts[order])[1]))[1:]
        )

    def _rests(self, tiers: list[np.ndarray]) -> np.ndarray:
        """Return an upper bound on each vector's residual norm after each tier, allowing for accumulator rounding."""
        tier_postings = [
            concat_ranges(self.starts[tier], self.sizes[tier]) for tier in tiers[:0:-1]
        ]
        squares = [
            self.rounding,
            *(
                self._per_member(self.members[postings], self.squares[postings])
                for postings in tier_postings
            ),
        ]
        margin = 2 * np.finfo(np.float32).eps * (self.vectors.lengths + 8) * self.norms
        return (np.sqrt(np.cumsum(squares, axis=0))[::-1] + margin).astype(np.float32)

    def possible_members(
        self,
        queries: np.ndarray,
        is_excluded: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, int]:
        """Return a vector-by-query mask of top-k candidates and the number of postings scanned.

        Pairs flagged in `is_excluded` are ignored, and scores below a query's entry in `min_scores` can be pruned.
        """
        norms = np.linalg.norm(queries, axis=0)
        tiers = self._tiers(queries)
        if norms.max() * self.norms.max() >= 2**62:
            raise OverflowError(
                "The vectors are too large for their inner products to fit 64 bits"
            )
        accumulators = np.where(is_excluded, np.float32(-np.inf), np.float32(0))
        n_scanned = 0
        for tier, residual_norms in zip(tiers, self._rests(tiers), strict=True):
            contributions = (
                self.impacts[tier, None] * queries[self.dimensions[tier]]
            ).astype(np.float32)
            for start, size, contribution in zip(
                self.starts[tier].tolist(),
                self.sizes[tier].tolist(),
                contributions,
                strict=True,
            ):
                accumulators[self.members[start : start + size]] += contribution
                n_scanned += size
            error_bounds = np.outer(residual_norms, norms.astype(np.float32))
            thresholds = np.maximum(
                min_scores.astype(np.float32),
                _top_k_lower_bound(k, accumulators - error_bounds),
            )
            is_candidate = accumulators + error_bounds >= thresholds
            if np.count_nonzero(is_candidate) <= RESCORED_PER_HIT * k * len(norms):
                break
        return is_candidate, n_scanned

    def exact_scores(
        self, vector_indices: np.ndarray, queries: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute the integer inner product of each selected vector with the corresponding query in `columns`."""
        starts = sizes_to_offsets(self.vectors.lengths)[vector_indices]
        lengths = np.minimum(self.vectors.lengths[vector_indices], len(queries))
        scores = np.zeros(len(vector_indices), np.int64)
        query_values = queries.T.ravel()
        for start, stop in chunk_bounds(lengths, _RESCORE_BATCH_SIZE):
            vector_pos, query_pos = (
                concat_ranges(offsets[start:stop], lengths[start:stop])
                for offsets in (starts, columns * len(queries))
            )
            scores[start:stop] = sum_segments(
                self.vectors.values[vector_pos] * query_values[query_pos],
                lengths[start:stop],
            )
        return scores


def _chunk_vectors(
    ids: pa.Array, vectors: pa.Array, n_components: int
) -> Iterator[tuple[np.ndarray, RaggedVectors]]:
    """Yield (row indices, vectors) in chunks of about `n_components` components."""
    for start, stop in chunk_bounds(
        pc.list_value_length(vectors).to_numpy() + _VECTOR_OVERHEAD, n_components
    ):
        yield np.arange(start, stop), RaggedVectors.of(
            ids[start:stop], vectors[start:stop]
        )


def _search(
    block: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Sort by descending length so that a very long query gets its own group and others are not padded to its length.
    block = block.take(
        np.argsort(-pc.list_value_length(block["vector"]).to_numpy(), kind="stable")
    )
    query_ids, excluded_ids, vectors = (
        column.combine_chunks() for column in block.columns
    )
    groups = list(
        _chunk_vectors(
            excluded_ids.fill_null(NULL_ID_SENTINEL), vectors, GROUP_COMPONENTS
        )
    )
    top_hits = TopKHits(len(block), k)
    for batch in batches:
        for _, shard in _chunk_vectors(
            batch["vec_id"], batch["vector"], SHARD_COMPONENTS
        ):
            index = ImpactIndex(shard)
            for query_indices, group in groups:
                queries = group.as_columns()
                is_excluded = (shard.ids[:, None] == group.ids) & (
                    group.ids != NULL_ID_SENTINEL
                )
                vector_indices, columns = np.nonzero(
                    index.possible_members(
                        queries, is_excluded, top_hits.floors[query_indices], k
                    )[0]
                )
                top_hits.offer(
                    query_indices[columns],
                    shard.ids[vector_indices],
                    index.exact_scores(vector_indices, queries, columns),
                )
    yield top_hits.to_batch(query_ids)


def quantise_embedding(embedding: Column | str, scale: int = 256) -> Column:
    """Quantise an embedding to an integer `vector` as floor(scale * x). Null and non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    return transform(embedding, quantise_component)


def top_k_inner_products(
    vectors_df: DataFrame, queries_df: DataFrame, k: int = 5, skip_own: bool = True
) -> DataFrame:
    """Return the exact top `k` inner products per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    `vectors_df` needs `vec_id`, `queries_df` needs `query_id`, and both need an integer array `vector`. Other columns
    are ignored. With `skip_own`, vectors with the same id as the query are excluded. Ties are broken by ascending
    `vec_id`, nulls last. If there are fewer than `k` candidates, all are returned.

    Vectors that are null or contain nulls are skipped. Shorter vectors are treated as zero-padded, so an empty vector
    scores 0. Neither vectors nor queries are deduplicated. Empty input returns an empty DataFrame.
    The search fails if a score could overflow 64 bits.
    """
    vector = col("vector").cast("array<bigint>")
    is_complete = F.size(array_compact(vector)) == array_size(vector)
    candidates_df = vectors_df.select(non_null_id("vec_id"), vector).filter(is_complete)
    excluded_id = (
        (col("query_id") if skip_own else lit(None)).cast("long").alias("barred_id")
    )
    valid_queries_df = queries_df.select(
        col("query_id").cast("long"), excluded_id, vector
    ).filter(is_complete)

    def search(block: pa.Table) -> DataFrame:
        return candidates_df.mapInArrow(partial(_search, block, k), HIT_SCHEMA)

    return ranked_hits(
        valid_queries_df, 8 * F.size("vector").cast("long"), k, search
    ).withColumnRenamed("hit_id", "vec_id")
