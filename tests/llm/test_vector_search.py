from __future__ import annotations

import numpy as np
import pytest

from cohortspark.llm import searching, vector_search
from cohortspark.llm.queries import embedding_neighbours
from cohortspark.llm.vector_search import (
    ImpactIndex,
    RaggedVectors,
    top_k_inner_products,
    quantise_embedding,
)
from cohortspark.operators.staging import create_small_dataframe
from tests.llm.corpus import run_reference_sql, with_clashing_columns
from tests.support import assert_same_table, collect_sorted_rows


def search(spark, rows: list[tuple], queries: list[tuple], **settings) -> list[str]:
    vectors_df = with_clashing_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")
    ).repartition(3)
    queries_df = with_clashing_columns(
        create_small_dataframe(spark, queries, "query_id bigint, vector array<bigint>")
    )
    return sorted(
        map(
            repr,
            collect_sorted_rows(
                top_k_inner_products(vectors_df, queries_df, **settings)
            ),
        )
    )


def brute_force_search(
    rows: list[tuple], queries: list[tuple], k: int = 5, skip_own: bool = True
) -> list[str]:
    rows, queries = (
        [row for row in side if row[1] is not None and None not in row[1]]
        for side in (rows, queries)
    )
    hits = []
    for query_id, query in queries:
        candidates = [
            row
            for row in rows
            if not skip_own or query_id is None or row[0] != query_id
        ]
        scored = [
            (vec_id, sum(a * b for a, b in zip(query, vector)))
            for vec_id, vector in candidates
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(scored[:k], start=1)]
    return sorted(map(repr, hits))


@pytest.mark.parametrize("settings", [{}, {"k": 30, "skip_own": False}])
def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark, settings):
    long_vector = np.random.default_rng(0).integers(-9, 9, 50_000).tolist()
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [3],
        [-3, 7],
        [3, 1, 4],
        [3, 1, 4],
        [10**9 + 1, -(10**9)],
        long_vector,
    ]
    rows = [
        *enumerate(vectors, start=-3),
        (3, [3, 1, 4]),
        (None, [3, 1, 4]),
        (20, long_vector[::-1]),
    ]
    assert search(spark, rows, rows, **settings) == brute_force_search(
        rows, rows, **settings
    )


def test_handles_duplicate_vectors_across_many_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_COMPONENTS", 20_000)
    monkeypatch.setattr(vector_search, "GROUP_COMPONENTS", 500)
    monkeypatch.setattr(searching, "QUERY_BLOCK_BYTES", 6_000)
    rng = np.random.default_rng(1)
    vectors = (rng.standard_t(2, (2_000, 12)) * 20).astype(int)
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(2_000).tolist(), vectors.tolist()))
    assert search(spark, rows, rows[:70]) == brute_force_search(rows, rows[:70])


@pytest.mark.parametrize("seed", range(20))
def test_scan_terminates_early_without_pruning_top_k_results(seed):
    rng, k = np.random.default_rng(seed), 5
    vectors, queries = (
        (rng.standard_t(3, size) * 10 ** (2 + seed % 4)).astype(int)
        for size in ((4_000, 24), (24, 3))
    )
    index = ImpactIndex(
        RaggedVectors(np.arange(4_000), np.full(4_000, 24), vectors.ravel())
    )
    candidate_mask, n_read = index.possible_members(
        queries, np.zeros((4_000, 3), bool), np.full(3, -(2**63)), k
    )
    scores = vectors @ queries
    assert candidate_mask[scores >= np.sort(scores, axis=0)[-k]].all()
    assert candidate_mask.mean() <= 0.02 and n_read < 0.9 * vectors.size


def test_quantisation_floors_components_and_maps_non_finite_values_to_null(spark):
    embeddings_df = create_small_dataframe(
        spark,
        [([0.5, -0.001, float("nan"), float("-inf"), None],), (None,)],
        "e array<float>",
    )
    assert collect_sorted_rows(embeddings_df.select(quantise_embedding("e"))) == [
        (None,),
        ([128, -1, None, None, None],),
    ]


def test_raises_on_int64_score_overflow(spark):
    with pytest.raises(Exception, match="too large"):
        search(spark, [(1, [2**40])], [(2, [2**40])])


def test_returns_empty_result_without_candidates_or_queries(spark):
    assert (
        search(spark, [], [(1, [1])])
        == search(spark, [(1, [1])], [])
        == search(spark, [(1, [1])], [(1, [1])])
        == []
    )


def test_sample_embedding_neighbours_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_same_table(
        embedding_neighbours(spark, str(data_dir)),
        run_reference_sql("embedding_neighbours", data_dir),
    )
