from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortspark.llm import lexical_search, searching
from cohortspark.llm.lexical_search import Bm25, InvertedIndexShard, search_top_k
from cohortspark.llm.queries import benchmark_matches
from cohortspark.operators.staging import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_table, collect_sorted_rows, spark_settings


def search(spark, rows: list[tuple], queries: list[tuple], **settings) -> list[str]:
    docs_df = with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    ).repartition(3)
    queries_df = with_clashing_columns(
        create_small_dataframe(spark, queries, "query_id bigint, text string")
    )
    return sorted(
        map(repr, collect_sorted_rows(search_top_k(docs_df, queries_df, **settings)))
    )


def brute_force_search(
    rows: list[tuple], queries: list[tuple], k: int = 20, scoring: Bm25 = Bm25()
) -> list[str]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    docs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    doc_freqs = Counter(term for _, doc_tf in docs for term in doc_tf)
    n_terms = sum(doc_tf.total() for _, doc_tf in docs)

    def score(doc_tf: Counter, query_tf: Counter) -> int:
        length_norm = (
            100
            - scoring.b_percent
            + scoring.b_percent * doc_tf.total() * len(docs) // n_terms
        )
        return sum(
            query_tf[term]
            * math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * doc_tf[term]
                // (1000 * doc_tf[term] + scoring.k1_tenths * length_norm)
            )
            for term in query_tf.keys() & doc_tf.keys()
        )

    hits = []
    for query_id, text in queries:
        query_tf = Counter(tokenize(text))
        scored = [
            (doc_id, doc_score)
            for doc_id, doc_tf in docs
            if (doc_score := score(doc_tf, query_tf))
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(scored[:k], start=1)]
    return sorted(map(repr, hits))


@pytest.mark.parametrize(
    "settings", [{}, {"k": 2, "scoring": Bm25(k1_tenths=20, b_percent=100)}]
)
def test_matches_brute_force_on_edge_case_long_tied_and_duplicate_texts(
    spark, settings
):
    texts = [
        *EDGE_CASE_TEXTS,
        "?!",
        "one,ONE_one-2x",
        "a b",
        "b a",
        random_text(1, 170_000),
        random_text(1, 30),
    ]
    rows = [*enumerate(texts, start=-3), (6, "a b"), (None, "a b")]
    queries = [*rows, (50, "never said")]
    assert search(spark, rows, queries, **settings) == brute_force_search(
        rows, queries, **settings
    )


def test_matches_brute_force_across_shards_and_query_blocks_with_skewed_data(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", 1_000)
    monkeypatch.setattr(searching, "QUERY_BLOCK_BYTES", 25_000)
    rng = random.Random(2)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(50)))
        for _ in range(1_500)
    ]
    rows = [
        (doc_id, f"all {texts[doc_id if doc_id % 3 else 1]}")
        for doc_id in rng.sample(range(1_500), 1_500)
    ]
    queries = [*rows[:40], (-1, "all")]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert search(spark, rows, queries) == brute_force_search(rows, queries)


def test_common_term_contributes_to_scores_without_creating_accumulators():
    terms = [[0, 1] if doc < 5 else [1] for doc in range(1_000)]
    docs = pa.record_batch(
        {
            "terms": terms,
            "counts": [[1] * len(doc_terms) for doc_terms in terms],
            "damping": [1_000] * 1_000,
        }
    )
    hits, accumulators = InvertedIndexShard(docs, np.array([900, 10])).search(
        np.array([0, 1]), np.array([1, 2]), 1, k=3
    )
    assert list(hits) == list(np.flatnonzero(accumulators)) == [0, 1, 2, 3, 4]
    assert set(accumulators[hits]) == {(900 + 2 * 10) * 500_000}


def test_returns_no_hits_without_documents_or_queries(spark):
    assert search(spark, [], [(1, "a")]) == search(spark, [(1, "a")], []) == []


def test_sample_benchmark_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_table(
        benchmark_matches(spark, str(data_dir)),
        run_reference_sql("benchmark_matches", data_dir),
    )
