from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit, when

from cohortspark.llm import frames
from cohortspark.llm.frames import (
    document_key,
    join_by_document,
    split_by_key_prefilter,
)
from cohortspark.llm.spans import extract_excerpts, keyed_contents
from cohortspark.operators.staging import materialise
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    physical_plan,
    with_clashing_columns,
)
from tests.support import LARGE_SCALE_SETTINGS, collect_sorted_rows, spark_settings

SELECTION_PREDICATE = "doc_id IS NULL OR doc_id % 3 = 0"


@pytest.fixture(scope="module")
def docs(spark):
    """Return two copies of each document, with a null ID, null texts and column names that clash with the prefilter's."""
    df = spark.range(8_000).selectExpr(
        "nullif(id DIV 2, 7) AS doc_id", "string(nullif(id DIV 2 % 10, 0)) AS text"
    )
    return materialise(
        with_clashing_columns(df).withColumns({"bucket": lit(1), "bitmap": lit(2)})
    )


@pytest.fixture(scope="module")
def marks(docs):
    return materialise(
        docs.filter(SELECTION_PREDICATE)
        .select(*document_key(), lit(True).alias("marked"))
        .distinct()
    )


def test_prefilter_has_no_false_negatives_few_false_positives_and_no_shuffle(
    docs, marks
):
    candidates_df, unmatched_df = split_by_key_prefilter(docs, document_key(), marks)
    assert (
        unmatched_df.filter(SELECTION_PREDICATE).isEmpty()
        and candidates_df.count() + unmatched_df.count() == docs.count()
    )
    assert (
        unmatched_df.count()
        > 0.95 * docs.filter(f"NOT ({SELECTION_PREDICATE})").count()
    )
    assert "hashpartitioning" not in physical_plan(unmatched_df)


def test_duplicate_documents_yield_each_excerpt_once(spark):
    contents_df = keyed_contents(
        make_documents(spark, ["abcd"] * 3_000 + ["abxy"], [None] * 3_001)
    )
    spans_df = (
        contents_df.drop("content")
        .distinct()
        .selectExpr("*", "explode(array(0, 2)) AS start", "2 AS length")
    )
    assert collect_sorted_rows(
        extract_excerpts(contents_df, spans_df), "start", "content"
    ) == [(0, b"ab"), (0, b"ab"), (2, b"cd"), (2, b"xy")]


@pytest.mark.parametrize(
    "limits",
    [{}, {"BROADCAST_BYTES": 0}, {"BROADCAST_BYTES": 0, "MAX_SIEVE_BUCKETS": 0}],
    ids=["broadcast", "sieve", "shuffle"],
)
def test_all_join_strategies_return_same_rows(spark, docs, marks, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(frames, name, value)
    marked_df = docs.withColumn("marked", when(expr(SELECTION_PREDICATE), True))
    expected = {
        "left": marked_df,
        "inner": marked_df.filter(SELECTION_PREDICATE),
        "left_semi": docs.filter(SELECTION_PREDICATE),
        "left_anti": docs.filter(f"NOT ({SELECTION_PREDICATE})"),
    }
    with spark_settings(spark, LARGE_SCALE_SETTINGS):
        for how, expected_df in expected.items():
            assert collect_sorted_by_id(
                join_by_document(docs, marks, how)
            ) == collect_sorted_by_id(expected_df)
