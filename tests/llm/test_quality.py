from __future__ import annotations

import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from cohortspark.definitions import build_sql_definition
from cohortspark.llm.quality import Rule, with_quality
from cohortspark.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    make_documents,
    physical_plan,
    random_text,
    read_input_table,
    with_clashing_columns,
)
from tests.support import assert_same_table


def plain_counts(text: str | None) -> dict:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def assert_counts_match_reference(actual_df, table: pa.Table) -> None:
    with duckdb.connect() as connection:
        connection.register("documents", table)
        expected = pa.table(
            connection.sql(build_sql_definition("document_word_counts"))
        )
    assert_same_table(actual_df.select(*expected.column_names), expected)
    assert expected.sort_by("doc_id").drop("doc_id").to_pylist() == list(
        map(plain_counts, table["text"].to_pylist())
    )


def make_sentence(seed: int) -> str:
    return f"the {random_text(seed, 4)} of {random_text(-seed, 3)} number{seed}"


def test_counts_match_reference_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "l\n\n \n \nl\nl \nl\r\n#*$%&|<>",
        random_text(1, 200_000),
    ]
    texts += [" ".join(["a b c d e"] * 5 + [random_text(2, n)]) for n in (24, 25)]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    assert_counts_match_reference(with_quality(make_documents(spark, texts)), table)


def test_sample_documents_match_reference_counts_and_quality_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    quality_df = document_quality(spark, str(data_dir))
    assert_counts_match_reference(quality_df, read_input_table(data_dir))
    rows_by_id = {row["doc_id"]: row for row in collect_sorted_by_id(quality_df)}
    labels = [
        row
        for row in read_input_table(data_dir, "labels").to_pylist()
        if rows_by_id[row["doc_id"]]["n_words"] >= 50
    ]
    assert sum(
        rows_by_id[row["doc_id"]]["kept"] == row["quality"] for row in labels
    ) > 0.98 * len(labels)


def test_each_rule_flags_violating_text(spark):
    lines = [make_sentence(seed) for seed in range(1, 11)]
    expected = {
        "\n".join(lines): [],
        lines[0]: ["too_short"],
        "\n".join(line + " ##" for line in lines): ["many_symbols"],
        random_text(1, 100): ["few_stop_words"],
        "\n".join(lines).upper(): ["mostly_capitals"],
        "\n".join(f"- {line}" for line in lines): ["mostly_bullets"],
        "\n".join(f"{line}..." for line in lines): ["truncated_lines"],
        "\n".join([*lines, "y" * 900]): ["odd_word_length"],
        "\n".join(lines * 3): [
            "repeated_words",
            "repeated_lines",
            "repeated_line_text",
        ],
    }
    rows = collect_sorted_by_id(with_quality(make_documents(spark, list(expected))))
    assert [(row["failed_rules"], row["kept"]) for row in rows] == [
        (rules, not rules) for rules in expected.values()
    ]


def test_custom_rules_replace_defaults_and_bounds_are_inclusive(spark):
    quality_df = with_quality(
        make_documents(spark, [random_text(1, n) for n in (49, 50, 60, 61)]),
        [Rule("long", "n_words", high=60)],
    )
    assert [row["kept"] for row in collect_sorted_by_id(quality_df)] == [
        False,
        True,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="unknown measure"):
        Rule("typo", "n_wrods")


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs_df = with_clashing_columns(make_documents(spark, ["a b"] * 3, [1, 1, None]))
    rows = collect_sorted_by_id(with_quality(docs_df))
    assert [row["n_words"] for row in rows] == [2, 2, 2]
    assert_preserves_other_columns(rows, ["n_words", "kept"])
    assert collect_sorted_by_id(with_quality(make_documents(spark, []))) == []


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = physical_plan(with_quality(spark.range(3).selectExpr("STRING(id) AS text")))
    assert not re.search("Python|Arrow|Exchange", plan)
