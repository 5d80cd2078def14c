"""Helpers for building and checking small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortspark.llm import tables
from cohortspark.operators.staging import create_small_dataframe

SYLLABLES = (
    "ba be di do fa fe gi go ka ke li lo ma me ni no pa pe ri ro sa sé tü to".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "a\x00b c d",
    "ÉCOLE école İß 😀 語語語",
    "x" * 3_000,
]

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = """
    result doc_key text_key content node root group start stop length anchor sketch kept score predicted rate domain
    posterior n_tokens n_words n_bytes n_removed removed_spans kept_text license fingerprint token_ids row host page
    rank size block query_no hit_id barred_id n_terms terms counts place turns kind fault edits audit cost first last
""".split()


def random_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(f"prose {seed}")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Return `text` with `n_changes` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"change{seed}x{index}"
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def assert_preserves_other_columns(
    rows: Sequence[dict], replaced_columns: Iterable[str]
) -> None:
    assert {
        row[name]
        for row in rows
        for name in {*CLASHING_COLUMNS, "odd.name"} - set(replaced_columns)
    } == {"mine"}


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows as dictionaries, sorted by ascending id with nulls last."""
    assert len(set(df.columns)) == len(df.columns)
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key])
    )


def read_input_table(folder: Path, table_name: str = "documents") -> pa.Table:
    table = pq.read_table(folder / f"{table_name}.parquet")
    return table.sort_by(table.column_names[0])


def run_reference_sql(name: str, folder: Path) -> pa.Table:
    """Run the reference SQL query `name` in DuckDB against the tables in `folder`."""
    with duckdb.connect() as connection:
        for table in tables.SCHEMAS:
            connection.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        return pa.table(
            connection.sql(
                Path(tables.__file__)
                .with_name("sql")
                .joinpath(f"{name}.sql")
                .read_text()
            )
        )


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(sets: Sequence[set], threshold_pct: int = 80) -> list[int]:
    """Link sets by Jaccard similarity and return the smallest index in each set's connected component."""
    roots = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            overlap = len(left & right)
            if (
                left
                and roots[i] != roots[j]
                and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
            ):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots = [min_root if root == max_root else root for root in roots]
    return roots


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
