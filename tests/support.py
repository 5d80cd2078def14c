"""Helpers for comparing results and for changing settings within a test."""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cohortspark.catalog import QUERIES
from cohortspark.sources import folders
from cohortspark.sources.schemas import SCHEMAS
from cohortspark.sources.stored import PUBLISHED_MARKER


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: Path | str
) -> dict[str, Future]:
    """Run queries concurrently and return futures of their Arrow results, keyed by query name.

    Queries are taken from the `name` parameter of the module's selected tests that use the calling fixture.
    """

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, str(data_dir)).toArrow()

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    tests = [item for item in module_tests if request.fixturename in item.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return [
            non_float_values,
            [round(value, 6) for value in row if isinstance(value, float)],
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def pairwise_auc(risk, y_true) -> float:
    """Compute ROC-AUC by comparing every positive (leaver) with every negative (stayer)."""
    risk = np.asarray(risk, dtype=float)
    y_true = np.asarray(y_true, dtype=bool)
    return float(
        (np.sign(risk[y_true][:, None] - risk[~y_true][None, :]).mean() + 1) / 2
    )


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


# Reproduce large-scale query plans by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def stopped_before_publishing(path_part: str) -> Iterator[None]:
    """Inject a failure after a matching version is written but before it is published, and expect the block to raise."""
    original_write_text = folders.write_text

    def failing_write_text(spark: SparkSession, path: str, text: str) -> None:
        if path_part in "/".join(path.split("/")[-4:]) and path.endswith(
            PUBLISHED_MARKER
        ):
            raise OSError("simulated stop")
        original_write_text(spark, path, text)

    with mock.patch.object(folders, "write_text", failing_write_text), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
