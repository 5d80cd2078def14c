"""Test that every query with a reference SQL definition returns the same result as that SQL."""

from __future__ import annotations

import pytest

from cohortspark.catalog import QUERIES
from cohortspark.definitions import has_definition, build_sql_definition
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_table,
    run_selected_queries,
    run_sql,
    spark_settings,
)

pytestmark = pytest.mark.parametrize(
    "name", [name for name in QUERIES if has_definition(name)]
)


@pytest.fixture(scope="module")
def on_ordinary(request, spark, data_root, reuse_features):
    return run_selected_queries(request, spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def on_messy(request, spark, messy_campus, reuse_features):
    with spark_settings(spark, LARGE_SCALE_SETTINGS):
        return run_selected_queries(request, spark, messy_campus)


def test_matches_sql_definition_on_sample_data(on_ordinary, data_root, name):
    assert_same_table(
        on_ordinary[name].result(),
        run_sql(build_sql_definition(name), data_root / "sf0.01"),
    )


def test_matches_sql_definition_on_messy_data_with_shuffle_joins(
    on_messy, messy_campus, name
):
    expected = run_sql(build_sql_definition(name), messy_campus)
    assert expected.num_rows > 0
    assert_same_table(on_messy[name].result(), expected)
