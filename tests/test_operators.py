"""Tests comparing the generic operators with brute-force reference implementations."""

from __future__ import annotations

import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, lit, row_number, when

from cohortspark.ml import logistic
from cohortspark.operators.distribution import frequency_bin, quantile, ranked_values
from cohortspark.operators.lookup import lookup_one
from cohortspark.operators.ordering import with_row_number, with_running_totals
from cohortspark.operators.staging import (
    collect_summary,
    create_small_dataframe,
    materialise,
)
from cohortspark.sources import folders
from tests.samples import to_pandas
from tests.support import LARGE_SCALE_SETTINGS, collect_sorted_rows, spark_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with spark_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def rows(spark):
    """Return skewed data with a hot key, a null key and a single-row key. Values include nulls and many ties."""
    return spark.range(0, 2_000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id = 5 THEN 'tiny' WHEN id % 10 < 8 THEN 'hot' END AS part",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 11 > 0 THEN id * 7919 % 1000 END * 1D AS value",
    )


@pytest.mark.parametrize("by", [[], ["part"]])
def test_row_numbers_match_window_function(rows, by):
    order_by = [desc("value"), "id"]
    expected_df = rows.withColumn(
        "number", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    assert collect_sorted_rows(
        with_row_number(rows, "number", order_by, by)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("by", [[], ["part"]])
def test_running_totals_match_window_function(rows, by):
    group_window = Window.partitionBy(*by)
    sums = [
        coalesce(F.sum("value").over(window), lit(0))
        for window in (group_window.orderBy("id"), group_window)
    ]
    assert collect_sorted_rows(
        with_running_totals(rows, ["value"], ["id"], by)
    ) == collect_sorted_rows(rows.select("*", *sums))


def test_ordering_operators_handle_empty_input(rows):
    assert with_row_number(rows.where("id < 0"), "number", ["id"]).count() == 0
    assert with_running_totals(rows.where("id < 0"), ["value"], ["id"]).count() == 0


def test_quantiles_and_bins_match_numpy(rows):
    values = np.array(
        [
            value
            for (value,) in collect_sorted_rows(rows.dropna(subset="value"), "value")
        ]
    )
    ranked_df = ranked_values(rows, [])
    probabilities = [0, 0.1, 0.5, 0.75, 0.999, 1]
    assert list(ranked_df.agg(*map(quantile, probabilities)).first()) == pytest.approx(
        np.quantile(values, probabilities)
    )
    expected = {
        value: 1 + 10 * (values < value).sum() // len(values) for value in values
    }
    assert dict(ranked_df.select("value", frequency_bin(10)).collect()) == {
        None: 0,
        **expected,
    }


def test_lookup_tolerates_exact_duplicates_and_conflicts_on_unmatched_keys(spark):
    lookup_df = create_small_dataframe(
        spark,
        [("a", "x"), ("a", "x"), ("b", "y"), ("b", None)],
        "key string, name string",
    )
    input_df = create_small_dataframe(spark, [("a",), ("c",), (None,)], "key string")
    assert collect_sorted_rows(lookup_one(input_df, lookup_df, "key", "test")) == [
        (None, None),
        ("a", "x"),
        ("c", None),
    ]


def test_collect_summary_raises_instead_of_truncating(rows):
    with pytest.raises(ValueError, match="at most 10 rows"):
        collect_summary(rows, limit=10)


def test_materialise_writes_to_checkpoint_dir(spark, rows):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialise(rows).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_folder(cluster_session)


def make_skewed_points(spark, n_points: int):
    """Return one-dimensional points, a third of which share the same coordinate."""
    coordinate = when(col("id") % 3 == 0, 0.5).otherwise(
        col("id") * 7_919 % n_points / n_points
    )
    return materialise(
        spark.range(0, n_points, 1, 2).withColumns(
            {"group": lit("all"), "vector": array(coordinate)}
        )
    )
