"""Predictor drift between a new census and the years the models were trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, inline, struct, when

from cohortspark.ml.datasets import (
    CATEGORICAL,
    NUMERIC,
    PREDICTORS,
    cells,
    filter_eligible_rows,
    build_predictor_rows,
)
from cohortspark.operators.lookup import join_null_safe
from cohortspark.operators.ordering import with_running_totals
from cohortspark.operators.staging import materialise
from cohortspark.settings import DEFAULT_OPTIONS, FeatureOptions

N_SEGMENTS = 10

_PREDICTOR_KEY = ["dataset", "predictor"]


def _value_counts(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Count rows per dataset, predictor and value: `n_old` for the baseline, and a `new` list of per-year counts."""
    counts = (
        cells(df, ["dataset", "census_year"], predictors)
        .groupBy(*_PREDICTOR_KEY, "value", "census_year")
        .count()
    )
    is_baseline = col("census_year").isNull()
    return counts.groupBy(*_PREDICTOR_KEY, "value").agg(
        F.sum(when(is_baseline, col("count")).otherwise(0)).alias("n_old"),
        collect_list(
            when(~is_baseline, struct("census_year", col("count").alias("n_new")))
        ).alias("new"),
    )


def _segmented_value_counts(df: DataFrame) -> DataFrame:
    """Return value counts for all predictors, with a `segment` and an `is_unseen` flag relative to the baseline."""
    counts = _value_counts(df, NUMERIC).withColumn(
        "n", expr("IF(value IS NULL, 0, n_old)")
    )
    decile = f"least({N_SEGMENTS} * (running_n - n) DIV greatest(total_n, 1), {N_SEGMENTS - 1})"
    numeric_counts = with_running_totals(
        counts, ["n"], ["value"], _PREDICTOR_KEY
    ).selectExpr(
        *_PREDICTOR_KEY,
        "n_old",
        "new",
        f"IF(value IS NULL, NULL, STRING({decile})) AS segment",
        "value IS NOT NULL AND n = 0 AND running_n IN (0, total_n) AS is_unseen",
    )
    categorical_counts = _value_counts(df, CATEGORICAL).selectExpr(
        *_PREDICTOR_KEY,
        "n_old",
        "new",
        "value AS segment",
        "value IS NOT NULL AND n_old = 0 AS is_unseen",
    )
    return materialise(numeric_counts.union(categorical_counts))


def drift(baseline: DataFrame, new: DataFrame) -> DataFrame:
    """Measure drift between two stored modelling tables, per dataset present in both, new census year and predictor.

    `shift` is the total variation distance: the share of new rows that would have to change segment to match the
    baseline distribution. The segments are nulls, each category, and the baseline deciles. `n_unseen` counts new rows
    with a category absent from the baseline, or with a numeric value outside the baseline range.
    """
    combined = baseline.select("dataset", *PREDICTORS).unionByName(
        new.select("dataset", "census_year", *PREDICTORS), True
    )
    value_counts = _segmented_value_counts(combined)
    year_key = ["dataset", "census_year"]
    baseline_segments = value_counts.groupBy(*_PREDICTOR_KEY, "segment").agg(
        F.sum("n_old").alias("old_rows")
    )
    new_segments = (
        value_counts.select("*", inline("new"))
        .groupBy(*_PREDICTOR_KEY, "segment", "census_year")
        .agg(
            F.sum("n_new").alias("new_rows"),
            expr("sum(IF(is_unseen, n_new, 0)) AS n_unseen"),
        )
    )
    baseline_totals, new_totals = (
        df.groupBy(*group_cols).agg(count("*").alias(count_col))
        for df, group_cols, count_col in (
            (baseline, ["dataset"], "n_old"),
            (new, year_key, "n_new"),
        )
    )
    # Both distributions sum to 1, so the positive differences add up to half of the total absolute difference.
    share_increase = expr("greatest(new_rows / n_new - old_rows / n_old, 0)")
    return (
        join_null_safe(new_segments, baseline_segments, [*_PREDICTOR_KEY, "segment"])
        .join(new_totals.join(baseline_totals, "dataset"), year_key)
        .groupBy(*year_key, "predictor", "n_old", "n_new")
        .agg(F.sum(share_increase).alias("shift"), F.sum("n_unseen").alias("n_unseen"))
    )


def new_census_drift(
    spark: SparkSession, folder: str, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Measure predictor drift between the modelling rows and the unlabelled censuses, as a check before scoring.

    A new student-year with conflicting sources is counted once per version.
    """
    df = materialise(build_predictor_rows(spark, folder, options))
    is_new = (col("census_year") > options.labels.boundary_year) & col(
        "dataset"
    ).isNotNull()
    return drift(filter_eligible_rows(df), df.filter(is_new))
