"""Summary tables for exploratory analysis and charts of the modelling datasets.

Predictors are first unpivoted and pre-aggregated by distinct value, so a heavily skewed value (a loan of 0,
a missing GPA) is shuffled as only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from cohortspark.ml.datasets import (
    CATEGORICAL,
    NUMERIC,
    PREDICTORS,
    cells,
    load_modelling_rows,
)
from cohortspark.operators.distribution import frequency_bin, quantile, ranked_values
from cohortspark.operators.staging import checkpoint_eagerly


def _row_counts() -> list[Column]:
    return [count("*").alias("n_rows"), F.sum("retained").alias("n_retained")]


def _with_totals(counts: DataFrame, *keys: str) -> DataFrame:
    """Add the group totals `all_rows` and `all_retained`. Groups are datasets or their predictors, so at most 84."""
    counts = checkpoint_eagerly(counts)
    totals = counts.groupBy(*keys).agg(
        F.sum("n_rows").alias("all_rows"), F.sum("n_retained").alias("all_retained")
    )
    return counts.join(broadcast(totals), list(keys))


def feature_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the null rate and cardinality of each predictor in each dataset."""
    stack_args = [f"'{name}', {name}, NULL" for name in NUMERIC] + [
        f"'{name}', NULL, {name}" for name in CATEGORICAL
    ]
    is_null = col("number").isNull() & col("text").isNull()
    n_rows = F.sum("count")
    n_null = F.sum(when(is_null, col("count")).otherwise(0))
    return (
        load_modelling_rows(spark, folder)
        .selectExpr(
            "dataset",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (predictor, number, text)",
        )
        .groupBy("dataset", "predictor", "number", "text")
        .count()
        .groupBy("dataset", "predictor")
        .agg(
            n_rows.alias("n_rows"),
            n_null.alias("n_null"),
            (n_null / n_rows).alias("null_share"),
            count_if(~is_null).alias("n_distinct"),
        )
    )


def numeric_summary_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, standard deviation, range and exact quartiles of each numeric predictor by retention label."""
    group_cols = ["dataset", "retained", "predictor"]
    value, n = col("value"), col("n")
    ranked = ranked_values(
        cells(load_modelling_rows(spark, folder), group_cols[:2], NUMERIC),
        group_cols,
        mass=value,
    )
    mean = try_divide("total_mass", "total_n")
    sum_of_squares = when(count(value) == 1, 0.0).otherwise(
        F.sum(n * (value - mean) ** 2)
    )
    return ranked.groupBy(*group_cols).agg(
        F.sum(n).alias("n_values"),
        F.max(mean).alias("mean_value"),
        when(F.sum(n) > 1, sqrt(sum_of_squares / (F.sum(n) - 1))).alias("std_value"),
        F.min(value).alias("min_value"),
        *[quantile(pct / 100).alias(f"p{pct}") for pct in (25, 50, 75)],
        F.max(value).alias("max_value"),
    )


def numeric_decile_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retention rate per exact decile of each numeric predictor. Missing values form decile 0."""
    unpivoted = cells(
        load_modelling_rows(spark, folder), ["dataset", "retained"], NUMERIC
    )
    return (
        ranked_values(
            unpivoted, ["dataset", "predictor"], rows=lit(1), stayed=col("retained")
        )
        .groupBy("dataset", "predictor", frequency_bin(10).alias("decile"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("rows").alias("n_rows"),
            F.sum("stayed").alias("n_retained"),
            (F.sum("stayed") / F.sum("rows")).alias("retention_rate"),
        )
    )


def category_retention_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retention rate per categorical predictor value, and its lift over the dataset's overall rate."""
    counts = (
        cells(load_modelling_rows(spark, folder), ["dataset", "retained"], CATEGORICAL)
        .groupBy("dataset", "predictor", col("value").alias("category"))
        .agg(*_row_counts())
    )
    rate = col("n_retained") / col("n_rows")
    lift = try_divide(rate, col("all_retained") / col("all_rows"))
    return _with_totals(counts, "dataset", "predictor").select(
        *counts.columns, rate.alias("retention_rate"), lift.alias("lift")
    )


def missing_value_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and retained rows for each combination of missing predictors."""
    null_name_exprs = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in sorted(PREDICTORS)
    )
    missing = col("missing")
    counts = (
        load_modelling_rows(spark, folder)
        .groupBy("dataset", expr(f"concat_ws(',', {null_name_exprs})").alias("missing"))
        .agg(*_row_counts())
    )
    return _with_totals(counts, "dataset").select(
        "dataset",
        when(missing == "", "none").otherwise(missing).alias("missing_columns"),
        regexp_count(missing, lit("[^,]+")).alias("n_missing"),
        "n_rows",
        "n_retained",
        (col("n_rows") / col("all_rows")).alias("row_share"),
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson correlations among the numeric predictors and the label, using pairwise-complete rows."""
    variables = sorted([*NUMERIC, "retained"])
    is_complete = col("a").isNotNull() & col("b").isNotNull()

    def has_variance(name: str) -> Column:
        # Compare min and max, since the floating-point variance of a constant may not be exactly 0.
        return F.min(when(is_complete, col(name))) < F.max(when(is_complete, col(name)))

    pearson = try_divide(
        regr_sxy("a", "b"), sqrt(regr_sxx("a", "b") * regr_syy("a", "b"))
    )
    variable_names = lit(variables)
    return (
        load_modelling_rows(spark, folder)
        .select("dataset", array(*variables).alias("values"))
        .selectExpr("dataset", "values", "posexplode(values) AS (position, a)")
        .selectExpr(
            "*",
            f"posexplode(slice(values, position + 2, {len(variables)})) AS (skipped, b)",
        )
        .groupBy("dataset", "position", "skipped")
        .agg(
            get(variable_names, "position").alias("column_a"),
            get(variable_names, col("position") + col("skipped") + 1).alias("column_b"),
            count_if(is_complete).alias("n_rows"),
            when(has_variance("a") & has_variance("b"), pearson).alias("correlation"),
        )
        .drop("position", "skipped")
    )
