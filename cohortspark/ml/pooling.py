"""Predictor effects on leaving, pooled across multiply imputed datasets (Rubin, 1987).

A single imputed dataset treats imputed values as if they had been observed. The between-imputation variance measures
the uncertainty due to those values and is included in the standard error of the pooled effect.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, expr, lit, sqrt, var_samp

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml.datasets import NUMERIC, SEED, load_modelling_rows
from cohortspark.ml.imputation import N_IMPUTATIONS, BINARY_COLUMNS, multiple_imputation
from cohortspark.ml.regression import fit_regressions
from cohortspark.ml.risk_model import INTERCEPT, leaver_label
from cohortspark.ml.scaling import learn_scales
from cohortspark.operators.staging import (
    collect_summary,
    create_small_dataframe,
    materialise,
)
from cohortspark.sources import folders
from cohortspark.sources.stored import StoredTable

EFFECT_SCHEMA = "imputation_id int, term string, coefficient double, variance double"


def estimate_effects_per_imputation(
    imputed_df: DataFrame, terms: Mapping[str, str], n_sets: int
) -> DataFrame:
    """Fit a maximum-likelihood logistic regression of leaving on `terms` (SQL expressions) for each imputation.

    `imputed_df` should be materialised. The result is empty unless every imputation has a unique, finite fit.
    """
    features = expr(f"CAST(array({', '.join(terms.values())}) AS ARRAY<DOUBLE>)").alias(
        "terms"
    )
    input_df = imputed_df.select(
        array("imputation_id").alias("models"), leaver_label(), features
    )
    fits = (
        {}
        if imputed_df.isEmpty()
        else fit_regressions(input_df, range(1, n_sets + 1), len(terms))
    )
    effects = [
        (imputation_id, *effect)
        for imputation_id, fit in (fits.items() if all(fits.values()) else ())
        for effect in zip(
            [INTERCEPT, *terms],
            fit.coefficients.tolist(),
            fit.covariance.diagonal().tolist(),
        )
    ]
    return create_small_dataframe(imputed_df.sparkSession, effects, EFFECT_SCHEMA)


def pool_estimates(effects_df: DataFrame) -> DataFrame:
    """Pool each term's estimates using Rubin's rules. Expects `EFFECT_SCHEMA` and at least two imputations.

    `missing_information` is the fraction of the estimate's variance attributable to missing data.
    """
    imputation_variance = (1 + 1 / count("*")) * var_samp("coefficient")
    total_variance = avg("variance") + imputation_variance
    return effects_df.groupBy("term").agg(
        avg("coefficient").alias("estimate"),
        avg("variance").alias("within_variance"),
        var_samp("coefficient").alias("between_variance"),
        sqrt(total_variance).alias("std_error"),
        (imputation_variance / total_variance).alias("missing_information"),
    )


def pooled_predictor_effects(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    seed: int = SEED,
    n_sets: int = N_IMPUTATIONS,
) -> DataFrame:
    """Fit a model of leaving per imputation and pool the effects, with standard errors that account for missing data.

    The imputed datasets match those of `mice_imputation` and are written to `output` with their coefficients. Effects
    are in log-odds per standard deviation of the observed values, or for 1 versus 0 in binary columns. A column with
    fewer than two distinct observed values is excluded and gets null estimates. All estimates are null if any
    imputation lacks a unique, finite fit.
    """
    output = output or folders.new_run_folder(spark, "pooled")
    columns = [*NUMERIC, *BINARY_COLUMNS]
    df = materialise(
        load_modelling_rows(spark, folder).select(*STUDENT_YEAR, "retained", *columns)
    )
    imputed_df, _ = multiple_imputation(df, n_sets, seed, keep=["retained"])
    imputed_df = StoredTable(spark, output, "completed_sets").publish(imputed_df)

    numeric_df = df.select(
        lit(0).alias("all"), *[col(name).cast("double") for name in columns]
    )
    scale_rows = collect_summary(learn_scales(numeric_df, "all", columns))
    n_rows = df.count()
    scales = scale_rows[0].scales.asDict() if scale_rows else {}
    terms = {
        name: (
            f"DOUBLE({name})"
            if name in BINARY_COLUMNS
            else f"({name} - {scale.mean!r}D) / {scale.spread!r}D"
        )
        for name, scale in scales.items()
        if scale.spread
    }
    effects_df = StoredTable(spark, output, "set_coefficients").publish(
        estimate_effects_per_imputation(imputed_df, terms, n_sets)
    )
    missing_counts = [
        (name, n_rows, n_rows - scales[name]["count"] if name in scales else 0)
        for name in (INTERCEPT, *columns)
    ]
    return create_small_dataframe(
        spark, missing_counts, "term string, n_rows long, n_missing long"
    ).join(pool_estimates(effects_df), "term", "left")
