"""Imputation of all predictors, including high-cardinality categoricals, and a holdout check against mode imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline_outer, isnull, lit, struct, when

from cohortspark.features.aid import INCOME_BAND
from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.functions.codes import flag
from cohortspark.ml.datasets import (
    CATEGORICAL,
    NUMERIC,
    SEED,
    is_training,
    load_modelling_rows,
)
from cohortspark.ml.mixed_equations import fills, fit_mixed_chain
from cohortspark.operators.staging import materialise
from cohortspark.sources import folders
from cohortspark.sources.stored import StoredTable

MASKED_CATEGORICAL_COLUMNS = (INCOME_BAND, "state_status", "residency", "program")


def impute_all_predictors(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Impute every predictor that is not entirely null, and add `n_imputed`, the count of imputed categorical values."""
    imputed_columns = fills(fit_mixed_chain(df, NUMERIC, CATEGORICAL, seed))
    n_imputed = sum(
        (flag(isnull(name)) for name in CATEGORICAL if name in imputed_columns), lit(0)
    )
    return df.withColumns({**imputed_columns, "n_imputed": n_imputed})


def impute_masked_categories(
    df: DataFrame, masked_columns: Sequence[str] = MASKED_CATEGORICAL_COLUMNS
) -> DataFrame:
    """Mask `masked_columns` in test rows and return each actual value with its mode, sampled and most likely imputations."""
    mask_exprs = {name: when(is_training(), col(name)) for name in masked_columns}
    masked_df = df.withColumns({"actual": struct(*masked_columns), **mask_exprs})
    chain = fit_mixed_chain(masked_df, NUMERIC, CATEGORICAL)
    imputations = {
        "mode_fill": {
            column.name: lit(column.values[0])
            for column in chain.columns
            if column.name in masked_columns
        },
        "drawn": fills(chain),
        "likeliest": fills(chain, likeliest=True),
    }
    estimates = [
        struct(
            lit(name).alias("predictor"),
            col("actual")[name].alias("actual"),
            *[
                imputed_columns.get(name, col(name)).alias(strategy)
                for strategy, imputed_columns in imputations.items()
            ],
        )
        for name in masked_columns
    ]
    imputed_df = masked_df.filter(~is_training()).select(
        *STUDENT_YEAR, array(*estimates).alias("estimates")
    )
    return imputed_df.select(*STUDENT_YEAR, inline_outer("estimates")).filter(
        col("actual").isNotNull()
    )


def categorical_imputation(
    spark: SparkSession, folder: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write the modelling rows with all 34 predictors imputed, and return the categorical predictors.

    The label is excluded from imputation, so the table can be used for prediction without target leakage.
    """
    table = StoredTable(
        spark, output or folders.new_run_folder(spark, "imputation"), "completed_rows"
    )
    imputed_df = table.publish(
        impute_all_predictors(materialise(load_modelling_rows(spark, folder)), seed)
    )
    return imputed_df.select(*STUDENT_YEAR, "n_imputed", *CATEGORICAL)


def categorical_holdout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and imputed income band, state status, residency and program for the test rows."""
    return impute_masked_categories(materialise(load_modelling_rows(spark, folder)))
