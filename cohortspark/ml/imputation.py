"""Multiple imputation of the modelling rows, and a holdout comparison against mean imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, inline, lit, struct, when

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml.chained_equations import completed, convergence_trace, fit_chains
from cohortspark.ml.datasets import NUMERIC, SEED, is_training, load_modelling_rows
from cohortspark.operators.staging import materialise, run_concurrently
from cohortspark.sources import folders
from cohortspark.sources.stored import StoredTable

BINARY_COLUMNS = ("campus", "gender", "citz_code")
N_IMPUTATIONS = 3
MASKED_COLUMNS = ("hs_gpa", "term_cum_gpa_same_level", "credit_hrs")


def multiple_imputation(
    rows: DataFrame,
    n_imputations: int = N_IMPUTATIONS,
    seed: int = SEED,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return `n_imputations` imputed copies of `rows`, identified by `imputation_id`, and their convergence trace.

    The columns in `keep` are passed through and not used for imputation.
    """
    rows = rows.withColumn("chain", lit("all"))
    chains = fit_chains(
        rows, "chain", NUMERIC, BINARY_COLUMNS, n_sets=n_imputations, seed=seed
    )
    columns = [*NUMERIC, *BINARY_COLUMNS]
    imputed = completed(rows, "chain", chains).select(
        *STUDENT_YEAR, "imputation_id", "n_imputed", *columns, *keep
    )
    return imputed, convergence_trace(rows, "chain", chains, columns)


def impute_masked_values(rows: DataFrame) -> DataFrame:
    """Mask `MASKED_COLUMNS` in the test rows and return each actual value with its mean and MICE imputations."""
    mask_exprs = {name: when(is_training(), col(name)) for name in MASKED_COLUMNS}
    masked = rows.withColumns(
        {"chain": lit("all"), "actual": struct(*MASKED_COLUMNS), **mask_exprs}
    )
    chains = fit_chains(masked, "chain", NUMERIC, random_error=False)
    means = masked.agg(*[avg(name).alias(name) for name in MASKED_COLUMNS]).first()
    estimates = [
        struct(
            lit(name).alias("predictor"),
            col("actual")[name].alias("actual"),
            lit(means[name]).cast("double").alias("mean_fill"),
            col(name).alias("imputed"),
        )
        for name in MASKED_COLUMNS
    ]
    imputed = completed(masked.filter(~is_training()), "chain", chains)
    return imputed.select(*STUDENT_YEAR, inline(array(*estimates))).filter(
        col("actual").isNotNull()
    )


def _load_numeric_rows(spark: SparkSession, folder: str) -> DataFrame:
    return materialise(
        load_modelling_rows(spark, folder).select(
            *STUDENT_YEAR, "fold", *NUMERIC, *BINARY_COLUMNS
        )
    )


def mice_imputation(
    spark: SparkSession, folder: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Store and return three imputed copies of the modelling rows; their convergence trace is stored too.

    The label is excluded from imputation, so the results can be used to predict it without target leakage.
    """
    output = output or folders.new_run_folder(spark, "imputation")
    imputed, trace = multiple_imputation(_load_numeric_rows(spark, folder), seed=seed)
    return run_concurrently(
        spark,
        lambda: StoredTable(spark, output, "completed_sets").publish(imputed),
        lambda: StoredTable(spark, output, "convergence").publish(trace),
    )[0]


def imputation_holdout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test rows' known GPAs and course loads alongside their mean and MICE imputations."""
    return impute_masked_values(_load_numeric_rows(spark, folder))
