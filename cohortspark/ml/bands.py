"""Bootstrap confidence bands for the additive model's shape functions.

Uses a Poisson bootstrap clustered by student, so all of a student's years share one weight (Hanley and MacGibbon,
2006). Weights are a deterministic function of the seed, student and replicate, so resamples are never stored and do not
depend on partitioning. All replicates warm-start from the fitted model, reuse its Hessian and share each data pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    posexplode,
    xxhash64,
)

from cohortspark.ml.datasets import (
    SEED,
    repartition_deterministically,
    load_modelling_and_training_rows,
)
from cohortspark.ml.descent import LbfgsOptimiser, minimise
from cohortspark.ml.learners import Additive, centre_coefficients
from cohortspark.ml.logistic import LogisticFit, StepObjective
from cohortspark.ml.metrics import Z_SCORE_95
from cohortspark.ml.passes import run_fit
from cohortspark.ml.risk_model import RiskModel, leaver_label
from cohortspark.ml.shapes import BIN_SCHEMA, step_bins
from cohortspark.operators.arrays import (
    uniform_by_key,
    register_pickle_by_value,
    slice_batches,
    sum_over_partitions,
    to_matrix,
)
from cohortspark.operators.staging import (
    checkpoint_eagerly,
    collect_summary,
    create_small_dataframe,
)
from cohortspark.sources import folders
from cohortspark.sources.stored import StoredTable

register_pickle_by_value(__name__)

N_REPLICATES = 100

# Convergence tolerance on the remaining log-likelihood gain. Keeps every coefficient within 0.05 standard errors.
TOLERANCE = 1e-3

REPLICATE_SCHEMA = "predictor string, bin_no int, heights array<double>"
BAND_SCHEMA = f"{BIN_SCHEMA}, log_odds double, n_students long, n_replicates int, std_error double"

_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(18)])


def poisson_bootstrap_weights(keys: np.ndarray, replicate: int) -> np.ndarray:
    """Return each student's Poisson(1) weight for one replicate, given unsigned 64-bit student keys."""
    return _POISSON_CDF.searchsorted(uniform_by_key(keys, replicate))


def _compute_derivatives(
    trials: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return one row per replicate in `trials`, holding the loss followed by the gradient."""
    coefficients = np.column_stack(list(trials.values()))
    sums = np.zeros((len(trials), 1 + len(coefficients)))
    for batch in slice_batches(batches):
        slots, labels = (
            np.insert(to_matrix(batch["slots"]), 0, 0, axis=1).astype(np.intp),
            batch["label"].to_numpy(),
        )
        keys = batch["key"].to_numpy().view(np.uint64)
        log_odds = sum(coefficients[column] for column in slots.T)
        for replicate_sums, replicate, logits in zip(sums, trials, log_odds.T):
            weights = poisson_bootstrap_weights(keys, replicate)
            residuals = weights * ((1 + np.tanh(logits / 2)) / 2 - labels)
            replicate_sums[0] += weights @ (np.logaddexp(0, logits) - labels * logits)
            replicate_sums[1:] += np.bincount(
                slots.ravel(), residuals.repeat(slots.shape[1]), len(coefficients)
            )
    return sums


def prepare_bootstrap_inputs(
    model: RiskModel, training_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Checkpoint and return `pidm`, `key`, `label` and `slots` for an additive model's training rows."""
    inputs_df = model.learner.inputs(
        model.preparation,
        repartition_deterministically(training_df),
        ["pidm", "retained"],
    )
    return checkpoint_eagerly(
        inputs_df.select(
            "pidm", xxhash64(lit(seed), "pidm").alias("key"), leaver_label(), "slots"
        )
    )


def fit_bootstrap_coefficients(
    model: RiskModel, inputs_df: DataFrame, n_replicates: int = N_REPLICATES
) -> np.ndarray:
    """Refit the model and return one row of coefficients per replicate, ordered and centred like the model's own."""
    level_counts = np.concatenate([term.counts for term in model.terms])
    objective = StepObjective(level_counts, model.learner.step_spread)
    initial_coefficients = np.r_[model.intercept, model.classifier.coefficients]
    _, _, solve = run_fit(inputs_df, objective.at(initial_coefficients))

    def evaluate(trials: dict[int, np.ndarray]) -> Iterator[tuple[float, np.ndarray]]:
        sums = sum_over_partitions(
            inputs_df, partial(_compute_derivatives, trials)
        ).reshape(len(trials), -1)
        for coefficients, replicate_sums in zip(trials.values(), sums):
            yield replicate_sums[
                0
            ] + objective.prior @ coefficients**2 / 2, replicate_sums[
                1:
            ] + objective.prior * coefficients

    optimisers = {
        replicate: LbfgsOptimiser(initial_coefficients, solve, TOLERANCE)
        for replicate in range(n_replicates)
    }
    minimise(optimisers, evaluate)
    fits = (
        LogisticFit(optimiser.trial[0], optimiser.trial[1:].tolist())
        for optimiser in optimisers.values()
    )
    return np.array(
        [centre_coefficients(fit, model.terms).coefficients for fit in fits]
    )


def _count_students_per_level(inputs_df: DataFrame) -> dict[int, int]:
    student_levels_df = inputs_df.groupBy("pidm").agg(
        array_distinct(flatten(collect_list("slots"))).alias("slots")
    )
    counts_df = (
        student_levels_df.select(explode("slots").alias("slot"))
        .groupBy(col("slot") - 1)
        .count()
    )
    return dict(collect_summary(counts_df))


def compute_confidence_bands(
    model: RiskModel,
    training_df: DataFrame,
    n_replicates: int = N_REPLICATES,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return an additive model's bins with 95% confidence bands, and each replicate's `log_odds` per bin."""
    if n_replicates < 2:
        raise ValueError("A band takes at least two resamples")
    band_rows, replicate_rows = [], []
    if model.classifier:
        inputs_df = prepare_bootstrap_inputs(model, training_df, seed)
        bins = step_bins(model)
        bootstrap_coefs = fit_bootstrap_coefficients(model, inputs_df, n_replicates)
        n_students = _count_students_per_level(inputs_df)
        fitted_coefs = model.classifier.coefficients
        std_errors = bootstrap_coefs.std(axis=0, ddof=1).tolist()
        band_rows = [
            (
                *bin_row,
                fitted_coefs[level],
                n_students[level],
                n_replicates,
                std_errors[level],
            )
            for level, bin_row in bins.items()
        ]
        replicate_rows = [
            (*bin_row[:2], bootstrap_coefs[:, level].tolist())
            for level, bin_row in bins.items()
        ]
    margin_of_error = Z_SCORE_95 * col("std_error")
    spark = training_df.sparkSession
    bounds = {
        "band_low": col("log_odds") - margin_of_error,
        "band_high": col("log_odds") + margin_of_error,
    }
    exploded_coefs = posexplode("heights").alias("replicate", "log_odds")
    replicates_df = create_small_dataframe(
        spark, replicate_rows, REPLICATE_SCHEMA
    ).select("predictor", "bin_no", exploded_coefs)
    return (
        create_small_dataframe(spark, band_rows, BAND_SCHEMA).withColumns(bounds),
        replicates_df,
    )


def shape_confidence_bands(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    n_replicates: int = N_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return the additive model's shape functions with 95% confidence bands from a student-level bootstrap.

    Each replicate's coefficients are written to `output`. The bands capture sampling variance, but not the shrinkage
    towards 0 in bins with few rows. The result is empty if either class is missing.
    """
    _, training_df = load_modelling_and_training_rows(spark, folder)
    bands_df, replicates_df = compute_confidence_bands(
        RiskModel.fit(Additive(), training_df), training_df, n_replicates, seed
    )
    StoredTable(
        spark, output or folders.new_run_folder(spark, "bands"), "replicate_heights"
    ).publish(replicates_df)
    return bands_df
