"""Fit several small, dense logistic regressions and their covariances by Newton's method, sharing each data pass."""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortspark.ml.convergence import NotConverged
from cohortspark.operators.arrays import (
    register_pickle_by_value,
    slice_batches,
    sum_over_partitions,
    to_matrix,
)

register_pickle_by_value(__name__)

# A fit converges once no coefficient changes by more than TOLERANCE. MAX_PASSES only guards against divergence.
TOLERANCE = 1e-7
PASS_LIMIT = 200

# The Hessian is treated as singular unless its smallest eigenvalue, per row, exceeds this.
MIN_CURVATURE = 1e-13

# Relative floating-point error in the loss that a different summation order can cause.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Regression:
    """A fitted regression. The intercept comes first, and `covariance` is the inverse of the information matrix."""

    coefficients: np.ndarray
    covariance: np.ndarray


def _compute_derivatives(
    trials: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return each model's row count, loss, gradient and Hessian at its trial coefficients."""
    n_coefs = len(next(iter(trials.values())))
    sums = np.zeros((len(trials), 2 + n_coefs + n_coefs**2))
    for batch in slice_batches(batches):
        design = np.insert(to_matrix(batch["terms"]), 0, 1, axis=1)
        labels = batch["label"].to_numpy()
        model_ids = batch["models"].flatten().to_numpy()
        row_indices = pc.list_parent_indices(batch["models"]).to_numpy()
        for model_sums, (model_id, coefs) in zip(sums, trials.items()):
            x = design[row_indices[model_ids == model_id]]
            y = labels[row_indices[model_ids == model_id]]
            # Use the log-odds of the wrong class so that the tiny residuals of well-separated rows do not round to 0.
            neg_margins = (1 - 2 * y) * (x @ coefs)
            losses = np.logaddexp(0, neg_margins)
            residuals = (1 - 2 * y) * np.exp(neg_margins - losses)
            variances = np.exp(neg_margins - 2 * losses)
            model_sums += np.r_[
                len(y), losses.sum(), residuals @ x, (x.T * variances @ x).ravel()
            ]
    return sums


def fit_regressions(
    df: DataFrame, model_ids: Iterable[int], n_terms: int, prior_stddev: float = np.inf
) -> dict[int, Regression | None]:
    """Regress `label` on the `terms` array for each model ID, using the rows whose `models` array contains that ID.

    `df` should be materialised, with terms of roughly unit scale. `prior_stddev` sets a zero-mean Gaussian prior on
    all coefficients but the intercept; the default gives the maximum likelihood fit. A model maps to None if it has no
    unique finite fit: its terms are collinear, or they separate the classes, so the loss flattens without converging.
    """
    precision = np.r_[0, np.full(n_terms, prior_stddev**-2)]
    trials = {model_id: np.zeros(len(precision)) for model_id in model_ids}
    best = {model_id: (np.inf, initial) for model_id, initial in trials.items()}
    fits = dict.fromkeys(trials)
    for _ in range(PASS_LIMIT):
        if not trials:
            break
        active, trials = trials, {}
        for model_id, sums in zip(
            active,
            sum_over_partitions(df, partial(_compute_derivatives, active)).reshape(
                len(active), -1
            ),
        ):
            (n_rows, loss), gradient, hessian = np.split(sums, [2, 2 + len(precision)])
            coefs, (best_objective, best_coefs) = active[model_id], best[model_id]
            if (objective := loss + precision @ coefs**2 / 2) > best_objective * (
                1 + _ROUNDING_TOLERANCE
            ):
                trials[model_id] = (coefs + best_coefs) / 2
                continue
            best[model_id] = objective, coefs
            eigenvalues, eigenvectors = np.linalg.eigh(
                hessian.reshape(len(precision), -1) + np.diag(precision)
            )
            if eigenvalues[0] > MIN_CURVATURE * n_rows:
                covariance = eigenvectors / eigenvalues @ eigenvectors.T
                step = covariance @ (gradient + precision * coefs)
                if np.abs(step).max() > TOLERANCE:
                    trials[model_id] = coefs - step
                else:
                    fits[model_id] = Regression(coefs - step, covariance)
    if trials:
        warnings.warn(
            f"Regressions still moving after {PASS_LIMIT} passes: {list(trials)}",
            NotConverged,
            stacklevel=2,
        )
    return fits
