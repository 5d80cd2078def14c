"""Logistic regression on step functions, fitted to convergence with Newton's method."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from cohortspark.ml.convergence import NotConverged
from cohortspark.ml.passes import Fitting
from cohortspark.operators.arrays import register_pickle_by_value, to_matrix
from cohortspark.operators.design import DesignMatrix

register_pickle_by_value(__name__)

# Relative convergence tolerance on the objective. The iteration limit is only a safeguard against non-convergence.
TOLERANCE = 1e-7
ITERATION_LIMIT = 5_000

# Newton steps use the full Hessian for this many of the most frequent levels. This only affects convergence speed.
COUPLED_LEVELS = 512


@dataclass(frozen=True)
class LogisticFit:
    intercept: float
    coefficients: list[float]


def _compute_derivatives(
    heights: np.ndarray, coupled: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Compute one partition's loss and derivatives at the coefficients `heights`.

    Returns a flat array of the loss, gradient, Hessian diagonal and upper triangle of the `coupled` Hessian block.
    """
    loss = 0.0
    derivatives = np.zeros((2, len(heights)))
    hessian = np.zeros((len(coupled), len(coupled)))
    for batch in batches:
        design = DesignMatrix(
            len(heights),
            len(batch),
            {},
            [(1, slots - 1) for slots in to_matrix(batch["slots"]).T],
        )
        log_odds = design.times(heights)
        labels = batch["label"].to_numpy()
        risk = 1 / (1 + np.exp(-log_odds))
        errors = risk - labels
        variances = risk * (1 - risk)
        loss += np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        derivatives += [design.sums(errors), design.sums(variances)]
        hessian += design.cross_products(coupled, variances[None])[0]
    return np.r_[loss, derivatives.ravel(), hessian[np.triu_indices(len(coupled))]]


class StepObjective:
    """Ridge-penalised logistic loss of `label` on indicators. `slots` holds each row's one-based level indices.

    Coefficients have a zero-mean prior with standard deviation `prior_std`. The intercept (index 0) is not penalised.
    """

    def __init__(self, level_counts: Sequence[int], prior_std: float):
        self.prior = np.r_[0, np.full(len(level_counts), prior_std**-2)]
        self.coupled = np.argsort(-np.r_[np.inf, level_counts], kind="stable")[
            :COUPLED_LEVELS
        ]

    def at(
        self, heights: np.ndarray
    ) -> Fitting[tuple[float, np.ndarray, Callable[[np.ndarray], np.ndarray]]]:
        """Compute the objective, its gradient and a function mapping a gradient to a Newton step, in one data pass."""
        prior, coupled = self.prior, self.coupled
        sums = yield partial(_compute_derivatives, heights, coupled)
        loss, gradient, hessian_diag, hessian_upper = np.split(
            sums, np.cumsum([1, len(prior), len(prior)])
        )
        hessian, upper_indices = np.zeros((len(coupled),) * 2), np.triu_indices(
            len(coupled)
        )
        hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
        hessian += np.diag(prior[coupled])

        # Don't cache an inverse: on a large matrix, `inv` deadlocks OpenBLAS 0.3.30 in a process that has forked a JVM.
        def solve(gradient: np.ndarray) -> np.ndarray:
            step = gradient / (hessian_diag + prior)
            step[coupled] = np.linalg.solve(hessian, gradient[coupled])
            return step

        return loss.item() + prior @ heights**2 / 2, gradient + prior * heights, solve


def fit_steps(
    level_counts: Sequence[int], base_rate: float, prior_std: float
) -> Fitting[LogisticFit]:
    """Minimise the `StepObjective` using Newton's method with step halving.

    Rare and common levels make the problem ill-conditioned, so first-order methods need hundreds of passes over the
    data, while Newton's method needs only a few.
    """
    objective = StepObjective(level_counts, prior_std)
    best_loss = np.inf
    weights, step = np.zeros((2, 1 + len(level_counts)))
    weights[0] = np.log(base_rate / (1 - base_rate))
    for _ in range(ITERATION_LIMIT):
        loss, gradient, solve = yield from objective.at(weights - step)
        if loss > best_loss:
            step /= 2
            continue
        weights = weights - step
        best_loss = loss
        step = solve(gradient)
        if step @ gradient <= TOLERANCE * best_loss:
            break
    else:
        warnings.warn(
            f"A logistic fit was stopped after {ITERATION_LIMIT} iterations",
            NotConverged,
            stacklevel=2,
        )
    intercept, *coefficients = (weights - step).tolist()
    return LogisticFit(intercept, coefficients)
