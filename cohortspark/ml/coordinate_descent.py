"""Logistic LASSO regularisation path over decreasing penalties (Friedman, Hastie and Tibshirani, 2010).

Each pass over the data computes the full gradient of the loss, but the Hessian block only for a working set: the
non-zero coefficients and those the strong rule expects to become active (Tibshirani et al., 2012). Coordinate descent
then solves the penalised quadratic approximation on that set without reading the data. Each penalty is warm-started
from the previous one, and neighbouring penalties share passes. A solution is accepted once a pass confirms the KKT
conditions for all coefficients, so a strong rule violation costs time but never accuracy.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortspark.ml.convergence import NotConverged
from cohortspark.ml.logistic import LogisticFit
from cohortspark.ml.passes import Fitting
from cohortspark.operators.arrays import register_pickle_by_value
from cohortspark.operators.design import DesignMatrix

register_pickle_by_value(__name__)

# Maximum allowed KKT violation, as a fraction of the penalty.
TOLERANCE = 1e-3
PASS_LIMIT = 1_000
MAX_CYCLES = 1_000

NEW_PENALTIES_PER_PASS = 2

# Until a fit converges, terms whose absolute gradient reaches this fraction of its penalty join the working set.
WORKING_SET_THRESHOLD = 0.9

# Steps use off-diagonal Hessian entries for the densest MAX_COUPLED_TERMS working terms, and change each coefficient
# by at most MAX_STEP_SIZE log-odds. Both only affect convergence speed.
MAX_COUPLED_TERMS = 512
MAX_STEP_SIZE = 2.0

_EPSILON = 1e-14


class Solution(NamedTuple):
    fit: LogisticFit
    log_loss: float


@dataclass(frozen=True)
class _Iterate:
    """Weights (intercept first) with their mean logistic `loss`, gradient (`slope`) and Hessian diagonal (`bends`).

    `curvature` is the Hessian block for the leading indices in `working`.
    """

    weights: np.ndarray
    loss: float
    slope: np.ndarray
    bends: np.ndarray
    working: np.ndarray
    curvature: np.ndarray

    def objective(self, penalty: float) -> float:
        return self.loss + penalty * np.abs(self.weights[1:]).sum()

    def is_optimal(self, penalty: float) -> bool:
        max_violation = _kkt_violations(self.weights[1:], self.slope[1:], penalty).max(
            initial=abs(self.slope[0])
        )
        return max_violation <= TOLERANCE * penalty


def _kkt_violations(
    weights: np.ndarray, gradient: np.ndarray, penalty: float
) -> np.ndarray:
    return np.where(
        weights == 0,
        np.abs(gradient) - penalty,
        np.abs(gradient + penalty * np.sign(weights)),
    )


def _iter_design_matrices(
    n_levels: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[DesignMatrix, np.ndarray]]:
    """Yield the design matrix (one column per coefficient) and the labels for each batch."""
    *offsets, size = np.cumsum(np.r_[1, np.maximum(n_levels, 1)])
    for batch in batches:
        labels, *terms = (column.to_numpy() for column in batch.columns)
        pairs = list(zip(offsets, terms, strict=True))
        yield DesignMatrix(
            size,
            len(batch),
            dict(compress(pairs, n_levels == 0)),
            compress(pairs, n_levels),
        ), labels


def _compute_moments(
    n_levels: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Return the sum, the sum over leavers and the sum of squares of each design matrix column."""
    sums = np.zeros((3, 1 + np.maximum(n_levels, 1).sum()))
    for design, labels in _iter_design_matrices(n_levels, batches):
        ones = np.ones(len(labels))
        sums += [
            design.sums(ones),
            design.sums(labels),
            design.sums(ones, squared=True),
        ]
    return sums


def _compute_derivatives(
    n_levels: np.ndarray,
    coupled: np.ndarray,
    trials: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> np.ndarray:
    """Return each trial's loss, gradient, Hessian diagonal and upper triangle of the `coupled` Hessian block."""
    size = trials.shape[1]
    upper_indices = np.triu_indices(len(coupled))
    sums = np.zeros((len(trials), 1 + 2 * size))
    hessians = np.zeros((len(trials), len(coupled), len(coupled)))
    for design, labels in _iter_design_matrices(n_levels, batches):
        variances = np.empty((len(trials), len(labels)))
        for trial_sums, variance, coefficients in zip(sums, variances, trials):
            log_odds = design.times(coefficients)
            risk = (1 + np.tanh(log_odds / 2)) / 2
            loss, variance[:] = np.sum(
                np.logaddexp(0, log_odds) - labels * log_odds
            ), risk * (1 - risk)
            trial_sums += np.r_[
                loss, design.sums(risk - labels), design.sums(variance, squared=True)
            ]
        hessians += design.cross_products(coupled, variances)
    return np.c_[sums, hessians[:, *upper_indices]]


class _LogisticLoss:
    """Mean logistic loss as a function of equally penalised weights, where coefficients are `weights * units`."""

    def __init__(self, moments: np.ndarray, n_levels: np.ndarray, standardised: bool):
        self.n_levels, self.n_rows = n_levels, moments[0]
        means, cross_moments, self.squares = moments.reshape(3, -1) / self.n_rows
        variances = self.squares - means**2
        leaver_rate = cross_moments[0]
        self.units = (variances > _EPSILON) / np.sqrt(
            variances.clip(_EPSILON) if standardised else 1
        )
        self.units[0] = 1
        self.empty = np.r_[
            np.log(leaver_rate / (1 - leaver_rate)), np.zeros(len(means) - 1)
        ]
        self.empty_slope = self.units * (leaver_rate * means - cross_moments)

    def at(
        self, trials: Sequence[np.ndarray], candidate_mask: np.ndarray
    ) -> Fitting[list[_Iterate]]:
        """Evaluate all `trials` in one pass. The working set is their non-zero weights plus `candidate_mask`."""
        selected = 1 + np.flatnonzero((candidate_mask | np.any(trials, axis=0))[1:])
        working_set = np.r_[
            0, selected[np.argsort(-self.squares[selected].round(9), kind="stable")]
        ]
        coupled = working_set[:MAX_COUPLED_TERMS]
        scales = self.units
        sums = yield partial(
            _compute_derivatives, self.n_levels, coupled, scales * trials
        )
        points = []
        for weights, trial_means in zip(
            trials, sums.reshape(len(trials), -1) / self.n_rows
        ):
            (loss,), gradient, diagonal, triangle = np.split(
                trial_means, np.cumsum([1, len(scales), len(scales)])
            )
            hessian = np.zeros((len(coupled),) * 2)
            upper_indices = np.triu_indices(len(coupled))
            hessian[upper_indices] = hessian.T[upper_indices] = triangle
            hessian *= np.outer(scales[coupled], scales[coupled])
            points.append(
                _Iterate(
                    weights,
                    loss,
                    gradient * scales,
                    diagonal * scales**2,
                    working_set,
                    hessian,
                )
            )
        return points

    def solution(self, point: _Iterate) -> Solution:
        intercept, *coefficients = (point.weights * self.units).tolist()
        return Solution(LogisticFit(intercept, coefficients), float(point.loss))


def _solve_coordinate(
    linear_term: float, curvature: float, low: float, high: float, penalty: float
) -> float:
    return min(
        max(
            (linear_term - min(max(linear_term, -penalty), penalty))
            / max(curvature, _EPSILON),
            low,
        ),
        high,
    )


def _run_coordinate_descent(
    start: _Iterate, scales: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimise the penalised quadratic approximation at `start` over the working set.

    The unpenalised intercept is solved in closed form, avoiding the many cycles needed to update it iteratively.
    """
    weights = start.weights.copy()
    hessian = start.curvature
    max_step = MAX_STEP_SIZE / scales.clip(_EPSILON)
    bounds = np.c_[weights - max_step, weights + max_step]
    coupled, uncoupled = np.split(start.working[1:], [len(hessian) - 1])
    for j, curvature in zip(uncoupled, start.bends[uncoupled]):
        weights[j] = _solve_coordinate(
            weights[j] * curvature - start.slope[j], curvature, *bounds[j], penalty
        )

    means = hessian[0, 1:] / hessian[0, 0]
    centred_hessian = hessian[1:, 1:] - np.outer(means, hessian[0, 1:])
    beta = weights[coupled]
    gradient = start.slope[coupled] - means * start.slope[0]
    diagonal = centred_hessian.diagonal().tolist()
    bounds = bounds[coupled].tolist()
    for _ in range(MAX_CYCLES):
        previous_beta = beta.copy()
        for j in np.flatnonzero(
            _kkt_violations(beta, gradient, penalty) > TOLERANCE * penalty / 10
        ).tolist():
            updated = _solve_coordinate(
                float(beta[j] * diagonal[j] - gradient[j]),
                diagonal[j],
                *bounds[j],
                penalty,
            )
            gradient += (updated - beta[j]) * centred_hessian[j]
            beta[j] = updated
        if np.array_equal(beta, previous_beta):
            break
    weights[0] -= start.slope[0] / hessian[0, 0] + means @ (beta - weights[coupled])
    weights[coupled] = beta
    return weights


def solve_path(
    n_levels: np.ndarray, penalties: Sequence[float], standardised: bool
) -> Fitting[list[Solution]]:
    """For each positive penalty, minimise the mean logistic loss plus the penalty times the L1 norm of the weights.

    The input table holds `label` and the terms, and must contain both classes. A term with 0 `n_levels` is numeric.
    Any other term is a category index (-1 for none) and has one coefficient per level. If `standardised`, a weight is
    its coefficient times the column's standard deviation; otherwise it is the coefficient itself.
    """
    moments = yield partial(_compute_moments, n_levels)
    loss = _LogisticLoss(moments, n_levels, standardised)
    pending = sorted(set(penalties), reverse=True)
    candidate_mask = np.abs(loss.empty_slope) >= pending[0]
    trials, best = {pending.pop(0): loss.empty}, {}
    for _ in range(PASS_LIMIT):
        points = yield from loss.at([*trials.values()], candidate_mask)
        evaluated = dict(zip(trials, points, strict=True))
        trials = {}
        candidate_mask = np.zeros_like(candidate_mask)
        for penalty, point in evaluated.items():
            if point.is_optimal(penalty):
                best[penalty] = point
                continue
            if (
                point.objective(penalty)
                > best.get(penalty, point).objective(penalty) + _EPSILON
            ):
                trials[penalty] = (point.weights + best[penalty].weights) / 2
            else:
                best[penalty], trials[penalty] = point, _run_coordinate_descent(
                    point, loss.units, penalty
                )
            candidate_mask |= (
                np.abs(best[penalty].slope) >= WORKING_SET_THRESHOLD * penalty
            )
        for penalty in pending[:NEW_PENALTIES_PER_PASS]:
            warm_start = best[min(best)]
            trials[pending.pop(0)] = _run_coordinate_descent(
                warm_start, loss.units, penalty
            )
            candidate_mask |= np.abs(warm_start.slope) >= max(
                2 * penalty - min(best), penalty / 2
            )
        if not trials:
            break
    else:
        warnings.warn(
            f"Penalties still unsolved after {PASS_LIMIT} passes: {[*trials]}",
            NotConverged,
            stacklevel=2,
        )
    return [loss.solution(best.get(penalty, best[min(best)])) for penalty in penalties]
