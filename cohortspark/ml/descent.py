"""Minimise multiple smooth convex objectives in shared passes over the data (L-BFGS; Nocedal, 1980)."""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable, Iterable, Mapping

import numpy as np

from cohortspark.ml.convergence import NotConverged

HISTORY_SIZE = 12
PASS_LIMIT = 500

# Maximum change in any weight per step. The weights are log-odds or z-scores.
MAX_STEP_SIZE = 3.0


class LbfgsOptimiser:
    """L-BFGS state for one objective. `preconditioner` applies an approximate inverse Hessian to a gradient.

    `done` is set once the predicted improvement from the next step is at most `tolerance`.
    """

    def __init__(
        self,
        start: np.ndarray,
        preconditioner: Callable[[np.ndarray], np.ndarray],
        tolerance: float,
    ):
        self.best = start
        self.lowest = np.inf
        self.done = False
        self._solve = preconditioner
        self._tolerance = tolerance
        self._slope = self._step = np.zeros_like(start)
        self._history = deque(maxlen=HISTORY_SIZE)

    @property
    def trial(self) -> np.ndarray:
        return self.best - self._step

    def tell(self, loss: float, gradient: np.ndarray) -> None:
        """Update the optimiser with the loss and gradient evaluated at `trial`."""
        if not loss <= self.lowest:
            self._step = self._step / 4
            return
        if (curvature := np.vdot(self._step, self._slope - gradient)) > 0:
            self._history.append((self._step, self._slope - gradient, curvature))
        self.best, self.lowest, self._slope = self.trial, loss, gradient
        step = self._newton_step()
        self.done = np.vdot(step, gradient) / 2 <= self._tolerance
        self._step = step / max(1, np.abs(step).max() / MAX_STEP_SIZE)

    def _newton_step(self) -> np.ndarray:
        residual, alphas = self._slope, []
        for weight_delta, gradient_delta, curvature in reversed(self._history):
            alphas.append(np.vdot(weight_delta, residual) / curvature)
            residual = residual - alphas[-1] * gradient_delta
        step = self._solve(residual)
        if self._history:
            _, gradient_delta, curvature = self._history[-1]
            step *= curvature / np.vdot(gradient_delta, self._solve(gradient_delta))
        for (weight_delta, gradient_delta, curvature), alpha in zip(
            self._history, reversed(alphas)
        ):
            step += (alpha - np.vdot(gradient_delta, step) / curvature) * weight_delta
        return step


def minimise(
    optimisers: Mapping[int, LbfgsOptimiser],
    evaluate: Callable[[dict[int, np.ndarray]], Iterable[tuple[float, np.ndarray]]],
) -> None:
    """Run all `optimisers`. `evaluate` returns the loss and gradient at each unconverged trial point in one pass."""
    for n_passes in range(PASS_LIMIT + 1):
        if not (
            trials := {
                key: optimiser.trial
                for key, optimiser in optimisers.items()
                if not optimiser.done
            }
        ):
            return
        if n_passes < PASS_LIMIT:
            for key, (loss, gradient) in zip(trials, evaluate(trials), strict=True):
                optimisers[key].tell(loss, gradient)
    warnings.warn(
        f"{len(trials)} fits were still improving after {PASS_LIMIT} passes",
        NotConverged,
        stacklevel=2,
    )
