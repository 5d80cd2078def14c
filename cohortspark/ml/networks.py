"""Feature networks of a neural additive model (Agarwal et al., 2021) and their data-parallel training.

In each epoch, every task starts from the shared weights and runs mini-batch Adam on its partition. Spark then
averages the results, weighted by row count. Only weights leave the executors.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cohortspark.ml.convergence import NotConverged
from cohortspark.ml.datasets import NUMERIC, SEED
from cohortspark.ml.passes import Fitting
from cohortspark.operators.arrays import register_pickle_by_value, to_lists, to_matrix

register_pickle_by_value(__name__)

HIDDEN_UNITS = 8
WEIGHT_SPREAD = 0.12

BATCH_SIZE = 128

# Small partitions are cycled several times per epoch, since a Spark pass costs more than these optimiser steps.
MIN_STEPS_PER_EPOCH = 100

# Move to the next learning rate when an epoch's relative loss improvement is below this. Stop after the last rate.
TOLERANCE = 1e-3
LEARNING_RATES = (0.02, 0.005, 0.001)
EPOCH_LIMIT = 200

_ROWS_PER_CHUNK = 512


@dataclass
class Networks:
    """One network per predictor, with all weights flattened into one vector so that Spark can average them.

    A numeric predictor has one hidden layer. An indicator needs none, so it is a slot with a single weight; slot 0
    means no indicator is set and contributes nothing. `losses` holds the training loss before each epoch.
    """

    n_rows: int
    weights: np.ndarray
    hidden_units: int = HIDDEN_UNITS
    weight_spread: float = WEIGHT_SPREAD
    losses: list[float] = field(default_factory=list)

    @classmethod
    def initial(
        cls,
        n_rows: int,
        n_leavers: int,
        n_slots: int,
        hidden_units: int = HIDDEN_UNITS,
        spread: float = WEIGHT_SPREAD,
    ) -> Networks:
        """Initialise with random hidden layers and zero output weights, so every row predicts the leaver base rate."""
        networks = cls(
            n_rows,
            np.zeros(1 + 3 * len(NUMERIC) * hidden_units + n_slots),
            hidden_units,
            spread,
        )
        intercept, (in_weights, biases, _), _ = networks.layers()
        intercept[:] = np.log(n_leavers / (n_rows - n_leavers))
        in_weights[:], biases[:] = np.random.default_rng(SEED).normal(
            size=(2, *in_weights.shape)
        )
        return networks

    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the intercept, the hidden units (input weights, biases, output weights) and slot weights."""
        end = 1 + 3 * len(NUMERIC) * self.hidden_units
        return (
            self.weights[:1],
            self.weights[1:end].reshape(3, len(NUMERIC), -1),
            self.weights[end:],
        )

    def forward(
        self, numeric: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds contribution per predictor, and the hidden activations."""
        _, (in_weights, biases, out_weights), slot_weights = self.layers()
        hidden = np.tanh(numeric[:, :, None] * in_weights + biases)
        contributions = slot_weights.take(slots) * (slots > 0)
        contributions[:, : len(NUMERIC)] += np.einsum("rph,ph->rp", hidden, out_weights)
        return contributions, hidden

    @property
    def _decay(self) -> float:
        return 1 / (self.n_rows * self.weight_spread**2)

    def _loss(
        self, numeric: np.ndarray, slots: np.ndarray, labels: np.ndarray
    ) -> tuple[float | np.ndarray, ...]:
        """Return a batch's loss and log-odds, and the hidden layer inputs and activations per predictor.

        Rows are on the last axis so that every layer is a matrix product.
        """
        intercept, hidden_params, slot_weights = self.layers()
        inputs = np.ones((len(NUMERIC), 2, len(labels)))
        inputs[:, 0] = numeric.T
        hidden = np.ascontiguousarray(hidden_params[:2].transpose(1, 2, 0)) @ inputs
        np.tanh(hidden, out=hidden)
        out_weights = hidden_params[2].ravel()
        masked_weights = slot_weights.copy()
        masked_weights[0] = 0
        log_odds = (
            intercept
            + out_weights @ hidden.reshape(len(out_weights), -1)
            + np.einsum("rp->r", masked_weights.take(slots))
        )
        loss = (np.logaddexp(0, log_odds).sum() - labels @ log_odds) / len(labels)
        return (
            loss
            + self._decay
            / 2
            * (out_weights @ out_weights + slot_weights @ slot_weights),
            log_odds,
            inputs,
            hidden,
        )

    def loss_and_gradient(
        self, numeric: np.ndarray, slots: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return a batch's mean logistic loss plus weight decay, and its gradient."""
        _, (_, _, out_weights), slot_weights = self.layers()
        loss, log_odds, inputs, hidden = self._loss(numeric, slots, labels)
        error = (1 / (1 + np.exp(-log_odds)) - labels) / len(labels)
        hidden_grad = (1 - hidden**2) @ (inputs * error).transpose(0, 2, 1)
        slot_grad = np.bincount(
            slots.ravel(), error.repeat(slots.shape[1]), len(slot_weights)
        )
        slot_grad[0] = 0
        layer_grads = [
            error.sum(),
            hidden_grad.transpose(2, 0, 1) * out_weights,
            hidden @ error + self._decay * out_weights,
            slot_grad + self._decay * slot_weights,
        ]
        return loss, np.concatenate([grad.ravel() for grad in layer_grads])

    def _after_epoch(self, data: tuple[np.ndarray, ...], lr: float) -> np.ndarray:
        """Run one epoch of Adam over the shuffled rows and return the updated weights."""
        model = replace(self, weights=self.weights.copy())
        n_rows = len(data[0])
        n_steps = max(-(-n_rows // BATCH_SIZE), MIN_STEPS_PER_EPOCH)
        order = np.resize(
            np.random.default_rng([SEED, len(self.losses)]).permutation(n_rows),
            (n_steps, BATCH_SIZE),
        )
        momentum, variance = 0.0, 0.0
        for step, batch_indices in enumerate(order, start=1):
            _, gradient = model.loss_and_gradient(
                *(values.take(batch_indices, axis=0) for values in data)
            )
            momentum = 0.9 * momentum + 0.1 * gradient
            variance = 0.99 * variance + 0.01 * gradient**2
            model.weights -= (
                lr
                * momentum
                / (1 - 0.9**step)
                / (np.sqrt(variance / (1 - 0.99**step)) + 1e-3)
            )
        return model.weights

    def train_partition(
        self, lr: float, batches: Iterable[pa.RecordBatch]
    ) -> np.ndarray:
        """Return the current loss and updated weights for one partition, scaled by its fraction of all rows."""
        table = pa.concat_batches(list(batches))
        data = (
            to_matrix(table["numbers"]),
            to_matrix(table["slots"]),
            table["label"].to_numpy(),
        )
        loss = 0.0
        for start in range(0, len(table), _ROWS_PER_CHUNK):
            chunk = [values[start : start + _ROWS_PER_CHUNK] for values in data]
            loss += self._loss(*chunk)[0] * len(chunk[0])
        return np.r_[loss, self._after_epoch(data, lr) * len(table)] / self.n_rows

    def parts(self) -> Column:
        """Return an array of the intercept and each predictor's log-odds contribution, from `numbers` and `slots`."""

        def compute_contributions(numeric: pa.Array, slots: pa.Array) -> pa.Array:
            contributions = np.insert(
                self.forward(to_matrix(numeric), to_matrix(slots))[0],
                0,
                self.weights[0],
                axis=1,
            )
            return to_lists(contributions.ravel(), contributions.shape[1])

        return arrow_udf(compute_contributions, "array<double>")("numbers", "slots")


def train_networks(networks: Networks) -> Fitting[Networks]:
    """Train until the loss stops improving. The input partitions must be bounded in size and well shuffled."""
    current = networks
    best = networks
    learning_rates = list(LEARNING_RATES)
    while learning_rates and len(current.losses) < EPOCH_LIMIT:
        update = yield partial(current.train_partition, learning_rates[0])
        loss, weights = np.split(update, [1])
        best_loss = min(current.losses, default=np.inf)
        best = current if loss < best_loss else best
        learning_rates = (
            learning_rates if loss < (1 - TOLERANCE) * best_loss else learning_rates[1:]
        )
        current = replace(
            current, weights=weights, losses=[*current.losses, loss.item()]
        )
    if learning_rates:
        warnings.warn(
            f"The networks were still improving after {EPOCH_LIMIT} epochs",
            NotConverged,
            stacklevel=2,
        )
    return replace(best, losses=current.losses)
