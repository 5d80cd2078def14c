"""Tests for one training epoch of the neural additive model on a single partition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from cohortspark.ml.networks import BATCH_SIZE, MIN_STEPS_PER_EPOCH, Networks
from cohortspark.operators.arrays import to_lists


def test_epoch_reports_loss_over_all_rows_and_computes_gradients_only_for_minibatches(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    networks = Networks.initial(1_200, 300, 60)
    networks.weights += rng.normal(0, 0.1, len(networks.weights))
    numeric = rng.normal(size=(1_200, 13))
    slots = rng.integers(0, 60, (1_200, 34))
    labels = rng.integers(0, 2, 1_200)
    columns = {
        "numbers": to_lists(numeric.ravel(), 13),
        "slots": to_lists(slots.ravel(), 34),
        "label": 1.0 * labels,
    }
    batch_sizes = []
    original = Networks.loss_and_gradient
    monkeypatch.setattr(
        Networks,
        "loss_and_gradient",
        lambda *args: batch_sizes.append(len(args[1])) or original(*args),
    )

    loss = networks.train_partition(0.02, [pa.record_batch(columns)])[0]

    assert batch_sizes == [BATCH_SIZE] * MIN_STEPS_PER_EPOCH
    intercept, (_, _, output_weights), slot_weights = networks.layers()
    log_odds = intercept + networks.forward(numeric, slots)[0].sum(axis=1)
    l2_penalty = (np.sum(output_weights**2) + np.sum(slot_weights**2)) / (
        2 * 1_200 * networks.weight_spread**2
    )
    assert loss == pytest.approx(
        np.mean(np.logaddexp(0, log_odds) - labels * log_odds) + l2_penalty, rel=1e-12
    )
