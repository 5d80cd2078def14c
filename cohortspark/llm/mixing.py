"""Resample a corpus to target domain weights using soft (probabilistic) domain assignments.

A document with `n` tokens, posterior `p` and sampling rate `r` contributes an expected `r * n * p[k]` tokens to domain
`k`. Rates are fitted by projected gradient descent to minimise the squared error between these totals and the targets.
A document's gradient is its posterior times the domain residuals, so each step is one number per domain. Rates are
never stored or collected: any task can replay the steps on a posterior, and one aggregation gives the next residuals.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from cohortspark.llm.domains import DomainClassifier
from cohortspark.llm.frames import positions, with_struct_fields
from cohortspark.operators.staging import materialise

# Line search: each pass evaluates these multiples of the guaranteed descent step and picks the best.
_STEP_SIZES = (1, 1.5, 4, 16, 64)
_STEP_LIMIT = 200
_RANDOM_BITS = 53

# Warn when a domain's relative deviation from its target exceeds this fraction.
_SHORTFALL_WARNING_THRESHOLD = 0.02


def _update_rate(
    rate: Column,
    posterior: Column,
    step: Column | list[float],
    n_domains: int,
    max_rate: float,
) -> Column:
    unclipped_rate = rate + sum(posterior[k] * step[k] for k in range(n_domains))
    return least(greatest(unclipped_rate, lit(0.0)), lit(float(max_rate)))


@dataclass(frozen=True)
class Mixture:
    """A fitted sampling-rate model. Token totals are per domain, in the classifier's domain order."""

    classifier: DomainClassifier
    start_rate: float
    max_rate: float
    steps: tuple[list[float], ...]
    available: np.ndarray
    targets: np.ndarray
    expected: np.ndarray

    def rate(self, posterior: Column) -> Column:
        steps = from_json(lit(json.dumps(self.steps)), "array<array<double>>")
        return aggregate(
            steps,
            lit(self.start_rate),
            lambda rate, step: _update_rate(
                rate, posterior, step, len(self.targets), self.max_rate
            ),
        )


def _evaluate_steps(
    memberships: DataFrame, mixture: Mixture, steps: np.ndarray
) -> np.ndarray:
    """Compute the expected tokens per domain for each candidate step in a single pass."""
    posterior = col("posterior")
    n_domains = steps.shape[1]
    candidates = posexplode(
        from_json(lit(json.dumps(steps.tolist())), "array<array<double>>")
    )
    trials = memberships.withColumn("rate", mixture.rate(posterior)).select(
        "*", candidates.alias("trial", "step")
    )
    tokens = col("n_tokens") * _update_rate(
        col("rate"), posterior, col("step"), n_domains, mixture.max_rate
    )
    totals = trials.groupBy("trial").agg(
        *[F.sum(tokens * posterior[k]) for k in range(n_domains)]
    )
    return np.array(sorted(totals.collect()))[:, 1:]


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] targeting `budget` times the tokens in `docs`, split by `weights`.

    The fit uses all documents. Domains missing from `weights` have a target of 0. Gradient descent stops when every
    domain's residual is within `tolerance` times the total target, or when the loss stops improving. Infeasible
    targets get a least-squares approximation, reported in `Mixture.expected`. A low-resource domain therefore misses
    its own target without lowering the targets of other domains.
    """
    shares = np.array([weights.get(domain, 0) for domain in classifier.domains], float)
    if (
        set(weights) - set(classifier.domains)
        or shares.min() < 0
        or not shares.any()
        or min(budget, max_rate) <= 0
    ):
        raise ValueError(
            "Give non-negative weights for the classifier's domains, and a positive budget and max_rate"
        )
    memberships = materialise(
        docs.select(classifier.membership("text").alias("member")).select("member.*")
    )
    totals = memberships.agg(
        *[F.sum(col("n_tokens") * col("posterior")[k]) for k in range(len(shares))]
    ).first()
    available = np.array([total or 0.0 for total in totals])
    targets = budget * available.sum() * shares / shares.sum()
    start_rate = float(min(budget, max_rate))
    mixture = Mixture(
        classifier, start_rate, max_rate, (), available, targets, start_rate * available
    )

    # Dividing the squared residuals by this scale guarantees that a step size of 1 never overshoots.
    scale = np.maximum(np.maximum(available, targets), 1)
    while np.abs(targets - mixture.expected).max() > tolerance * targets.sum():
        if len(mixture.steps) == _STEP_LIMIT:
            warnings.warn(
                f"The mixture was still improving after {_STEP_LIMIT} steps",
                RuntimeWarning,
                stacklevel=2,
            )
            break
        steps = np.outer(_STEP_SIZES, (targets - mixture.expected) / scale)
        expected_totals = np.vstack(
            [_evaluate_steps(memberships, mixture, steps), mixture.expected]
        )
        *losses, previous_loss = np.sqrt(
            ((expected_totals - targets) ** 2 / scale).sum(axis=1)
        )
        best_idx = int(np.argmin(losses))
        mixture = replace(
            mixture,
            steps=(*mixture.steps, steps[best_idx].tolist()),
            expected=expected_totals[best_idx],
        )
        if losses[best_idx] > (1 - tolerance) * previous_loss:
            break
    return mixture


def warn_of_shortfalls(mixture: Mixture) -> None:
    """Warn about domains whose expected tokens miss the target, e.g. when `max_rate` limits their upsampling."""
    domains = mixture.classifier.domains
    targets = mixture.targets
    missed_targets = [
        f"{domain} gets {expected:.0f} tokens instead of {target:.0f}"
        for domain, expected, target in zip(
            domains, mixture.expected, targets, strict=True
        )
        if abs(expected - target)
        > _SHORTFALL_WARNING_THRESHOLD * (target or targets.sum())
    ]
    if missed_targets:
        warnings.warn(
            f"The mixture misses its targets: {', '.join(missed_targets)}",
            RuntimeWarning,
            stacklevel=2,
        )


def with_mixing_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add `n_tokens`, `posterior`, the most likely `domain`, `rate` and `n_copies`, without a shuffle.

    `n_copies` is the stochastically rounded rate. The random value is a hash of `seed`, id and text, so it is the same
    across reruns and duplicate rows, and null ids are supported. Ties go to the first domain. Null and empty texts
    contribute no tokens and get the rate of the prior. Empty input returns an empty DataFrame.
    """
    posterior = col("posterior")
    top_domain_idx = array_position(posterior, array_max(posterior)) - 1
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )
    docs_with_rates = with_struct_fields(
        docs, mixture.classifier.membership("text")
    ).withColumns(
        {
            "domain": lit(list(mixture.classifier.domains))[top_domain_idx],
            "rate": mixture.rate(posterior),
        }
    )
    return docs_with_rates.withColumn(
        "n_copies", floor(col("rate") + uniform_draw).cast("int")
    )


def resample_corpus(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each row of `with_mixing_rates` replicated `n_copies` times and indexed by `copy_no`."""
    return with_mixing_rates(docs, mixture, seed).withColumn(
        "copy_no", explode(positions(col("n_copies")))
    )
