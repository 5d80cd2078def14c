"""Feature encoding and training for the four learners: LASSO, random forest, additive and neural additive."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cohortspark.ml import term_values
from cohortspark.ml.coordinate_descent import Solution, solve_path
from cohortspark.ml.datasets import CATEGORICAL, NUMERIC, PREDICTORS, SEED
from cohortspark.ml.logistic import LogisticFit, fit_steps
from cohortspark.ml.networks import (
    HIDDEN_UNITS,
    WEIGHT_SPREAD,
    Networks,
    train_networks,
)
from cohortspark.ml.passes import Fitting, run_fit
from cohortspark.ml.preparation import Preparation, Term, array_sql, literal_sql
from cohortspark.ml.scaling import fill_mean_sql, standard_score
from cohortspark.ml.term_values import Values
from cohortspark.operators.arrays import slice_batches
from cohortspark.operators.blocks import unpack_blocks
from cohortspark.operators.staging import checkpoint_eagerly

# Divided by sqrt(n_rows), this penalty excludes about 90% of uninformative terms.
CHANCE_PENALTY = 0.7

# Target encoding pseudo-count: smooths a category's attrition rate as if adding this many rows at the overall rate.
PRIOR_WEIGHT = 100

BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def element_at_sql(values: Iterable[float], index_sql: str) -> str:
    """Build SQL that looks up a zero-based index in `values`, defaulting to 0 for a null index."""
    return f"coalesce(get({literal_sql(list(map(float, values)), 'array<double>')}, INT({index_sql})), 0D)"


def _level_indices(terms: Sequence[Term]) -> Column:
    """Build the `slots` array: each term's one-based index into the levels of all terms, or 0 if no level matches."""
    index_exprs, offset = [], 1
    for term in terms:
        index_exprs.append(f"coalesce({offset} + {term.expression}, 0)")
        offset += len(term.levels)
    return expr(array_sql(index_exprs, "INT")).alias("slots")


def slot_values(terms: Sequence[Term]) -> Values:
    """Return a function that computes a batch's level indices (`slots`) as a matrix."""
    return partial(
        term_values.slots,
        [term.values for term in terms],
        [len(term.levels) for term in terms],
    )


def _numeric_values(terms: Iterable[Term]) -> Values:
    return partial(term_values.side_by_side, [term.values for term in terms])


def _drop_redundant_level(term: Term) -> Term:
    """Drop the first level of a binary term, since collinear indicators make the coefficients non-unique."""
    if sum(map(bool, term.counts)) != 2:
        return term
    values = partial(term_values.without_first, term.values)
    return Term(
        term.predictor,
        f"nullif({term.expression}, 0) - 1",
        values,
        term.levels[1:],
        term.counts[1:],
    )


class _MultiPassLearner:
    """Base class for learners whose `fitting` can share data passes across folds and hyperparameter settings."""

    def fit(
        self, inputs_df: DataFrame, preparation: Preparation
    ) -> LogisticFit | Networks:
        return run_fit(inputs_df, self.fitting(preparation))


@dataclass(frozen=True)
class Lasso(_MultiPassLearner):
    """L1-regularised logistic regression on z-scores, missing-value indicators and categories.

    Each coefficient is penalised in proportion to its term's standard deviation. `penalty` defaults to `strictness`
    times the approximate magnitude of spurious correlations, which decreases as the row count grows.
    """

    name: ClassVar[str] = "lasso"
    needs_bins: ClassVar[bool] = False
    standardised: ClassVar[bool] = True

    penalty: float | None = None
    predictors: Sequence[str] = tuple(PREDICTORS)
    strictness: float = 1.0

    @property
    def setting(self) -> float:
        return self.strictness if self.penalty is None else self.penalty

    def terms(self, preparation: Preparation) -> tuple[Term, ...]:
        terms = []
        for name in self.predictors:
            if name in CATEGORICAL:
                terms.append(_drop_redundant_level(preparation.category_term(name)))
            else:
                terms += [preparation.score_term(name), preparation.missing_term(name)]
        return tuple(terms)

    def columns(self, preparation: Preparation) -> dict[str, Values]:
        """Return the feature columns that `fit` expects alongside `label`."""
        return {
            f"term_{i}": term.values for i, term in enumerate(self.terms(preparation))
        }

    def penalty_for(self, preparation: Preparation) -> float:
        default_penalty = (
            self.strictness * CHANCE_PENALTY / math.sqrt(preparation.n_rows)
        )
        return default_penalty if self.penalty is None else self.penalty

    def path(
        self, preparation: Preparation, penalties: Sequence[float]
    ) -> Fitting[list[Solution]]:
        """Fit the regularisation path over `penalties`, using shared data passes and warm starts."""
        n_levels = np.array([len(term.levels) for term in self.terms(preparation)])
        return solve_path(n_levels, penalties, self.standardised)

    def fitting(self, preparation: Preparation) -> Fitting[LogisticFit]:
        (solution,) = yield from self.path(preparation, [self.penalty_for(preparation)])
        return solution.fit


@dataclass(frozen=True)
class Forest:
    """Random forest with one feature per predictor.

    Categories are target-encoded as their smoothed excess attrition. This orders them optimally for tree splits and
    keeps the histograms small regardless of cardinality. The encoding is truncated to integer steps too large for a
    single row to reach, which prevents target leakage from single-row categories. Ties are broken by frequency rank
    so that each category keeps a distinct value.
    """

    name: ClassVar[str] = "forest"
    needs_bins: ClassVar[bool] = False

    depth: int = 8
    trees: int = 30
    seed: int = SEED

    @property
    def setting(self) -> float:
        return self.depth

    def terms(self, preparation: Preparation) -> tuple[Term, ...]:
        base_rate = preparation.n_leavers / preparation.n_rows
        terms = []
        for name in NUMERIC:
            impute = partial(
                term_values.filled, name, preparation.scales[name]["mean"] or 0.0
            )
            terms.append(Term(name, f"coalesce({fill_mean_sql(name)}, 0D)", impute))
        for name in CATEGORICAL:
            excess = {
                value: math.trunc(
                    PRIOR_WEIGHT
                    * (n_leavers - n_rows * base_rate)
                    / (n_rows + PRIOR_WEIGHT)
                )
                for value, n_rows, n_leavers in preparation.categories.get(name, [])
            }
            values = [*preparation.value_counts(name), None]
            encodings = [
                excess.get(value, 0) + rank / len(values)
                for rank, value in enumerate(values)
            ]
            category_term = preparation.category_term(name)
            encode = partial(term_values.picked, encodings, category_term.values)
            terms.append(
                Term(name, element_at_sql(encodings, category_term.expression), encode)
            )
        return tuple(terms)

    def columns(self, preparation: Preparation) -> dict[str, Values]:
        return {"features": _numeric_values(self.terms(preparation))}

    def fit(
        self, inputs_df: DataFrame, preparation: Preparation
    ) -> RandomForestClassificationModel:
        df = inputs_df.mapInArrow(
            lambda blocks: slice_batches(unpack_blocks(blocks)),
            "label double, features array<double>",
        )
        train_df = df.withMetadata("label", BINARY_LABEL_METADATA).withColumn(
            "features", array_to_vector("features")
        )
        # Most predictors are weak. With a small feature subset, nodes would often split on noise and flatten the scores.
        return RandomForestClassifier(
            maxDepth=self.depth,
            numTrees=self.trees,
            featureSubsetStrategy="0.4",
            minInstancesPerNode=15,
            subsamplingRate=0.7,
            seed=self.seed,
        ).fit(checkpoint_eagerly(train_df))


def centre_coefficients(fit: LogisticFit, terms: Sequence[Term]) -> LogisticFit:
    """Return an equivalent model with each term centred on the training set, so unseen values get the mean effect."""
    level_counts = np.concatenate([term.counts for term in terms])
    term_indices = np.repeat(
        np.arange(len(terms)), [len(term.levels) for term in terms]
    )
    means = np.bincount(term_indices, level_counts * fit.coefficients) / sum(
        terms[0].counts
    )
    return LogisticFit(
        float(fit.intercept + means.sum()),
        (fit.coefficients - means[term_indices]).tolist(),
    )


@dataclass(frozen=True)
class Additive(_MultiPassLearner):
    """Ridge logistic regression on bins and categories, modelling log-odds as a sum of one step function per predictor.

    `step_spread` is the standard deviation of the zero-mean prior on each coefficient. Levels with few rows are
    shrunk the most.
    """

    name: ClassVar[str] = "additive"
    needs_bins: ClassVar[bool] = True

    steps: int = 8
    step_spread: float = 0.12

    @property
    def setting(self) -> float:
        return self.steps

    def terms(self, preparation: Preparation) -> tuple[Term, ...]:
        binned_terms = (preparation.interval_term(name, self.steps) for name in NUMERIC)
        return (*binned_terms, *map(preparation.category_term, CATEGORICAL))

    def inputs(
        self, preparation: Preparation, df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        return df.select(*keep_cols, _level_indices(self.terms(preparation)))

    def columns(self, preparation: Preparation) -> dict[str, Values]:
        return {"slots": slot_values(self.terms(preparation))}

    def fitting(self, preparation: Preparation) -> Fitting[LogisticFit]:
        terms = self.terms(preparation)
        base_rate = preparation.n_leavers / preparation.n_rows
        level_counts = np.concatenate([term.counts for term in terms])
        fit = yield from fit_steps(level_counts, base_rate, self.step_spread)
        return centre_coefficients(fit, terms)


@dataclass(frozen=True)
class Neural(_MultiPassLearner):
    """Neural additive model whose log-odds are the sum of one small network per predictor.

    `weight_spread` is the standard deviation of the zero-mean prior on output weights, and sets the weight decay.
    """

    name: ClassVar[str] = "neural"
    needs_bins: ClassVar[bool] = False

    weight_spread: float = WEIGHT_SPREAD
    hidden_units: int = HIDDEN_UNITS

    @property
    def setting(self) -> float:
        return self.weight_spread

    def terms(self, preparation: Preparation) -> tuple[Term, ...]:
        """Return the missing-value and category indicator terms. Numeric z-scores are passed separately."""
        return (
            *map(preparation.missing_term, NUMERIC),
            *map(preparation.category_term, CATEGORICAL),
        )

    def inputs(
        self, preparation: Preparation, df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        z_scores = expr(array_sql(map(standard_score, NUMERIC), "DOUBLE")).alias(
            "numbers"
        )
        return preparation.attach(df).select(
            *keep_cols, z_scores, _level_indices(self.terms(preparation))
        )

    def columns(self, preparation: Preparation) -> dict[str, Values]:
        z_scores = _numeric_values(map(preparation.score_term, NUMERIC))
        return {"numbers": z_scores, "slots": slot_values(self.terms(preparation))}

    def fitting(self, preparation: Preparation) -> Fitting[Networks]:
        n_slots = 1 + sum(len(term.levels) for term in self.terms(preparation))
        sizes = (preparation.n_rows, preparation.n_leavers, n_slots)
        return train_networks(
            Networks.initial(*sizes, self.hidden_units, self.weight_spread)
        )


Learner = Lasso | Forest | Additive | Neural
LEARNERS = {learner.name: learner for learner in (Lasso, Forest, Additive, Neural)}
