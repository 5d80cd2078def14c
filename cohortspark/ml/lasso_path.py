"""LASSO regularisation path: the order in which predictors enter as the penalty decreases, and their coefficients."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.ml.datasets import (
    CATEGORICAL,
    NUMERIC,
    load_modelling_and_training_rows,
)
from cohortspark.ml.learners import Lasso
from cohortspark.ml.passes import run_fit
from cohortspark.ml.preparation import (
    Preparation,
    Term,
    learn_preparation,
    index_lookup_sql,
)
from cohortspark.ml.risk_model import INTERCEPT, RiskModel, prepare_training_inputs
from cohortspark.ml.term_values import positions
from cohortspark.operators.staging import create_small_dataframe

PENALTIES = (0.1, 0.03, 0.01, 0.003, 0.001)
FINE_PENALTIES = tuple(np.geomspace(PENALTIES[0], PENALTIES[-1], 30).tolist())

PATH_SCHEMA = "penalty_no int, penalty double, n_terms int, log_loss double, term string, coefficient double"


@dataclass(frozen=True)
class TextbookLasso(Lasso):
    """LASSO on plain z-scores and unscaled one-hot indicators.

    The magnitude of an indicator's loss gradient is bounded by its relative frequency. A category with a frequency
    below the penalty therefore has a coefficient of exactly 0 at the optimum, and is excluded from the fit.
    """

    standardised: ClassVar[bool] = False

    def terms(self, preparation: Preparation) -> tuple[Term, ...]:
        terms = [preparation.score_term(name) for name in NUMERIC]
        for name in CATEGORICAL:
            counts = preparation.value_counts(name)
            if values := [
                value
                for value, n_rows in counts.items()
                if n_rows >= self.penalty * preparation.n_rows
            ]:
                terms.append(
                    Term(
                        name,
                        index_lookup_sql(name, values),
                        partial(positions, name, values),
                        tuple(values),
                    )
                )
        return tuple(terms)


def _fit_path_models(
    train_df: DataFrame, penalties: Sequence[float]
) -> list[tuple[RiskModel, float]]:
    """Return a (model, mean training loss) pair per penalty, or an empty list if either class is missing."""
    preparation = learn_preparation(train_df, with_bins=False)
    if not preparation.has_both_classes:
        return []
    learner = TextbookLasso(min(penalties))
    solutions = run_fit(
        prepare_training_inputs(learner, train_df, preparation),
        learner.path(preparation, penalties),
    )
    return [
        (RiskModel(learner, preparation, fit), log_loss) for fit, log_loss in solutions
    ]


def coefficient_path(
    train_df: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return one row per penalty and term, including zero coefficients. Empty unless `train_df` has both classes."""
    rows = []
    for penalty, (model, _) in zip(penalties, _fit_path_models(train_df, penalties)):
        coefficients = dict(model.non_zero_coefficients())
        levels = [
            f"{name}={value}"
            for name in CATEGORICAL
            for value in model.preparation.value_counts(name)
        ]
        rows += [
            (penalty, name, coefficients.get(name, 0.0))
            for name in (INTERCEPT, *NUMERIC, *levels)
        ]
    return create_small_dataframe(
        train_df.sparkSession, rows, "penalty double, term string, coefficient double"
    )


def lasso_coefficient_path(spark: SparkSession, folder: str) -> DataFrame:
    """Return the LASSO attrition model's coefficients at five penalties, fitted on the full training set."""
    _, train_df = load_modelling_and_training_rows(spark, folder)
    return coefficient_path(train_df).withColumn(
        "penalty", col("penalty").cast("decimal(4,3)")
    )


def penalty_path(
    train_df: DataFrame, penalties: Sequence[float] = FINE_PENALTIES
) -> DataFrame:
    """Return the intercept and non-zero coefficients at each penalty, with schema `PATH_SCHEMA`.

    Penalties are numbered in descending order. `n_terms` counts the non-zero coefficients, and `log_loss` is the mean
    loss on `train_df`. The result is empty unless both classes are present. Fitting the full path takes roughly one
    pass over the data per penalty, or fewer.
    """
    penalties = sorted(set(penalties), reverse=True)
    rows = []
    for penalty_no, (penalty, (model, loss)) in enumerate(
        zip(penalties, _fit_path_models(train_df, penalties)), start=1
    ):
        active_terms = {
            INTERCEPT: model.intercept,
            **dict(model.non_zero_coefficients()),
        }
        rows += [
            (penalty_no, penalty, len(active_terms) - 1, loss, *item)
            for item in active_terms.items()
        ]
    return create_small_dataframe(train_df.sparkSession, rows, PATH_SCHEMA)


def lasso_penalty_path(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the LASSO attrition model at 30 penalties to show when each predictor enters and how the loss improves."""
    _, train_df = load_modelling_and_training_rows(spark, folder)
    return penalty_path(train_df)
