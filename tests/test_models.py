"""Test the models on held-out data with known ground truth."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml import coordinate_descent
from cohortspark.ml.convergence import NotConverged
from cohortspark.ml.datasets import CATEGORICAL, NUMERIC, PREDICTORS
from cohortspark.ml.lasso_path import (
    FINE_PENALTIES,
    lasso_coefficient_path,
    lasso_penalty_path,
)
from cohortspark.ml.learners import Additive, Forest, Lasso, Neural
from cohortspark.ml.networks import Networks
from cohortspark.ml.risk_model import RiskModel
from tests.samples import sample_rows, to_pandas, to_spark
from tests.support import pairwise_auc, spark_settings

ROWS = sample_rows(5_000)
IS_TEST = ROWS.fold == 0
TRAINING = ROWS[~IS_TEST]


def held_out_auc(risk: pd.Series) -> float:
    return pairwise_auc(risk[IS_TEST], ROWS.retained[IS_TEST] == 0)


def lasso_objective(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> float:
    log_odds = design @ weights
    return (
        np.mean(np.logaddexp(0, log_odds) - labels * log_odds)
        + penalty * np.abs(weights[1:]).sum()
    )


def fit_lasso_proximal_gradient(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    step_size = 4 * len(labels) / np.linalg.norm(design, 2) ** 2
    weights = lookahead = np.zeros(design.shape[1])
    for k in range(3_000):
        updated = lookahead - step_size * (
            1 / (1 + np.exp(-(design @ lookahead))) - labels
        ) @ design / len(labels)
        updated[1:] -= updated[1:].clip(-step_size * penalty, step_size * penalty)
        weights, lookahead = updated, updated + k / (k + 3) * (updated - weights)
    return weights


def reference_design_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
    nonconstant = pdf[[name for name in NUMERIC if pdf[name].nunique() > 1]]
    z_scores = (
        ((nonconstant - nonconstant.mean()) / nonconstant.std(ddof=0))
        .reindex(columns=NUMERIC)
        .fillna(0)
    )
    terms = pd.concat(
        [z_scores, pd.get_dummies(pdf[CATEGORICAL], prefix_sep="=")], axis=1
    )
    terms.insert(0, "(intercept)", 1)
    return terms


def test_penalty_path_satisfies_kkt_conditions_in_fewer_passes_than_penalties(
    run_on, passes
):
    path = run_on(lasso_penalty_path, TRAINING)
    terms = reference_design_matrix(TRAINING)
    design = terms.to_numpy(float)
    labels = 1 - TRAINING.retained.to_numpy()
    assert (
        list(path.groupby("penalty_no").penalty.first()) == list(FINE_PENALTIES)
        and len(passes) < 30
    )
    assert max(len(task.args[1]) for (task,) in passes[1:6]) < len(terms.columns) / 10

    for penalty, solution in path.groupby("penalty"):
        weights = (
            solution.set_index("term")
            .coefficient.reindex(terms.columns, fill_value=0)
            .to_numpy()
        )
        grad = (1 / (1 + np.exp(-design @ weights)) - labels) @ design / len(labels)
        active = np.flatnonzero(weights)[1:]
        assert abs(grad[0]) <= 1e-3 * penalty and np.abs(grad).max() <= 1.001 * penalty
        np.testing.assert_allclose(
            grad[active], -penalty * np.sign(weights[active]), rtol=1e-3
        )
        assert set(solution.n_terms) == {len(active)} == {len(solution) - 1}
        assert solution.log_loss.iloc[0] == pytest.approx(
            lasso_objective(design, labels, weights, 0)
        )


def test_coefficient_path_minimises_objective_over_all_terms(run_on):
    train_pdf = TRAINING.head(1_500)
    terms = reference_design_matrix(train_pdf)
    design = terms.to_numpy(float)
    labels = 1 - train_pdf.retained.to_numpy()

    path = run_on(lasso_coefficient_path, train_pdf).pivot(
        index="term", columns="penalty", values="coefficient"
    )
    assert sorted(path.index) == sorted(terms.columns) and len(path.columns) == 5
    assert (path != 0).sum().is_monotonic_decreasing
    for penalty, weights in path.loc[terms.columns].rename(columns=float).items():
        optimum = lasso_objective(
            design,
            labels,
            fit_lasso_proximal_gradient(design, labels, penalty),
            penalty,
        )
        assert lasso_objective(
            design, labels, weights.to_numpy(), penalty
        ) == pytest.approx(optimum, rel=1e-4)


@pytest.mark.parametrize("coupled_levels", [512, 150])
def test_additive_coefficients_match_reference_solver(
    spark, monkeypatch, coupled_levels
):
    monkeypatch.setattr("cohortspark.ml.logistic.COUPLED_LEVELS", coupled_levels)
    learner = Additive()
    train_df = to_spark(spark, TRAINING.head(1_500))
    model = RiskModel.fit(learner, train_df)
    encoded = to_pandas(learner.inputs(model.preparation, train_df, ["retained"]))
    slots = np.insert(np.stack(encoded.slots), 0, 0, axis=1)
    design = np.eye(1 + len(model.classifier.coefficients))[slots].sum(axis=1)
    ridge = np.diag(
        [0] + [learner.step_spread**-2] * len(model.classifier.coefficients)
    )
    inv_hessian_bound = np.linalg.pinv(design.T @ design / 4 + ridge, hermitian=True)
    weights = np.zeros(len(ridge))
    for _ in range(200):
        errors = 1 / (1 + np.exp(-design @ weights)) - (1 - encoded.retained.to_numpy())
        weights -= inv_hessian_bound @ (errors @ design + ridge @ weights)
    # The model centres each predictor's coefficients on the training data and adds their mean to the intercept.
    for start, stop in pairwise(
        np.cumsum([1, *(len(term.levels) for term in model.terms)])
    ):
        mean = design[:, start:stop].mean(axis=0) @ weights[start:stop]
        weights[start:stop] -= mean
        weights[0] += mean
    np.testing.assert_allclose(
        [model.intercept, *model.classifier.coefficients], weights, atol=1e-4
    )


@pytest.mark.parametrize(
    ("learner", "limit"),
    [
        (Lasso(), "coordinate_descent.PASS_LIMIT"),
        (Additive(), "logistic.ITERATION_LIMIT"),
        (Neural(), "networks.EPOCH_LIMIT"),
    ],
)
def test_fit_warns_when_iteration_limit_is_reached(spark, monkeypatch, learner, limit):
    monkeypatch.setattr(f"cohortspark.ml.{limit}", 2)
    with pytest.warns(NotConverged):
        RiskModel.fit(learner, to_spark(spark, TRAINING.head(500)))


@pytest.mark.parametrize("learner", [Forest(5, trees=8), Neural()])
def test_risk_scores_are_independent_of_cluster_size(spark, monkeypatch, learner):
    def fit_and_score(cores: int) -> pd.Series:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with spark_settings(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            df = to_spark(spark, sample_rows(13_000)).repartition(cores)
            return to_pandas(RiskModel.fit(learner, df).score(df), *STUDENT_YEAR).risk

    np.testing.assert_allclose(fit_and_score(2), fit_and_score(5), atol=1e-9)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=Networks.initial(100, 20, n_slots=50).weights.shape) / 4
    batch = (
        rng.normal(size=(9, len(NUMERIC))),
        rng.integers(50, size=(9, len(PREDICTORS))),
        rng.integers(2, size=9),
    )

    def compute_loss(delta: np.ndarray) -> float:
        return Networks(100, weights + delta).loss_and_gradient(*batch)[0]

    numerical_grad = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        Networks(100, weights).loss_and_gradient(*batch)[1], numerical_grad, atol=1e-7
    )
