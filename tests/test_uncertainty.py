"""Tests of standard errors for ROC-AUCs, pooled effects and shape functions against reference implementations."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml import bands
from cohortspark.ml.datasets import NUMERIC
from cohortspark.ml.delong import compute_auc_differences, score_with_rules
from cohortspark.ml.imputation import BINARY_COLUMNS, mice_imputation
from cohortspark.ml.learners import Additive
from cohortspark.ml.pooling import (
    estimate_effects_per_imputation,
    pooled_predictor_effects,
)
from cohortspark.ml.regression import fit_regressions
from cohortspark.ml.risk_model import INTERCEPT, RiskModel
from cohortspark.operators.staging import create_small_dataframe
from cohortspark.sources.stored import StoredTable
from tests.samples import (
    pairwise_delong,
    fit_logistic_newton,
    sample_rows,
    to_pandas,
    to_spark,
)
from tests.support import LARGE_SCALE_SETTINGS, spark_settings

pytestmark = pytest.mark.filterwarnings(
    "error::cohortspark.ml.convergence.NotConverged"
)

ROWS = sample_rows(2_000)


def test_auc_standard_errors_match_pairwise_delong_and_avoid_single_partition(spark):
    rules = {
        "tied": "credit_hrs",
        "gaps": "hs_gpa",
        "level": "transfer_hours",
        "blank": "last_offer",
    }
    rows = ROWS.copy()
    rows.loc[:3, ["dataset", "retained"]] = [
        ["one_leaver", label] for label in (0, 1, 1, 1)
    ]
    rows.loc[4:6, ["dataset", "retained"]] = "no_leaver", 1
    with spark_settings(spark, LARGE_SCALE_SETTINGS):
        differences = compute_auc_differences(
            score_with_rules(to_spark(spark, rows), rules), list(rules)
        )
        assert (
            "SinglePartition"
            not in differences._jdf.queryExecution().executedPlan().toString()
        )
        actual = to_pandas(differences).set_index(["dataset", "model_a", "model_b"])
    assert len(actual) == 4 * 6
    for dataset, group in rows.groupby("dataset"):
        for a, b in combinations(rules, 2):
            expected = pairwise_delong(
                -group[rules[a]], -group[rules[b]], group.retained == 0
            )
            assert actual.loc[dataset, a, b].to_dict() == pytest.approx(
                expected, nan_ok=True, abs=1e-12
            )


def test_pooled_effects_follow_rubins_rules_across_imputations(spark, run_on, tmp_path):
    actual = run_on(pooled_predictor_effects, ROWS, output=str(tmp_path)).set_index(
        "term"
    )
    imputations = run_on(mice_imputation, ROWS, "imputation_id", *STUDENT_YEAR)
    non_constant = [name for name in NUMERIC if ROWS[name].nunique() > 1]
    fits = []
    for _, imputed in imputations.groupby("imputation_id"):
        z_scores = (imputed[non_constant] - ROWS[non_constant].mean()) / ROWS[
            non_constant
        ].std(ddof=0)
        design = np.column_stack(
            [
                np.ones(len(imputed)),
                z_scores,
                imputed[list(BINARY_COLUMNS)].astype(float),
            ]
        )
        fits.append(fit_logistic_newton(design, 1 - ROWS.retained.to_numpy()))
    coefficients, variances = np.array(fits).transpose(1, 0, 2)
    within = variances.mean(axis=0)
    between = coefficients.var(axis=0, ddof=1)
    total = within + 4 / 3 * between
    terms = [INTERCEPT, *non_constant, *BINARY_COLUMNS]
    expected = np.column_stack(
        [coefficients.mean(axis=0), within, between, np.sqrt(total), 1 - within / total]
    )

    np.testing.assert_allclose(actual.loc[terms, "estimate":], expected, rtol=1e-6)
    assert len(actual) == 17 and actual.loc[
        ["last_offer", "transfer_hours"], "estimate":
    ].isna().all(axis=None)
    assert actual.n_missing.to_dict() == {
        INTERCEPT: 0,
        **ROWS[[*NUMERIC, *BINARY_COLUMNS]].isna().sum(),
    }
    written = to_pandas(StoredTable(spark, tmp_path, "set_coefficients").read())
    np.testing.assert_allclose(
        written.pivot(index="imputation_id", columns="term").variance[terms],
        variances,
        1e-6,
    )


def test_detects_regressions_without_a_unique_finite_fit(spark):
    x, noise = np.random.default_rng(0).normal(size=(2, 400))
    labels = x + noise > 1
    is_rare = np.arange(400) < 3
    cases = [
        (x, np.where(is_rare, 300, noise**2), labels),
        (x, 2 * x + 1, labels),
        (x, noise, labels),
        (x, is_rare, labels & ~is_rare),
        (x, noise**2, np.zeros(400)),
    ]
    rows = [
        ([i], row[2], row[:2])
        for i, case in enumerate(cases)
        for row in np.column_stack(case).tolist()
    ]
    inputs = create_small_dataframe(
        spark, rows, "models array<int>, label double, terms array<double>"
    ).coalesce(1)
    fits = fit_regressions(inputs, range(len(cases) + 1), 2)
    assert [i for i, fit in fits.items() if fit] == [0]
    expected = fit_logistic_newton(
        np.column_stack([np.ones(400), *cases[0][:2]]), labels
    )
    np.testing.assert_allclose(
        [fits[0].coefficients, fits[0].covariance.diagonal()], expected, rtol=1e-4
    )
    imputations = inputs.selectExpr(
        "models[0] + 1 AS imputation_id", "1 - label AS retained", "terms AS x"
    )
    assert estimate_effects_per_imputation(
        imputations, {"first": "x[0]", "second": "x[1]"}, n_sets=2
    ).isEmpty()


def test_bootstrap_coefficients_match_reference_solver_on_each_resample(spark):
    df = to_spark(spark, ROWS.head(800))
    model = RiskModel.fit(Additive(), df)
    inputs = bands.prepare_bootstrap_inputs(model, df)
    actual = bands.fit_bootstrap_coefficients(model, inputs, 4)
    encoded = to_pandas(inputs)
    design = np.eye(1 + actual.shape[1])[
        np.insert(np.stack(encoded.slots), 0, 0, axis=1)
    ].sum(axis=1)
    predictors = np.repeat(range(34), [len(term.levels) for term in model.terms])
    for replicate, coefficients in enumerate(actual):
        weights = bands.poisson_bootstrap_weights(
            encoded.key.to_numpy().view(np.uint64), replicate
        )
        assert set(pd.Series(weights).groupby(encoded.pidm).nunique()) == {1}
        assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.25)
        resample = design.repeat(weights, axis=0), encoded.label.to_numpy().repeat(
            weights
        )
        expected = fit_logistic_newton(*resample, model.learner.step_spread)[0][1:]
        expected -= np.bincount(predictors, design[:, 1:].mean(axis=0) * expected)[
            predictors
        ]
        np.testing.assert_allclose(coefficients, expected, atol=2e-3)


def test_bands_achieve_nominal_coverage_with_correlated_student_years(spark):
    rng = np.random.default_rng(5)
    students = sample_rows(16_000).iloc[::2].assign(admit_term="202030")
    effects = rng.normal(0, 0.2, (len(NUMERIC), 8))
    values = rng.permuted(np.indices((13, 8_000))[1] % 8, axis=1)
    log_odds = np.take_along_axis(effects, values, axis=1).sum(axis=0) - 0.5
    students[NUMERIC], students["retained"] = values.T.astype(float), (
        rng.logistic(size=8_000) > log_odds
    ).astype(int)
    df = to_spark(
        spark,
        pd.concat([students.assign(census_year=year) for year in (2020, 2021, 2022)]),
    )
    model = RiskModel.fit(Additive(step_spread=1.0), df)

    actual = to_pandas(bands.compute_confidence_bands(model, df)[0])
    actual = (
        actual[actual.predictor.isin(NUMERIC)]
        .pivot(index="predictor", columns="bin_no")
        .loc[NUMERIC]
    )
    expected = effects - effects.mean(axis=1, keepdims=True)
    assert (
        0.89
        <= ((actual.band_low <= expected) & (expected <= actual.band_high)).mean(
            axis=None
        )
        <= 0.995
    )
    assert (
        (actual.log_odds - expected) / actual.std_error
    ).to_numpy().std() == pytest.approx(1, abs=0.2)
    assert (actual.n_rows == 3_000).all(axis=None) and (actual.n_students == 1_000).all(
        axis=None
    )


def test_bands_match_stored_replicates_and_are_independent_of_partitioning_and_test_rows(
    spark, run_on, tmp_path
):
    key = ["predictor", "bin_no"]
    actual = run_on(bands.shape_confidence_bands, ROWS, *key, output=str(tmp_path))
    written = to_pandas(StoredTable(spark, tmp_path, "replicate_heights").read()).merge(
        actual[[*key, "n_rows"]]
    )
    assert set(written.groupby(key).size()) == set(actual.n_replicates) == {100}
    np.testing.assert_allclose(
        written.groupby(key).log_odds.std(), actual.std_error, atol=1e-12
    )
    np.testing.assert_allclose(
        actual.band_high - actual.log_odds, 1.96 * actual.std_error, atol=1e-12
    )
    assert (written.log_odds * written.n_rows).groupby(
        [written.predictor, written.replicate]
    ).sum().abs().max() < 1e-9
    assert (
        actual.std_error[actual.predictor.isin(["has_ged", "last_offer"])].max() < 1e-12
    )

    with spark_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        pd.testing.assert_frame_equal(
            run_on(bands.shape_confidence_bands, ROWS[ROWS.fold != 0][::-1], *key),
            actual,
        )
