from __future__ import annotations

import numpy as np
import pytest
from cohortspark.ml import experiments
from cohortspark.ml.metrics import evaluate
from cohortspark.operators.staging import create_small_dataframe
from cohortspark.sources.stored import StoredTable
from tests.samples import reference_metrics, sample_rows, to_pandas

ROWS = sample_rows(2_500)


def test_metrics_give_ties_half_credit_and_are_null_when_undefined(spark):
    mixed_rows = [
        ("mixed", 0, 0.5),
        ("mixed", 1, 0.5),
        ("mixed", 0, 0.9),
        ("mixed", 1, 0.1),
        ("mixed", 0, 0.1),
    ]
    scored_df = create_small_dataframe(
        spark,
        [*mixed_rows, ("stayers", 1, 0.0)],
        "part string, retained int, risk double",
    )
    mixed_metrics, stayer_metrics = (
        row.asDict() for row in evaluate(scored_df, ["part"]).orderBy("part").collect()
    )
    expected = reference_metrics(to_pandas(scored_df.where("part = 'mixed'")))
    assert {name: mixed_metrics[name] for name in expected} == pytest.approx(expected)
    assert mixed_metrics["log_loss"] == pytest.approx(
        -np.log([0.5, 0.5, 0.9, 0.9, 0.1]).mean()
    )
    assert [
        stayer_metrics[name]
        for name in ("accuracy", "precision_value", "recall", "f1", "roc_auc")
    ] == [1, *[None] * 4]


def test_tuning_selects_highest_mean_auc_per_model(run_on):
    results = run_on(experiments.cross_validated_tuning, ROWS)
    assert len(results) == 36 and set(zip(results.n_train, results.n_valid)) == {
        (1_500, 500)
    }
    np.testing.assert_allclose(
        results.mean_roc_auc,
        results.groupby(["model", "setting"]).roc_auc.transform("mean"),
    )
    for _, trials in results.groupby("model"):
        best_trials = trials[trials.chosen == 1]
        assert sorted(best_trials.fold) == [1, 2, 3, 4]
        assert (
            set(best_trials.mean_roc_auc) == {trials.mean_roc_auc.max()}
            and trials.mean_roc_auc.max() > 0.7
        )


def test_validation_auc_is_null_when_all_positives_are_in_one_fold(run_on):
    rows = ROWS.head(20).assign(retained=1)
    rows.loc[2, "retained"] = 0
    results = run_on(experiments.cross_validated_tuning, rows)
    assert results.roc_auc.isna().all() and results.chosen.sum() == 12


def test_smote_improves_recall(spark, run_on, tmp_path):
    results = run_on(
        experiments.smote_recall_effect, ROWS, output=str(tmp_path)
    ).set_index("balancing")
    assert results.n_train.to_dict() == {
        "none": 2_000,
        "smote": 2 * ROWS.retained[ROWS.fold != 0].sum(),
    }
    assert results.recall["smote"] > results.recall["none"] + 0.2 and set(
        results.n_test
    ) == {500}
    for balancing, scores in to_pandas(
        StoredTable(spark, tmp_path, "test_risks").read()
    ).groupby("balancing"):
        expected = reference_metrics(scores)
        assert results.loc[balancing, list(expected)].to_dict() == pytest.approx(
            expected
        )


def test_ablation_identifies_predictive_feature_group(run_on):
    results = run_on(experiments.feature_group_ablation, ROWS).set_index(
        "feature_group"
    )
    assert results.n_predictors.to_dict() == {
        "none": 0,
        "demographic": 8,
        "aid": 7,
        "academic": 19,
        "all": 34,
    }
    assert (
        results.roc_auc[["all", "academic"]].min()
        > 0.7
        > results.roc_auc[["demographic", "aid"]].max()
    )
    base_rate = ROWS.retained[ROWS.fold != 0].mean()
    test_retained = ROWS.retained[ROWS.fold == 0]
    assert results.roc_auc["none"] == 0.5
    assert results.log_loss["none"] == pytest.approx(
        -np.log(np.where(test_retained, base_rate, 1 - base_rate)).mean()
    )
