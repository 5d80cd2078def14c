"""Tests that the random forest's Shapley values satisfy their defining properties."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml.datasets import PREDICTORS
from cohortspark.ml.reasons import forest_risk_reasons
from cohortspark.ml.risk_model import RiskModel
from tests.samples import sample_rows, to_pandas, to_spark

ROWS = sample_rows(2_000)


def test_contributions_sum_to_predicted_risk_and_are_ranked(spark, run_on, tmp_path):
    reasons = run_on(
        forest_risk_reasons, ROWS, *STUDENT_YEAR, "reason_rank", output=str(tmp_path)
    )
    risks = to_pandas(
        RiskModel.load(spark, str(*tmp_path.iterdir())).score(to_spark(spark, ROWS)),
        *STUDENT_YEAR,
    ).risk
    (base_risk,), students = set(reasons.base_risk), reasons.groupby(STUDENT_YEAR)
    np.testing.assert_allclose(
        base_risk + students.contribution.sum(), risks, atol=1e-12
    )
    assert list(students.risk.first()) == list(risks)
    assert base_risk == pytest.approx(
        1 - ROWS.retained[ROWS.fold != 0].mean(), abs=0.01
    )

    sorted_reasons = reasons.sort_values(
        [*STUDENT_YEAR, "contribution", "predictor"],
        ascending=[True, True, False, True],
    )
    assert list(sorted_reasons.reason_rank) == list(range(1, 35)) * len(ROWS)
    gpa_contributions = reasons.contribution[
        reasons.predictor == "term_cum_gpa_same_level"
    ]
    assert np.corrcoef(gpa_contributions, ROWS.term_cum_gpa_same_level)[0, 1] < -0.7


def test_contributions_are_zero_for_single_class_data(run_on):
    reasons = run_on(
        forest_risk_reasons,
        ROWS.head(3).assign(retained=1),
        *STUDENT_YEAR,
        "reason_rank",
    )
    assert list(reasons.predictor) == sorted(PREDICTORS) * 3
    assert set(zip(reasons.contribution, reasons.base_risk, reasons.risk)) == {
        (0, 0.5, 0.5)
    }
