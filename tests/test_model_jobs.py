"""Tests for the modelling study and at-risk scoring jobs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from cohortspark.cli import main
from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml.datasets import model_datasets
from cohortspark.plans.at_risk import at_risk_scoring, ranked_list_table
from cohortspark.plans.selection_reports import compare_selected_models
from cohortspark.reports.misclassification import misclassified_student_profile
from tests.samples import pairwise_delong, sample_rows, to_pandas
from tests.support import pairwise_auc

ROWS = sample_rows(3_000)
DATASET = "returning_undergraduate"
FOLD_HALVES = ((1, 2), (3, 4))


def test_latest_cohorts_are_ranked_by_model_trained_on_earlier_years(
    spark, run_on, messy_campus, tmp_path
):
    rows = ROWS.assign(census_year=ROWS.census_year + 4 * (ROWS.pidm >= 1_000))
    rows.loc[2_000, "levl"] = None
    rows.loc[2_002, "term_cum_gpa_same_level"] = 4.0
    scoring_rows = rows[rows.census_year >= 2024]
    rows = pd.concat(
        [rows, rows.loc[[2_002]].assign(term_cum_gpa_same_level=0.0)], ignore_index=True
    )

    scored = run_on(at_risk_scoring, rows, *STUDENT_YEAR, output=str(tmp_path))
    assert (
        scored[STUDENT_YEAR].values.tolist()
        == scoring_rows[STUDENT_YEAR].values.tolist()
    )
    assert pairwise_auc(scored.risk, scoring_rows.retained == 0) > 0.7
    assert scored.risk[2] > 0.7
    for _, year_rows in scored.groupby("census_year"):
        sorted_by_risk = year_rows.sort_values(
            ["risk", "pidm"], ascending=[False, True]
        )
        assert list(sorted_by_risk.risk_rank) == list(range(1, len(year_rows) + 1))

    relabelled = rows.assign(retained=rows.retained.where(rows.census_year < 2024, 0))
    subset = relabelled[(relabelled.census_year < 2025) | (relabelled.pidm < 1_010)]
    rescored = run_on(at_risk_scoring, subset, *STUDENT_YEAR)
    assert list(rescored.query("census_year == 2024").risk) == list(
        scored.query("census_year == 2024").risk
    )

    main(
        [
            "score_census_years",
            "--input",
            messy_campus,
            "--output",
            str(tmp_path),
            "--years",
            "2025",
        ]
    )
    assert [
        ranked_list_table(spark, str(tmp_path), year).read().count()
        for year in (2024, 2025)
    ] == [500, 10]


def assert_matches_pairwise_delong(
    spark, selection_dir, predictions: pd.DataFrame
) -> None:
    comparisons = to_pandas(
        compare_selected_models(spark, f"{selection_dir}/datasets", str(selection_dir))
    )
    comparisons = comparisons.set_index(["dataset", "model_a", "model_b"])
    risks = (
        predictions.pivot(index=STUDENT_YEAR, columns="model", values="risk")
        .reset_index()
        .merge(ROWS)
    )
    assert len(comparisons) == 12
    for dataset, dataset_rows in risks.assign(
        gpa_rule=-risks.term_cum_gpa_same_level
    ).groupby("dataset"):
        for model_a, model_b in combinations(
            ["lasso", "forest", "neural", "gpa_rule"], 2
        ):
            expected = pairwise_delong(
                dataset_rows[model_a], dataset_rows[model_b], dataset_rows.retained == 0
            )
            assert comparisons.loc[
                dataset, model_a, model_b
            ].to_dict() == pytest.approx(expected)
