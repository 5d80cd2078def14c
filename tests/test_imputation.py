from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml.datasets import NUMERIC, PREDICTORS, model_datasets
from cohortspark.ml.encoding import apply_encoding, encoded_feature_matrix
from cohortspark.ml.imputation import (
    MASKED_COLUMNS,
    BINARY_COLUMNS,
    imputation_holdout_check,
    mice_imputation,
)
from cohortspark.sources.stored import StoredTable
from tests.samples import sample_rows, to_pandas, to_spark
from tests.support import collect_sorted_rows

ROWS = sample_rows(3_000)
COLUMNS = [*NUMERIC, *BINARY_COLUMNS]


def test_mice_preserves_observed_values_and_imputes_plausible_values(
    spark, run_on, tmp_path
):
    imputations = run_on(
        mice_imputation, ROWS, "imputation_id", *STUDENT_YEAR, output=str(tmp_path)
    )
    trace = to_pandas(StoredTable(spark, tmp_path, "convergence").read())
    trace = trace.set_index(["imputation_id", "column_name", "sweep"])
    imputable_columns = [name for name in COLUMNS if name != "last_offer"]
    is_missing = ROWS.hs_gpa.isna()

    assert list(imputations.imputation_id.unique()) == [1, 2, 3]
    for imputation_id, completed in imputations.groupby("imputation_id"):
        completed = completed.reset_index(drop=True)
        assert ((completed[COLUMNS] == ROWS[COLUMNS]) | ROWS[COLUMNS].isna()).all(
            axis=None
        )
        assert (
            completed[imputable_columns].notna().all(axis=None)
            and completed.last_offer.isna().all()
        )
        assert set(completed.gender) == {"0", "1"}
        assert completed.gender[ROWS.gender.isna()].eq("1").mean() == pytest.approx(
            0.5, abs=0.08
        )
        assert list(completed.n_imputed) == list(
            ROWS[imputable_columns].isna().sum(axis=1)
        )

        imputed_gpa = completed.hs_gpa[is_missing]
        assert imputed_gpa.corr(ROWS.term_cum_gpa_same_level) == pytest.approx(
            0.7, abs=0.08
        )
        assert imputed_gpa.std() == pytest.approx(ROWS.hs_gpa.std(), rel=0.1)
        assert tuple(trace.loc[imputation_id, "hs_gpa", 5]) == pytest.approx(
            (len(imputed_gpa), imputed_gpa.mean())
        )
    assert (
        imputations.groupby(STUDENT_YEAR).hs_gpa.nunique().to_numpy()[is_missing] > 1
    ).all()


def test_imputation_depends_on_seed_but_not_row_order_or_label(run_on):
    def impute(rows, seed):
        return run_on(mice_imputation, rows, "imputation_id", *STUDENT_YEAR, seed=seed)

    rows = ROWS.head(400)
    baseline = impute(rows, 1)
    pd.testing.assert_frame_equal(
        baseline, impute(rows[::-1].assign(retained=1), 1), check_exact=True
    )
    assert not baseline.equals(impute(rows, 2))


def test_mice_outperforms_mean_imputation_without_leaking_masked_values(run_on):
    result = run_on(imputation_holdout_check, ROWS, "predictor", *STUDENT_YEAR)
    for name in MASKED_COLUMNS:
        masked = result[result.predictor == name]
        assert list(masked.actual) == list(ROWS[name][ROWS.fold == 0].dropna())
        np.testing.assert_allclose(masked.mean_fill, ROWS[name][ROWS.fold != 0].mean())
        assert np.linalg.norm(masked.imputed - masked.actual) < 0.9 * np.linalg.norm(
            masked.mean_fill - masked.actual
        )

    perturbed = ROWS.assign(hs_gpa=ROWS.hs_gpa + (ROWS.fold == 0))
    assert list(
        run_on(imputation_holdout_check, perturbed, "predictor", *STUDENT_YEAR).imputed
    ) == list(result.imputed)


def test_stored_encoding_applies_to_new_rows(spark, run_on, tmp_path):
    encoded = run_on(encoded_feature_matrix, ROWS, *STUDENT_YEAR, output=str(tmp_path))
    new_rows = ROWS.head(3).copy()
    new_rows.loc[1, "program"] = "Never seen"
    new_rows.loc[2, "dataset"] = "entering_graduate"
    new_encoded = to_pandas(
        apply_encoding(to_spark(spark, new_rows), str(tmp_path)), *STUDENT_YEAR
    )
    assert new_encoded.loc[0].equals(encoded.loc[0])
    assert new_encoded.program[1] == ROWS.program.nunique(dropna=False)
    assert not new_encoded.loc[2, PREDICTORS].any()


def test_category_indices_are_unchanged_above_broadcast_limit(run_on, monkeypatch):
    expected = run_on(encoded_feature_matrix, ROWS, *STUDENT_YEAR)
    monkeypatch.setattr("cohortspark.ml.encoding.BROADCAST_CATEGORIES", 2)
    pd.testing.assert_frame_equal(
        run_on(encoded_feature_matrix, ROWS, *STUDENT_YEAR), expected
    )


def test_datasets_and_excluded_rows_are_stored_separately(spark, run_on, tmp_path):
    rows = pd.concat(
        [ROWS.head(40), ROWS.head(1).assign(first_generation="other")],
        ignore_index=True,
    )
    rows.loc[2, "levl"] = None
    rows.loc[4, "census_year"] = 2025
    assert len(run_on(model_datasets, rows, output=str(tmp_path))) == 37

    (version_dir,) = tmp_path.iterdir()
    assert len(list(version_dir.glob("datasets/dataset=*"))) == 2
    assert collect_sorted_rows(
        spark.read.parquet(str(version_dir / "set_aside")), "pidm", "reason"
    ) == [
        (0, "conflicting_versions"),
        (0, "conflicting_versions"),
        (1, "no_level"),
        (2, "outside_study_years"),
    ]
