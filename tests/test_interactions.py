"""Tests for pairwise interaction detection on data with a known synthetic interaction."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml.datasets import NUMERIC, PREDICTORS
from cohortspark.ml.interactions import (
    N_THRESHOLD_STEPS,
    N_INTERACTION_TERMS,
    predictor_interactions,
)
from cohortspark.sources.stored import StoredTable
from tests.samples import sample_rows, to_pandas
from tests.support import pairwise_auc


def with_interaction(rows: pd.DataFrame) -> pd.DataFrame:
    """Increase attrition for older students on one campus and for younger students on the other."""
    is_affected = (rows.age_at_start_fall > 0) == (rows.campus == "1")
    extra_attrition = is_affected & (np.random.default_rng(1).random(len(rows)) < 0.35)
    return rows.assign(retained=rows.retained * ~extra_attrition)


def all_split_masks(values: pd.Series) -> np.ndarray:
    if values.name not in NUMERIC:
        return np.array(
            [values.isna(), *(values == value for value in values.dropna().unique())]
        )
    observed = np.sort(values.dropna())
    positions = (
        np.arange(N_THRESHOLD_STEPS + 1) * (len(observed) - 1) / N_THRESHOLD_STEPS
    )
    thresholds = (
        set(observed[np.r_[np.floor(positions), np.ceil(positions)].astype(int)])
        if len(observed)
        else ()
    )
    return np.array([values.isna(), *(values <= threshold for threshold in thresholds)])


def contrast_and_strength(
    a: np.ndarray, b: np.ndarray, residuals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interaction contrast and strength for every pair of split masks from `a` and `b`."""
    cells = [
        (x.astype(float), y.T.astype(float))
        for x, y in ((a, b), (~a, ~b), (a, ~b), (~a, b))
    ]
    counts = np.array([x @ y for x, y in cells])
    totals = np.array([x * residuals @ y for x, y in cells])
    means = totals / np.maximum(counts, 1)
    contrast = (means[0] + means[1] - means[2] - means[3]) * counts.all(axis=0)
    return contrast, contrast**2 / (1 / np.maximum(counts, 1)).sum(axis=0)


def split_mask(values: pd.Series, threshold: float, category: str | None) -> np.ndarray:
    mask = (
        values == category
        if category is not None
        else values.isna() if np.isnan(threshold) else values <= threshold
    )
    return mask.to_numpy()[None]


def test_known_interaction_ranks_first_and_each_pair_uses_best_splits(
    spark, run_on, tmp_path
):
    result = run_on(
        predictor_interactions,
        with_interaction(sample_rows(2_500)),
        "pair_rank",
        output=str(tmp_path),
    )
    training, contributions, metrics, auc_diff = (
        to_pandas(StoredTable(spark, tmp_path, name).read())
        for name in ("residuals", "contributions", "metrics", "auc_difference")
    )
    assert (result.predictor_a[0], result.predictor_b[0]) == (
        "age_at_start_fall",
        "campus",
    )
    assert abs(result.limit_a[0]) < 0.15 and result.strength[0] > 3 * result.strength[1]
    assert sorted(zip(result.predictor_a, result.predictor_b)) == list(
        combinations(sorted(PREDICTORS), 2)
    )
    sorted_pairs = result.sort_values(
        ["strength", "predictor_a", "predictor_b"], ascending=[False, True, True]
    )
    assert list(sorted_pairs.pair_rank) == list(range(1, 562))

    splits = {name: all_split_masks(training[name]) for name in PREDICTORS}
    residuals = training.residual.to_numpy()
    np.testing.assert_allclose(residuals, 1 - training.retained - training.risk)
    for pair in result.itertuples():
        a = split_mask(training[pair.predictor_a], pair.limit_a, pair.category_a)
        b = split_mask(training[pair.predictor_b], pair.limit_b, pair.category_b)
        assert (pair.n_a, pair.n_b, pair.n_both) == (a.sum(), b.sum(), (a & b).sum())
        assert [pair.contrast, pair.strength] == pytest.approx(
            np.ravel(contrast_and_strength(a, b, residuals))
        )
        _, strengths = contrast_and_strength(
            splits[pair.predictor_a], splits[pair.predictor_b], residuals
        )
        assert pair.strength == pytest.approx(strengths.max())

    students = contributions.groupby(STUDENT_YEAR)
    test = students.first()
    assert (
        set(students.size()) == {34 + N_INTERACTION_TERMS}
        and set(test.fold) == {0}
        and 0 not in set(training.fold)
    )
    np.testing.assert_allclose(
        test.intercept + students.contribution.sum(),
        np.log(test.risk / (1 - test.risk)),
    )
    aucs = metrics.set_index("model").roc_auc
    assert aucs["with_pairs"] == pytest.approx(
        pairwise_auc(test.risk, test.retained == 0)
    )
    assert (
        auc_diff.difference[0] == pytest.approx(aucs["with_pairs"] - aucs["additive"])
        and auc_diff.low[0] > 0
    )
