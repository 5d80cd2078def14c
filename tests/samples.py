"""Synthetic modelling data with a known structure for the model tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortspark.ml.datasets import CATEGORICAL, NUMERIC, PREDICTORS, ROW_COLUMNS
from tests.support import pairwise_auc

SCHEMA = ", ".join(
    ["pidm long, census_year int, dataset string, fold int, retained int"]
    + [f"{name} double" for name in NUMERIC]
    + [f"{name} string" for name in CATEGORICAL]
)

# Contains quotes, a backslash, a variable reference and a comment marker, none of which may be interpreted as SQL.
SPECIAL_CHARS_PROGRAM = 'Art\'s "Honours" \\ ${x} -- é'


def sample_rows(n_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate rows where attrition falls with GPA, is U-shaped in course load and is higher in one program.

    `hs_gpa` is correlated with GPA. `last_offer` and `residency` are always null, and `has_ged` and
    `transfer_hours` are constant. The remaining predictors are noise.
    """
    rng = np.random.default_rng(seed)
    ability, course_load = rng.normal(size=(2, n_rows))
    pdf = pd.DataFrame({name: rng.normal(size=n_rows).round(2) for name in NUMERIC})
    pdf[CATEGORICAL] = rng.choice(["0", "1"], size=(n_rows, len(CATEGORICAL)))
    pdf = pdf.assign(
        pidm=np.arange(n_rows) // 2,
        census_year=2020 + np.arange(n_rows) % 2,
        entering=rng.choice(["Entering", "Returning"], n_rows),
        levl="Undergraduate",
        dataset=lambda df: df.entering.str.lower() + "_undergraduate",
        fold=lambda df: df.pidm % 5,
        term_cum_gpa_same_level=(3 + 0.5 * ability).round(3),
        term_cum_gpa_ug=(3 + 0.5 * ability + 0.2 * rng.normal(size=n_rows)).round(3),
        hs_gpa=(3.3 + 0.3 * ability + 0.3 * rng.normal(size=n_rows)).round(2),
        credit_hrs=(12 + 3 * course_load).round(),
        credit_hour_velocity=(12 + 3 * course_load + rng.normal(size=n_rows)).round(2),
        program=rng.choice(["Biology", "History", SPECIAL_CHARS_PROGRAM], n_rows),
        admit_term=np.where(
            rng.random(n_rows) < 0.1, np.arange(n_rows).astype(str), "202030"
        ),
        transfer_hours=0.1,
        has_ged="0",
        last_offer=np.nan,
        residency=None,
    )
    log_odds = (
        -2.3
        - 1.1 * ability
        + 0.5 * course_load**2
        + 0.8 * (pdf.program == SPECIAL_CHARS_PROGRAM)
    )
    pdf["retained"] = (rng.random(n_rows) > 1 / (1 + np.exp(-log_odds))).astype(int)
    for name in ("hs_gpa", "term_cum_gpa_ug", "first_offer", "gender", "program"):
        pdf.loc[rng.random(n_rows) < 0.2, name] = None
    return pdf[ROW_COLUMNS + PREDICTORS]


def to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False), SCHEMA
    ).checkpoint()


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def reference_metrics(scores: pd.DataFrame) -> dict[str, float]:
    """Compute classification metrics directly from their definitions."""
    y_pred = scores.risk >= 0.5
    y_true = scores.retained == 0
    precision = y_true[y_pred].mean()
    recall = y_pred[y_true].mean()
    return {
        "n_test": len(scores),
        "n_test_leavers": y_true.sum(),
        "tp": (y_pred & y_true).sum(),
        "fp": (y_pred & ~y_true).sum(),
        "fn": (~y_pred & y_true).sum(),
        "tn": (~y_pred & ~y_true).sum(),
        "accuracy": (y_pred == y_true).mean(),
        "precision_value": precision,
        "recall": recall,
        "f1": 2 * precision * recall / (precision + recall),
        "roc_auc": pairwise_auc(scores.risk, y_true),
    }


def pairwise_delong(
    risk_a: pd.Series, risk_b: pd.Series, y_true: pd.Series
) -> dict[str, float]:
    """Compute two ROC-AUCs, DeLong standard errors and a 95% CI for their difference from all leaver-stayer pairs."""
    y_true, metrics = y_true.to_numpy(), {
        "n_test": len(y_true),
        "n_test_leavers": y_true.sum(),
    }
    a, b = (risk.fillna(-1e9).to_numpy() for risk in (risk_a, risk_b))
    a, b = ((np.sign(risk[y_true][:, None] - risk[~y_true]) + 1) / 2 for risk in (a, b))
    for mean_key, se_key, pair_scores in (
        ("auc_a", "se_a", a),
        ("auc_b", "se_b", b),
        ("difference", "se_difference", a - b),
    ):
        metrics[mean_key] = metrics[se_key] = np.nan
        if min(pair_scores.shape) >= 2:
            placements = pair_scores.mean(axis=0), pair_scores.mean(axis=1)
            metrics[mean_key], metrics[se_key] = pair_scores.mean(), np.sqrt(
                sum(values.var(ddof=1) / len(values) for values in placements)
            )
    difference = metrics["difference"]
    margin_of_error = 1.96 * metrics["se_difference"]
    return metrics | {
        "low": difference - margin_of_error,
        "high": difference + margin_of_error,
    }


def fit_logistic_newton(
    design: np.ndarray, y_true: np.ndarray, prior_std: float = np.inf
) -> np.ndarray:
    """Return logistic regression coefficients and their variances, with an optional L2 penalty on all but the first."""
    weights = np.zeros(design.shape[1])
    ridge = np.diag([0] + [prior_std**-2] * (design.shape[1] - 1))
    for _ in range(25):
        risk = 1 / (1 + np.exp(-design @ weights))
        covariance = np.linalg.pinv(
            design.T * risk * (1 - risk) @ design + ridge, hermitian=True
        )
        weights -= covariance @ ((risk - y_true) @ design + ridge @ weights)
    return np.array([weights, covariance.diagonal()])
