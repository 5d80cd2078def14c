"""Exact classification metrics for multiple models and folds at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from cohortspark.ml.datasets import is_leaver
from cohortspark.operators.ordering import with_running_totals

RISK_THRESHOLD = 0.5

# Standard normal critical value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96

COUNTS = ("tp", "fp", "fn", "tn")
RATES = ("accuracy", "precision_value", "recall", "f1", "roc_auc")


def is_at_risk() -> Column:
    return col("risk") >= RISK_THRESHOLD


def ranked_scores(
    df: DataFrame, score_col: str, by: Sequence[str] = (), low_is_risky: bool = False
) -> DataFrame:
    """Count `leavers` and `stayers` per distinct score, with running totals from highest to lowest risk."""
    counts_df = df.groupBy(*by, score_col).agg(
        count_if(is_leaver()).alias("leavers"), count_if(~is_leaver()).alias("stayers")
    )
    order = asc(score_col) if low_is_risky else desc(score_col)
    return with_running_totals(counts_df, ["leavers", "stayers"], [order], by)


def roc_auc() -> Column:
    """Build the ROC AUC aggregate over ranked scores: the fraction of concordant leaver-stayer pairs (ties count 0.5)."""
    concordant_pairs = F.sum(
        col("stayers") * (col("running_leavers") - col("leavers") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("leavers").cast("double") * F.sum("stayers")
    )


def classification_metrics(flagged: Column) -> list[Column]:
    """Build the `COUNTS` and `RATES` aggregates over ranked scores. Undefined rates are null."""
    tp, fp, fn, tn = (
        F.sum(when(condition, col(count_col)).otherwise(0))
        for condition in (flagged, ~flagged)
        for count_col in ("leavers", "stayers")
    )
    rates = (
        try_divide(tp + tn, tp + fp + fn + tn),
        try_divide(tp, tp + fp),
        try_divide(tp, tp + fn),
        try_divide(2 * tp, 2 * tp + fp + fn),
        roc_auc(),
    )
    return [
        metric.alias(name)
        for name, metric in zip(COUNTS + RATES, (tp, fp, fn, tn, *rates))
    ]


def evaluate(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's row count, `COUNTS`, `RATES` and `log_loss` from the `risk` and `retained` columns."""

    def clipped_neg_log(probability: Column) -> Column:
        return -log(greatest(probability, lit(1e-15)))

    n_rows = F.sum("leavers") + F.sum("stayers")
    loss = col("leavers") * clipped_neg_log(col("risk")) + col(
        "stayers"
    ) * clipped_neg_log(1 - col("risk"))
    return (
        ranked_scores(scored_df, "risk", by)
        .groupBy(*by)
        .agg(
            n_rows.alias("n_test"),
            F.sum("leavers").alias("n_test_leavers"),
            *classification_metrics(is_at_risk()),
            (F.sum(loss) / n_rows).alias("log_loss"),
        )
    )
