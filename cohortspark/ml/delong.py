"""Standard errors of ROC-AUCs and of their paired differences (DeLong, DeLong and Clarke-Pearson, 1988).

A row's placement value is the fraction of its opposite-class pairs in which the leaver has the higher risk, with ties
counting half. It is derived from the midrank of the row's score (Sun and Xu, 2014), which avoids enumerating pairs.
Ranks come from running totals over ranges of distinct scores, which avoids sorting a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml.datasets import is_leaver
from cohortspark.ml.metrics import Z_SCORE_95, ranked_scores


def with_placements(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each row's `placement` within its group. Rows with a null `risk` tie for the lowest risk."""
    scores = scores.withColumn(
        "risk", coalesce(col("risk").cast("double"), lit(float("-inf")))
    )
    lower_risk_stayers = (
        col("total_stayers") - col("running_stayers") + col("stayers") / 2
    )
    higher_risk_leavers = col("running_leavers") - col("leavers") / 2
    placements_by_score = ranked_scores(scores, "risk", by).select(
        *by,
        "risk",
        try_divide(lower_risk_stayers, "total_stayers").alias("of_leaver"),
        try_divide(higher_risk_leavers, "total_leavers").alias("of_stayer"),
    )
    placement = when(is_leaver(), col("of_leaver")).otherwise(col("of_stayer"))
    return scores.join(placements_by_score, [*by, "risk"]).select(
        *scores.columns, placement.alias("placement")
    )


def compute_auc_differences(
    scores: DataFrame, models: Sequence[str], by: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Compute both ROC-AUCs, their difference and the standard errors per group and pair of `models`, in order.

    `scores` has one row per student-year and `model`, with `retained` and `risk`. `low` and `high` are the 95 percent
    confidence limits of the difference. All statistics except the counts are null if a class has fewer than two rows.
    """
    cols = {name: col(f"placement_{i}") for i, name in enumerate(models)}
    pivoted = (
        with_placements(scores, [*by, "model"])
        .groupBy(*by, *STUDENT_YEAR, "retained")
        .agg(*[F.max(when(col("model") == name, col("placement"))) for name in models])
        .toDF(
            *by,
            *STUDENT_YEAR,
            "retained",
            *[f"placement_{i}" for i in range(len(models))],
        )
    )
    classes = is_leaver(), ~is_leaver()

    def auc(placement: Column) -> Column:
        return when(
            least(*map(count_if, classes)) >= 2, avg(when(is_leaver(), placement))
        )

    def std_error(placement: Column) -> Column:
        return sqrt(
            sum(
                try_divide(var_samp(when(mask, placement)), count_if(mask))
                for mask in classes
            )
        )

    def compare_models(a: str, b: str) -> Column:
        fields = {
            **{"model_a": lit(a), "auc_a": auc(cols[a]), "se_a": std_error(cols[a])},
            **{"model_b": lit(b), "auc_b": auc(cols[b]), "se_b": std_error(cols[b])},
            **{
                "difference": auc(cols[a]) - auc(cols[b]),
                "se_difference": std_error(cols[a] - cols[b]),
            },
        }
        return struct(*[expr.alias(name) for name, expr in fields.items()])

    pairs = array(*[compare_models(*pair) for pair in combinations(models, 2)]).alias(
        "pairs"
    )
    counts = count("*").alias("n_test"), count_if(is_leaver()).alias("n_test_leavers")
    margin_of_error = Z_SCORE_95 * col("se_difference")
    return (
        pivoted.groupBy(*by)
        .agg(*counts, pairs)
        .select("*", inline("pairs"))
        .select(
            *by,
            *"model_a model_b n_test n_test_leavers auc_a se_a auc_b se_b difference se_difference".split(),
            (col("difference") - margin_of_error).alias("low"),
            (col("difference") + margin_of_error).alias("high"),
        )
    )


def score_with_rules(rows: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Build scores for `compute_auc_differences`. Each rule names a predictor whose lower values mean higher risk."""
    risks = [(-col(predictor)).alias(name) for name, predictor in rules.items()]
    id_columns = [*STUDENT_YEAR, "dataset", "retained"]
    return rows.select(*id_columns, *risks).unpivot(
        id_columns, list(rules), "model", "risk"
    )
