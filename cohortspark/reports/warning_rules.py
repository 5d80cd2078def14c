"""Compare how well single-predictor warning rules predict attrition, and test the differences for significance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.ml.datasets import load_modelling_rows
from cohortspark.ml.delong import compute_auc_differences, score_with_rules
from cohortspark.operators.staging import materialise

# Map each rule name to its predictor; lower values mean higher risk.
GPA_RULE = {"gpa_rule": "term_cum_gpa_same_level"}
WARNING_RULES = {
    **GPA_RULE,
    "school_gpa_rule": "hs_gpa",
    "course_load_rule": "credit_hrs",
}


def warning_rule_auc_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the GPA, high-school GPA and course load rules by paired ROC-AUC differences with confidence intervals.

    The rules need no training, so they are evaluated on all labelled rows of each dataset.
    """
    return compute_auc_differences(
        materialise(
            score_with_rules(load_modelling_rows(spark, folder), WARNING_RULES)
        ),
        list(WARNING_RULES),
    )
