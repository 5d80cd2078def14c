"""The baseline that every model has to beat: flag students with a low cumulative GPA as at risk."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from cohortspark.features import grades
from cohortspark.features.cohort import STUDENT_YEAR, build_cohort
from cohortspark.ml.metrics import classification_metrics, ranked_scores
from cohortspark.reports.retention import labelled_cohort
from cohortspark.sources.records import StudentRecords

CUTOFFS = [Decimal("2.0"), Decimal("2.5"), Decimal("3.0")]


def _ranked_gpas(records: StudentRecords, *group_cols: str) -> DataFrame:
    gpas = grades.compute_grade_measure(
        build_cohort(records),
        grades.aggregate_grade_history(records),
        grades.same_level_gpa(),
    )
    labelled_gpas = labelled_cohort(records).join(
        gpas.filter(col("term_cum_gpa").isNotNull()), STUDENT_YEAR
    )
    return ranked_scores(labelled_gpas, "term_cum_gpa", group_cols, low_is_risky=True)


def gpa_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute classification metrics per year and cutoff, predicting attrition when GPA is below the cutoff."""
    return (
        _ranked_gpas(StudentRecords(spark, folder), "census_year")
        .withColumn("cutoff", explode(lit(CUTOFFS)))
        .groupBy("census_year", "cutoff")
        .agg(*classification_metrics(flagged=col("term_cum_gpa") < col("cutoff")))
    )


def gpa_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for flagging every GPA at or below a cutoff."""
    return _ranked_gpas(StudentRecords(spark, folder)).selectExpr(
        "term_cum_gpa AS cutoff",
        "running_leavers AS tp",
        "running_stayers AS fp",
        "try_divide(running_leavers, total_leavers) AS recall",
        "try_divide(running_stayers, total_stayers) AS false_positive_rate",
        "running_leavers / (running_leavers + running_stayers) AS precision_value",
    )
