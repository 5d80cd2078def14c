"""Survival analysis of new students' first continuous enrolment spell, which ends in leaving or graduating.

A raw attrition rate understates attrition in recent cohorts, which have had little follow-up time. Here students are
at risk only in the semesters in which they could be observed, so all cohorts can be pooled and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cohortspark.features.cohort import build_cohort, nullify_missing_code
from cohortspark.functions import terms
from cohortspark.functions.codes import first_match
from cohortspark.operators.survival import (
    build_life_table,
    log_rank_test,
    with_incidence,
)
from cohortspark.plans.semester_panel import semester_outcomes
from cohortspark.settings import CURRENT_LABELS, LabelPolicy
from cohortspark.sources.records import StudentRecords

EVENT_TYPES = ("left", "graduated")
GROUP_COLUMNS = ("trait", "value")

FULL_TIME_HOURS = 12


def _baseline_covariates() -> dict[str, Column]:
    """Return the covariates measured at a student's first census. Later data would leak that they were retained."""
    is_full_time = col("credit_hrs") >= FULL_TIME_HOURS
    return {
        "everyone": lit("all"),
        "entry_year": col("census_year").cast("string"),
        "course_load": first_match(
            {"full_time": is_full_time, "part_time": ~is_full_time}
        ),
        **{
            name: nullify_missing_code(name)
            for name in ("levl", "campus", "admit_code")
        },
    }


def build_first_enrolment_spells(
    records: StudentRecords, labels: LabelPolicy = CURRENT_LABELS
) -> DataFrame:
    """Return each new student's covariates and the `duration` and `ending` of their first continuous enrolment spell.

    A new student is one whose first recorded semester is a fall in which they are in the census cohort. Others are
    excluded because they enter the cohort only if retained. Semesters from the upcoming fall onwards are incomplete,
    so spells that reach them are right-censored.
    """
    completed_semesters = semester_outcomes(records, labels).filter(
        col("semester") < f"{labels.coming_year}{terms.FALL}"
    )
    event_semester = when(col("outcome").isin(*EVENT_TYPES), col("semester_no"))
    first_event_conditions = {
        event_type: F.min(when(col("outcome") == event_type, event_semester))
        == F.min(event_semester)
        for event_type in EVENT_TYPES
    }
    spells = completed_semesters.groupBy("pidm").agg(
        F.min(
            when(
                (col("semester_no") == 1) & terms.is_fall("semester"),
                terms.year_of("semester"),
            )
        ),
        coalesce(F.min(event_semester), F.max("semester_no")),
        first_match(first_event_conditions),
    )
    new_students = spells.toDF("pidm", "census_year", "duration", "ending").join(
        build_cohort(records), ["pidm", "census_year"]
    )
    return new_students.select(
        "pidm",
        "duration",
        "ending",
        *[value.alias(name) for name, value in _baseline_covariates().items()],
    )


def _build_life_tables(
    spark: SparkSession, folder: str, labels: LabelPolicy
) -> DataFrame:
    spells = build_first_enrolment_spells(StudentRecords(spark, folder), labels)
    return build_life_table(
        spells.unpivot(
            ["duration", "ending"], list(_baseline_covariates()), *GROUP_COLUMNS
        ),
        GROUP_COLUMNS,
        EVENT_TYPES,
    )


def persistence_curves(
    spark: SparkSession, folder: str, labels: LabelPolicy = CURRENT_LABELS
) -> DataFrame:
    """Estimate the proportions of new students who are enrolled, have left or have graduated, by group and semester.

    Each estimate includes its standard error. Missing covariate values form their own group, with a null `value`.
    """
    curves = with_incidence(
        _build_life_tables(spark, folder, labels), GROUP_COLUMNS, EVENT_TYPES
    )
    return curves.withColumnRenamed("period", "semester_no")


def leaving_rate_differences(
    spark: SparkSession, folder: str, labels: LabelPolicy = CURRENT_LABELS
) -> DataFrame:
    """Compare attrition in each group of new students with the rest, using log-rank tests over all semesters."""
    test_results = log_rank_test(
        _build_life_tables(spark, folder, labels), ["trait"], "value", "left"
    )
    return test_results.filter("trait != 'everyone'").withColumnRenamed(
        "n_spells", "n_students"
    )
