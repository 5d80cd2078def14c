"""Point-in-time GPA and transfer credit features as of each census."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cohortspark.features.cohort import (
    RETURNING,
    STUDENT_YEAR,
    build_cohort,
    nullify_missing_code,
)
from cohortspark.functions import terms
from cohortspark.functions.numbers import (
    divide_and_round,
    from_thousandths,
    to_thousandths,
)
from cohortspark.operators.history import Measure, point_in_time, with_point_in_time
from cohortspark.sources.records import StudentRecords

INSTITUTIONAL_GRADE_TYPE = "I"
TRANSFER_GRADE_TYPE = "T"


def aggregate_grade_history(
    records: StudentRecords,
    grade_types: Sequence[str] = (INSTITUTIONAL_GRADE_TYPE, TRANSFER_GRADE_TYPE),
) -> DataFrame:
    """Sum hours and quality points for `grade_types`, in thousandths, by person, level, grade type and term."""
    return (
        records.table("term_gpa", col("gpa_type_ind").isin(*grade_types))
        .groupBy("pidm", "levl_code", "gpa_type_ind", "term_code")
        .agg(
            *[
                F.sum(to_thousandths(name)).alias(name)
                for name in ("hours_earned", "gpa_hours", "quality_points")
            ]
        )
    )


def _at_census_level() -> Column:
    return col("levl_code") == nullify_missing_code("levl")


def _before_fall() -> Column:
    term = col("term_code")
    return (term <= terms.census_term(terms.END_OF_SUMMER)) | (
        term == terms.PRE_ENTRY_TERM
    )


def since_admission() -> Column:
    """Terms from admission up to, but without, the last summer session before the census."""
    term = col("term_code")
    return (term >= col("admit_term")) & (term < terms.census_term(terms.END_OF_SUMMER))


def gpa_measure(name: str, condition: Column) -> Measure:
    """Build a measure of quality points per GPA hour over grades matching `condition`; 0 if the hours sum to 0."""

    def compute_gpa(points: Column, hours: Column) -> Column:
        return when(hours == 0, 0).otherwise(divide_and_round(points, hours, 3))

    return Measure(name, condition, ("quality_points", "gpa_hours"), compute_gpa)


def same_level_gpa() -> Measure:
    return gpa_measure("term_cum_gpa", _at_census_level() & _before_fall())


def undergraduate_gpa() -> Measure:
    return gpa_measure("term_cum_gpa_ug", (col("levl_code") == "UG") & _before_fall())


def any_level_gpa() -> Measure:
    return gpa_measure("alt_term_cum_gpa", since_admission())


def transfer_hours() -> Measure:
    meets_deadline = col("term_code") <= terms.census_term(terms.TRANSFER_DEADLINE)
    condition = (
        (col("gpa_type_ind") == TRANSFER_GRADE_TYPE)
        & _at_census_level()
        & meets_deadline
    )
    return Measure("transfer_hours", condition, ("hours_earned",), from_thousandths)


def compute_grade_measure(
    cohort: DataFrame, grades: DataFrame, measure: Measure
) -> DataFrame:
    """Compute `measure` for each cohort student-year with grades that match its condition."""
    return point_in_time(cohort, grades, *STUDENT_YEAR, [measure]).select(
        *STUDENT_YEAR, measure.name
    )


def with_grade_features(cohort: DataFrame, grades: DataFrame) -> DataFrame:
    """Add transfer hours and both GPAs to the cohort, in one pass over the output of `aggregate_grade_history`.

    Some programs record courses at a different level from their students'. Returning students with no grades
    at their own level therefore fall back to their GPA across all levels since admission.
    """
    fallback = gpa_measure(
        "alt_term_cum_gpa", since_admission() & (col("entering") == RETURNING)
    )
    measures = [same_level_gpa(), fallback, undergraduate_gpa(), transfer_hours()]
    gpa_with_fallback = when(col("has_term_cum_gpa"), col("term_cum_gpa")).otherwise(
        col("alt_term_cum_gpa")
    )
    return with_point_in_time(cohort, grades, "pidm", measures).select(
        *cohort.columns,
        gpa_with_fallback.alias("term_cum_gpa_same_level"),
        "term_cum_gpa_ug",
        "transfer_hours",
    )


def get_returning_without_grades(
    cohort: DataFrame, records: StudentRecords
) -> DataFrame:
    """Filter the cohort to returning students with no prior grades at their census level."""
    grades = aggregate_grade_history(records).withColumnRenamed("pidm", "graded_pidm")
    join_condition = (col("pidm") == col("graded_pidm")) & same_level_gpa().counts
    return cohort.filter(col("entering") == RETURNING).join(
        grades, join_condition, "left_anti"
    )


def transfer_hours_at_census(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transfer hours each cohort student had earned at their level by the census fall."""
    records = StudentRecords(spark, folder)
    return compute_grade_measure(
        build_cohort(records),
        aggregate_grade_history(records, [TRANSFER_GRADE_TYPE]),
        transfer_hours(),
    )


def cumulative_gpa_same_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort student's GPA at their own level before the census fall; 0 if no hours were graded."""
    records = StudentRecords(spark, folder)
    return compute_grade_measure(
        build_cohort(records), aggregate_grade_history(records), same_level_gpa()
    )


def cumulative_gpa_undergraduate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort student's undergraduate GPA before the census fall, regardless of their census level."""
    records = StudentRecords(spark, folder)
    return compute_grade_measure(
        build_cohort(records), aggregate_grade_history(records), undergraduate_gpa()
    )


def returning_without_gpa(spark: SparkSession, folder: str) -> DataFrame:
    """Find returning students with no prior grades at their census level."""
    records = StudentRecords(spark, folder)
    return get_returning_without_grades(build_cohort(records), records).select(
        *STUDENT_YEAR, "admit_term"
    )


def fallback_gpa(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the GPA across all levels since admission for returning students with no grades at their own level."""
    records = StudentRecords(spark, folder)
    returning = build_cohort(records).filter(col("entering") == RETURNING)
    gpas = point_in_time(
        returning,
        aggregate_grade_history(records),
        *STUDENT_YEAR,
        [same_level_gpa(), any_level_gpa()],
    )
    return gpas.filter(~col("has_term_cum_gpa")).select(
        *STUDENT_YEAR, "alt_term_cum_gpa"
    )
