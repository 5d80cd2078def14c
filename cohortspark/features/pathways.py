"""Entry pathway features: concurrent high-school enrolment and the bridge program.

`advantage` flags former concurrent high-school students, and `started_pave` flags bridge program participants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from cohortspark.features.cohort import build_cohort, person_year_window
from cohortspark.features.course_load import was_taken
from cohortspark.functions import terms
from cohortspark.functions.codes import flag
from cohortspark.settings import DEFAULT_OPTIONS, FeatureOptions
from cohortspark.sources.records import StudentRecords

CONCURRENT_STUDENT_TYPE = "7"
CONCURRENT_COURSE_FORMAT = "ADV"
BRIDGE_ATTRIBUTE = "BRID"


def _is_concurrent_record() -> Column:
    return (col("record_type") == "student_type") & (
        col("code") == CONCURRENT_STUDENT_TYPE
    )


def _is_bridge_record() -> Column:
    return (col("record_type") == "attribute") & (col("code") == BRIDGE_ATTRIBUTE)


def aggregate_pathway_evidence(records: StudentRecords) -> DataFrame:
    """Return `declared_concurrent`, `first_concurrent_term` and `first_bridge_term` per person with either code."""
    is_concurrent = _is_concurrent_record()
    is_bridge = _is_bridge_record()
    term = col("term_code")
    return (
        records.table("student_codes", is_concurrent | is_bridge)
        .groupBy("pidm")
        .agg(
            bool_or(is_concurrent).alias("declared_concurrent"),
            F.min(when(is_concurrent, term)).alias("first_concurrent_term"),
            F.min(when(is_bridge, term)).alias("first_bridge_term"),
        )
    )


def get_first_concurrent_course(records: StudentRecords) -> DataFrame:
    """Return `first_course_year`, the year of each person's first concurrent high-school course."""
    return (
        records.table(
            "registrations",
            (col("ptrm_code") == CONCURRENT_COURSE_FORMAT) & was_taken(),
        )
        .groupBy("pidm")
        .agg(F.min(terms.year_of("term_code")).alias("first_course_year"))
    )


def known_by_fall(first_term_col: str) -> Column:
    """Check whether the term in `first_term_col` is no later than the end of the row's census fall."""
    return col(first_term_col) <= terms.census_term(terms.END_OF_FALL)


def with_pathway_evidence(
    persons: DataFrame,
    records: StudentRecords,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Add the person-level columns that `with_pathway_flags` later reads from the cohort rows."""
    persons = persons.join(aggregate_pathway_evidence(records), "pidm", "left")
    return (
        persons.join(get_first_concurrent_course(records), "pidm", "left")
        if options.concurrent_by_course
        else persons
    )


def with_pathway_flags(
    cohort: DataFrame, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add `advantage` and `started_pave` to a cohort that has the columns from `with_pathway_evidence`."""

    def apply_time_scope(condition: Column) -> Column:
        all_years_window = person_year_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            condition
            if options.point_in_time_flags
            else bool_or(condition).over(all_years_window)
        )

    is_concurrent = (
        known_by_fall("first_concurrent_term")
        if options.point_in_time_flags
        else col("declared_concurrent")
    )
    if options.concurrent_by_course:
        is_concurrent |= apply_time_scope(
            col("first_course_year") <= col("census_year")
        )
    is_bridge = apply_time_scope(known_by_fall("first_bridge_term"))
    return cohort.withColumns(
        {"advantage": flag(is_concurrent), "started_pave": flag(is_bridge)}
    )


def _get_declared_concurrent_students(records: StudentRecords) -> DataFrame:
    declarations = records.table(
        "student_codes", _is_concurrent_record() & col("pidm").isNotNull()
    )
    return declarations.select("pidm").distinct()


def concurrent_student_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return everyone who was ever declared a concurrent high-school student."""
    return _get_declared_concurrent_students(StudentRecords(spark, folder)).withColumn(
        "advantage", lit(1)
    )


def concurrent_course_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag concurrent students by declared type, by courses taken in or before one of their cohort years, or both."""
    records = StudentRecords(spark, folder)
    by_type = _get_declared_concurrent_students(records).withColumn("by_type", lit(1))
    by_course = (
        build_cohort(records)
        .join(get_first_concurrent_course(records), "pidm")
        .filter(col("first_course_year") <= col("census_year"))
        .select("pidm")
        .distinct()
        .withColumn("by_course", lit(1))
    )
    return by_type.join(by_course, "pidm", "full").fillna(0, ["by_type", "by_course"])


def bridge_attribute_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort students who had entered the bridge program by one of their census falls."""
    records = StudentRecords(spark, folder)
    return (
        build_cohort(records)
        .join(aggregate_pathway_evidence(records), "pidm")
        .filter(known_by_fall("first_bridge_term"))
        .select("pidm")
        .distinct()
        .withColumn("started_pave", lit(1))
    )
