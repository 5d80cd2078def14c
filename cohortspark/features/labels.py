"""The retention label: whether a student returned the next fall or graduated before it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, month

from cohortspark.features.cohort import STUDENT_YEAR, build_cohort, person_year_window
from cohortspark.features.enrolment import get_next_fall_registrations
from cohortspark.functions.codes import flag
from cohortspark.functions.dates import timestamp_ntz_literal
from cohortspark.settings import CURRENT_LABELS, FIRST_STUDY_YEAR, LabelPolicy
from cohortspark.sources.records import StudentRecords

# Federal reporting closes the academic year on August 31.
LAST_MONTH_OF_YEAR = 8
EARLIEST_GRADUATION = datetime(FIRST_STUDY_YEAR, LAST_MONTH_OF_YEAR, 31)

# Status code prefix for awarded degrees and certificates.
AWARDED_PREFIX = "A"


def get_graduations(
    records: StudentRecords, since: datetime = EARLIEST_GRADUATION
) -> DataFrame:
    """Return the person and census year that each awarded degree or certificate is attributed to."""
    grad_date = col("grad_date")
    census_year = F.year(grad_date) - flag(month(grad_date) <= LAST_MONTH_OF_YEAR)
    is_awarded = col("degs_code").startswith(AWARDED_PREFIX) & (
        grad_date >= timestamp_ntz_literal(since)
    )
    awards = records.table("degree_records", col("pidm").isNotNull() & is_awarded)
    return awards.select("pidm", census_year.alias("census_year"))


def get_recorded_outcomes(records: StudentRecords, labels: LabelPolicy) -> DataFrame:
    """Return the student-years with a graduation or a next-fall registration, flagged as `on_record`."""
    boundary_year = lit(labels.boundary_year).alias("census_year")
    registrations = get_next_fall_registrations(records, labels).select(
        "pidm", boundary_year
    )
    return (
        get_graduations(records)
        .union(registrations)
        .groupBy(*STUDENT_YEAR)
        .agg(lit(True).alias("on_record"))
    )


def with_came_back(cohort: DataFrame, labels: LabelPolicy) -> DataFrame:
    """Add `came_back`. `cohort` must contain every student-year exactly once, as `lead` reads the next row."""
    year = col("census_year")
    in_next_cohort = lead(year).over(person_year_window()) - 1 == year
    return cohort.withColumn(
        "came_back", (year < labels.boundary_year) & in_next_cohort
    )


def retained(labels: LabelPolicy) -> Column:
    """Derive the retention label from `came_back` and `on_record`.

    Before the boundary year, returning means appearing in the next cohort. In the boundary year it means being
    registered for the next fall. Later years have no outcome yet and are labelled 0.
    """
    return flag(
        (col("census_year") <= labels.boundary_year)
        & (col("came_back") | col("on_record"))
    )


def with_label(
    cohort: DataFrame, records: StudentRecords, labels: LabelPolicy = CURRENT_LABELS
) -> DataFrame:
    """Add `retained` to all rows of the cohort."""
    joined = with_came_back(cohort, labels).join(
        get_recorded_outcomes(records, labels), STUDENT_YEAR, "left"
    )
    return joined.withColumn("retained", retained(labels))


def graduation_cohort_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct student-years for which an awarded degree or certificate counts as retention."""
    return get_graduations(StudentRecords(spark, folder)).distinct()


def retention_label(
    spark: SparkSession, folder: str, labels: LabelPolicy = CURRENT_LABELS
) -> DataFrame:
    """Label each cohort student-year with `retained`: 1 if the student returned or graduated, else 0."""
    records = StudentRecords(spark, folder)
    return with_label(build_cohort(records), records, labels).select(
        *STUDENT_YEAR, "retained"
    )
