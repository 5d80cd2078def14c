"""Course load features: credit hours taken per season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cohortspark.features.cohort import STUDENT_YEAR, build_cohort, nullify_missing_code
from cohortspark.functions import terms
from cohortspark.functions.numbers import (
    divide_and_round,
    from_thousandths,
    to_thousandths,
)
from cohortspark.sources.records import StudentRecords

# Registration statuses that count as a course taken: registered, withdrew failing, withdrew passing.
TAKEN_STATUSES = ("RE", "WF", "WP")


def was_taken() -> Column:
    return col("rsts_code").isin(*TAKEN_STATUSES)


def term_hours(records: StudentRecords) -> DataFrame:
    """Sum the `hours` taken, in thousandths, per person, level and term.

    This removes skew: even a placeholder account that holds a large share of the table reduces to one row per term.
    """
    registrations = records.table("registrations", was_taken())
    return registrations.groupBy("pidm", "levl_code", "term_code").agg(
        F.sum(to_thousandths("credit_hr")).alias("hours")
    )


def _through_census_fall() -> Column:
    return col("term_code") <= terms.census_term(terms.END_OF_FALL)


def _mean_load() -> Column:
    """Return an aggregate for mean credit hours per season, ignoring seasons with null hours."""
    return divide_and_round(from_thousandths(F.sum("hours")), count("hours"), 2).alias(
        "credit_hour_velocity"
    )


def aggregate_season_hours(cohort: DataFrame, records: StudentRecords) -> DataFrame:
    """Sum `hours` at the student's census level per student-year and season, through the census fall.

    The grouping keys include the join keys, so the aggregation reuses the join's partitioning.
    """
    return (
        cohort.select(*STUDENT_YEAR, nullify_missing_code("levl").alias("levl_code"))
        .join(term_hours(records), ["pidm", "levl_code"])
        .filter(_through_census_fall())
        .groupBy(
            *STUDENT_YEAR, "levl_code", terms.season_of("term_code").alias("season")
        )
        .agg(F.sum("hours").alias("hours"))
    )


def with_velocity(cohort: DataFrame, hours: DataFrame) -> DataFrame:
    """Add `credit_hour_velocity` from the output of `term_hours`, preserving partitioning by person."""
    is_included = (
        col("levl_code") == nullify_missing_code("levl")
    ) & _through_census_fall()
    return (
        cohort.join(hours, "pidm", "left")
        .groupBy(*cohort.columns, when(is_included, terms.season_of("term_code")))
        .agg(F.sum(when(is_included, col("hours"))).alias("hours"))
        .groupBy(*cohort.columns)
        .agg(_mean_load())
    )


def season_credit_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort student's credit hours for every season up to and including the census fall."""
    records = StudentRecords(spark, folder)
    credit_hrs = from_thousandths(col("hours")).alias("credit_hrs")
    return aggregate_season_hours(build_cohort(records), records).select(
        *STUDENT_YEAR, "season", credit_hrs
    )


def credit_hour_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort student's average credit hours per season, up to and including the census fall."""
    records = StudentRecords(spark, folder)
    season_hours = aggregate_season_hours(build_cohort(records), records)
    return (
        season_hours.groupBy(*STUDENT_YEAR, "levl_code")
        .agg(_mean_load())
        .drop("levl_code")
    )
