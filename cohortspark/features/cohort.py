"""Cohort definition: the degree-seeking students at each fall census."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from cohortspark.functions import terms
from cohortspark.operators.lookup import lookup_one
from cohortspark.settings import CURRENT_LABELS, FIRST_STUDY_YEAR, LabelPolicy
from cohortspark.sources.records import StudentRecords

STUDENT_YEAR = ["pidm", "census_year"]

# Admit codes of concurrent, dual-enrolment and non-degree students.
NON_DEGREE_ADMIT_CODES = ("C", "DE", "N")

# Sentinel value for a missing code in the census.
MISSING_CODE = "NA"

ENTERING = "Entering"
RETURNING = "Returning"

# Target on-disk census size per task. Sorting the rows for deduplication takes about 100x this much memory.
CENSUS_BYTES_PER_TASK = 1024**2


def is_degree_seeking() -> Column:
    """Match degree-seeking admit codes. A null code evaluates to null, so filters drop the row."""
    return ~col("admit_code").isin(*NON_DEGREE_ADMIT_CODES)


def nullify_missing_code(column: str) -> Column:
    return nullif(column, lit(MISSING_CODE))


def in_study_years(labels: LabelPolicy = CURRENT_LABELS) -> Column:
    """Check whether the census year is both complete and labelled."""
    return col("census_year").between(FIRST_STUDY_YEAR, labels.boundary_year)


def get_census_fall_terms(records: StudentRecords) -> DataFrame:
    """Return `census_year`, `fall_start` and `aidy_code` for each main fall term on the calendar."""
    return (
        records.code_list("term", "code", "start_date")
        .select(
            terms.year_of_main_fall("code").alias("census_year"),
            col("start_date").alias("fall_start"),
        )
        .filter("census_year IS NOT NULL")
        .withColumn("aidy_code", terms.aid_year("census_year"))
    )


def _get_degree_seeking_students(records: StudentRecords) -> DataFrame:
    """Return the census rows of degree-seeking students, deduplicated by `id` and `census_year`.

    A large census is repartitioned by `id` in proportion to its size. The join to persons reuses that partitioning.
    """
    spark = records.spark
    census = records.table("census", is_degree_seeking() & (col("admit_code") != ""))
    n_partitions = math.ceil(records.size_in_bytes("census") / CENSUS_BYTES_PER_TASK)
    if n_partitions > spark.sparkContext.defaultParallelism:
        # A join uses the larger partition count of its two sides, so going below the session's would add a shuffle.
        census = census.repartition(
            max(n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))), "id"
        )
    return census.dropDuplicates(["id", "census_year"])


def build_cohort(
    records: StudentRecords, persons: DataFrame | None = None
) -> DataFrame:
    """Build one row per degree-seeking student and fall on the calendar, with census, calendar and person columns.

    Adds `entering`. Census codes keep their raw values, including NA. Pass `persons` to include extra
    person-level columns, which is cheaper than joining them to every student-year afterwards.
    """
    admitted_this_fall = terms.season_of("admit_term") == terms.census_term(terms.FALL)
    return (
        _get_degree_seeking_students(records)
        .join(get_census_fall_terms(records), "census_year")
        .join(records.table("persons") if persons is None else persons, "id")
        .withColumn("entering", when(admitted_this_fall, ENTERING).otherwise(RETURNING))
    )


def person_year_window() -> WindowSpec:
    """Return a per-person window ordered by census year. Using both IDs lets it reuse a partitioning by either."""
    return Window.partitionBy("id", "pidm").orderBy("census_year")


def with_program(cohort: DataFrame, records: StudentRecords) -> DataFrame:
    """Add `program` by looking up the major for the census program key. An ambiguous key fails the query."""
    majors = records.code_list("program", "program_key", "descr").withColumnRenamed(
        "descr", "program"
    )
    return lookup_one(cohort, majors, "program_key", "program")


def with_join_error(census: DataFrame, records: StudentRecords) -> DataFrame:
    """Add `pidm` and `problem`, an error code for rows with no matching person or fall term (otherwise null)."""
    join_error = when(col("pidm").isNull(), "unknown_id").when(
        col("aidy_code").isNull(), "no_fall_term"
    )
    return (
        census.join(
            records.table("persons").groupBy("id").agg(F.min("pidm").alias("pidm")),
            "id",
            "left",
        )
        .join(get_census_fall_terms(records), "census_year", "left")
        .select(*census.columns, "pidm", join_error.alias("problem"))
    )


def cohort_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base table for features: each fall's degree-seeking students with program, aid year and status."""
    records = StudentRecords(spark, folder)
    return with_program(build_cohort(records), records).select(
        *STUDENT_YEAR,
        "id",
        "entering",
        "aidy_code",
        "program",
        "fall_start",
        *[
            nullify_missing_code(name).alias(name)
            for name in ("levl", "campus", "admit_code")
        ],
        "classification",
        "admit_term",
        "credit_hrs",
    )
