"""Data quality audits that report source data issues and how the feature rules handle them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    trim,
)

from cohortspark.features import aid, grades
from cohortspark.features.cohort import (
    STUDENT_YEAR,
    build_cohort,
    nullify_missing_code,
    is_degree_seeking,
    with_join_error,
    with_program,
)
from cohortspark.features.demographics import get_first_generation_answers
from cohortspark.features.high_school import clean_school_records
from cohortspark.features.pathways import (
    known_by_fall,
    with_pathway_evidence,
    with_pathway_flags,
)
from cohortspark.functions.codes import first_match
from cohortspark.operators.staging import union_all
from cohortspark.sources.records import StudentRecords

# (table, column, code list) triples; the code list should contain every value of the column.
CODED_COLUMNS = (
    ("aid_awards", "fund_code", "fund"),
    ("aid_awards", "period_code", "term"),
    ("census", "admit_term", "term"),
    ("census", "program_key", "program"),
    ("persons", "natn_code_legal", "nation"),
    ("registrations", "term_code", "term"),
    ("student_codes", "term_code", "term"),
    ("term_gpa", "term_code", "term"),
)


def cohort_exclusion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the census with the cohort: count included students, exclusions by reason and duplicates per year."""
    records = StudentRecords(spark, folder)
    students = (
        records.table("census").groupBy("id", "census_year", "admit_code").count()
    )
    admit_outcome = first_match(
        {"kept": is_degree_seeking(), "not_degree_seeking": ~is_degree_seeking()}
    )
    return (
        with_join_error(students, records)
        .groupBy(
            "census_year",
            coalesce("problem", admit_outcome, lit("no_admit_code")).alias("outcome"),
        )
        .agg(count("*").alias("n_students"), F.sum(col("count") - 1).alias("n_copies"))
    )


def grain_conflict_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting source values that could violate the feature table's grain of one row per student-year."""
    records = StudentRecords(spark, folder)

    def find_conflicts(df: DataFrame, key_cols: list[str], cause: str) -> DataFrame:
        counts = df.groupBy(*key_cols).agg(
            lit(cause).alias("cause"), count("*").alias("n_versions")
        )
        return counts.filter(col("n_versions") > 1)

    answers = (
        get_first_generation_answers(records.table("contacts"))
        .select("pidm", "answer")
        .distinct()
    )
    conflicts = (
        find_conflicts(aid.income_bands(records), STUDENT_YEAR, "income_band")
        .unionByName(
            find_conflicts(aid.aggregate_gift_aid(records), STUDENT_YEAR, "term_start")
        )
        .withColumnRenamed("census_year", "conflict_year")
        .unionByName(
            find_conflicts(answers, ["pidm"], "first_generation"),
            allowMissingColumns=True,
        )
    )
    year_match = col("conflict_year").isNull() | (
        col("conflict_year") == col("census_year")
    )
    return (
        build_cohort(records)
        .join(conflicts, "pidm")
        .filter(year_match)
        .select(*STUDENT_YEAR, "cause", "n_versions")
    )


def unknown_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each code in the source tables that is missing from its code list."""
    records = StudentRecords(spark, folder)

    def count_codes(
        df: DataFrame, table: str, column: str, list_name: str
    ) -> DataFrame:
        label_exprs = (
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"'{list_name}' AS list_name",
        )
        return (
            df.groupBy(column)
            .count()
            .selectExpr(*label_exprs, f"{column} AS code", "count AS n_uses")
        )

    addresses = records.table("persons").select(inline("addresses"))
    validations = records.table("student_codes", col("record_type") == "validation")
    code_counts = [
        count_codes(records.table(table), table, *column_spec)
        for table, *column_spec in CODED_COLUMNS
    ]
    code_counts.append(count_codes(addresses, "persons", "stat_code", "state"))
    code_counts.append(count_codes(validations, "student_codes", "code", "validation"))
    return (
        union_all(code_counts)
        .filter(col("code").isNotNull())
        .join(
            records.broadcast_codes(records.table("code_lists")),
            ["list_name", "code"],
            "left_anti",
        )
        .select("table_name", "column_name", "code", "n_uses")
    )


def school_gpa_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each invalid value in the high-school GPA field, to help justify and maintain the cleaning rules."""
    return (
        clean_school_records(StudentRecords(spark, folder).table("school_records"))
        .filter(col("problem").isNotNull())
        .groupBy("problem", coalesce(trim("gpa"), lit("")).alias("gpa_text"))
        .agg(count("*").alias("n_rows"), count_distinct("pidm").alias("n_persons"))
    )


def level_mismatch_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per program, the returning students whose grades are recorded at a level other than their own."""
    records = StudentRecords(spark, folder)
    return (
        with_program(
            grades.get_returning_without_grades(build_cohort(records), records), records
        )
        .join(grades.aggregate_grade_history(records), "pidm")
        .filter(grades.since_admission())
        .select(
            *STUDENT_YEAR,
            "program",
            nullify_missing_code("levl").alias("levl"),
            "levl_code",
        )
        .distinct()
        .groupBy("program", "levl", "levl_code")
        .agg(
            count("*").alias("n_student_years"),
            count_distinct("pidm").alias("n_students"),
        )
    )


def flag_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find student-years whose pathway flags have no supporting evidence dated up to the census fall.

    These flags leak future data into training; the `point_in_time_flags` option clears exactly these.
    """
    records = StudentRecords(spark, folder)
    unpivot_expr = """stack(2,
        'advantage', advantage, first_concurrent_term,
        'started_pave', started_pave, first_bridge_term
    ) AS (flag, is_set, first_term)"""
    return (
        with_pathway_flags(
            build_cohort(
                records, with_pathway_evidence(records.table("persons"), records)
            )
        )
        .selectExpr(*STUDENT_YEAR, unpivot_expr)
        .filter(
            (col("is_set") == 1)
            & (col("first_term").isNull() | ~known_by_fall("first_term"))
        )
        .drop("is_set")
    )
