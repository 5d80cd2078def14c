"""Institutional retention reports: by year and program, by entering class and by family income."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    grouping_id,
    lit,
    sequence,
    when,
)

from cohortspark.features import aid
from cohortspark.features.cohort import (
    ENTERING,
    STUDENT_YEAR,
    build_cohort,
    in_study_years,
    nullify_missing_code,
    with_program,
)
from cohortspark.features.labels import get_graduations, with_label
from cohortspark.settings import CURRENT_LABELS, FIRST_STUDY_YEAR, LabelPolicy
from cohortspark.sources.records import StudentRecords

DRILL_DOWN_COLUMNS = ("census_year", "entering", "levl", "program")
FOLLOW_UP_YEARS = 6


def labelled_cohort(
    records: StudentRecords, labels: LabelPolicy = CURRENT_LABELS
) -> DataFrame:
    """Return the cohort rows for years with a known outcome, with the `retained` label added."""
    return with_label(build_cohort(records), records, labels).filter(
        in_study_years(labels)
    )


def retention_rate_rollup(
    spark: SparkSession, folder: str, labels: LabelPolicy = CURRENT_LABELS
) -> DataFrame:
    """Roll up fall-to-fall retention by year, entering status, level and program, including a grand total.

    `depth` is the number of grouping columns, which distinguishes a subtotal from a group with a null key.
    """
    records = StudentRecords(spark, folder)
    base_counts = (
        with_program(labelled_cohort(records, labels), records)
        .withColumn("levl", nullify_missing_code("levl"))
        .groupBy(*DRILL_DOWN_COLUMNS)
        .agg(count("*").alias("students"), F.sum("retained").alias("stayed"))
    )
    totals = base_counts.rollup(*DRILL_DOWN_COLUMNS).agg(
        (len(DRILL_DOWN_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        F.sum("students").alias("n_students"),
        F.sum("stayed").alias("n_retained"),
        (F.sum("stayed") / F.sum("students")).alias("retention_rate"),
    )
    return totals.select(
        "depth", *DRILL_DOWN_COLUMNS, "n_students", "n_retained", "retention_rate"
    )


def entering_class_outcomes(
    spark: SparkSession, folder: str, labels: LabelPolicy = CURRENT_LABELS
) -> DataFrame:
    """Count graduated, still enrolled and unenrolled students per entering class, one to six years after entry."""
    records = StudentRecords(spark, folder)
    status = col("entering")

    def collect_years(condition: Column) -> Column:
        return collect_set(when(condition, col("census_year")))

    # Aggregate each person to three sets of years, each bounded by the length of the study period.
    timelines = (
        build_cohort(records)
        .select(*STUDENT_YEAR, "entering")
        .unionByName(get_graduations(records), allowMissingColumns=True)
        .filter(col("census_year").between(FIRST_STUDY_YEAR, labels.coming_year))
        .groupBy("pidm")
        .agg(
            collect_years(status == ENTERING).alias("entered"),
            collect_years(status.isNotNull()).alias("enrolled"),
            collect_years(status.isNull()).alias("graduated"),
        )
    )
    target_year = col("class_year") + col("years_after")
    has_graduated = exists(
        "graduated", lambda year: (year >= col("class_year")) & (year < target_year)
    )
    is_enrolled = array_contains("enrolled", target_year)
    return (
        timelines.withColumn("class_year", explode("entered"))
        .withColumn("years_after", explode(sequence(lit(1), lit(FOLLOW_UP_YEARS))))
        .filter(target_year <= labels.coming_year)
        .groupBy("class_year", "years_after")
        .agg(
            count("*").alias("n_entered"),
            count_if(has_graduated).alias("n_graduated"),
            count_if(~has_graduated & is_enrolled).alias("n_enrolled"),
            count_if(~has_graduated & ~is_enrolled).alias("n_away"),
        )
    )


def aid_by_income_band(
    spark: SparkSession, folder: str, labels: LabelPolicy = CURRENT_LABELS
) -> DataFrame:
    """Aggregate loans, gift aid, Pell grants and retention by year and family income band.

    Student-years with multiple bands are counted once as Conflicting, and those with no band as Unknown.
    """
    records = StudentRecords(spark, folder)
    resolved_band = when(count(aid.INCOME_BAND) > 1, "Conflicting").otherwise(
        F.max(aid.INCOME_BAND)
    )
    bands = (
        aid.income_bands(records)
        .groupBy(*STUDENT_YEAR)
        .agg(resolved_band.alias("band"))
    )
    gift_aid = (
        aid.aggregate_gift_aid(records)
        .groupBy(*STUDENT_YEAR)
        .agg(F.sum(aid.GIFT_TOTAL).alias(aid.GIFT_TOTAL))
    )

    def sum_amount(column: str) -> Column:
        return coalesce(F.sum(column), lit(0)).cast("decimal(28,2)")

    return (
        labelled_cohort(records, labels)
        .join(bands, STUDENT_YEAR, "left")
        .join(gift_aid, STUDENT_YEAR, "left")
        .join(aid.aggregate_loans_and_pell(records), STUDENT_YEAR, "left")
        .groupBy("census_year", coalesce("band", lit("Unknown")).alias("income_band"))
        .agg(
            count("*").alias("n_students"),
            count_if(col("pell_grant_recipient") == 1).alias("n_pell"),
            count(aid.LOAN_TOTAL).alias("n_borrowers"),
            F.sum("retained").alias("n_retained"),
            sum_amount(aid.LOAN_TOTAL).alias("loan_total"),
            sum_amount(aid.GIFT_TOTAL).alias("gift_total"),
        )
    )
