"""Student housing features for the census fall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortspark.features.cohort import STUDENT_YEAR, build_cohort
from cohortspark.functions import terms
from cohortspark.operators.history import latest_record
from cohortspark.sources.records import StudentRecords

COMMUTER_CODE = "CM"
RESIDENTIAL_CAMPUS = "1"


def get_fall_dorm_assignments(records: StudentRecords) -> DataFrame:
    """Return each person's latest `dorm_code` for the main fall term of each `census_year`."""
    latest_assignment = latest_record(
        col("code").isNotNull(), given=col("activity_date"), code=col("code")
    )
    return (
        records.table(
            "student_codes",
            (col("record_type") == "dorm") & col("term_code").endswith(terms.MAIN_FALL),
        )
        .withColumn("census_year", terms.year_of_main_fall("term_code"))
        .groupBy(*STUDENT_YEAR)
        .agg(latest_assignment["code"].alias("dorm_code"))
    )


def residency() -> Column:
    """Derive residency from `dorm_code`, then `campus`. Any non-residential campus code, including NA, means online."""
    dorm = col("dorm_code")
    return (
        when(dorm != COMMUTER_CODE, "Dorm")
        .when(col("campus") != RESIDENTIAL_CAMPUS, "Online")
        .when(dorm == COMMUTER_CODE, "Commuter")
    )


def housing_residency(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each cohort student-year as dorm, online or commuter."""
    records = StudentRecords(spark, folder)
    cohort_with_dorms = build_cohort(records).join(
        get_fall_dorm_assignments(records), STUDENT_YEAR, "left"
    )
    return cohort_with_dorms.select(
        *STUDENT_YEAR, "dorm_code", residency().alias("residency")
    )
