"""High-school features. The source GPA field is free text that also holds GED scores and percentages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    month,
    raise_error,
    trim,
    when,
    year,
)

from cohortspark.functions.codes import first_match, flag
from cohortspark.functions.numbers import parse_number
from cohortspark.operators.history import latest_record
from cohortspark.sources.records import StudentRecords

# School code for the GED test, which is scored on a different scale from a GPA.
GED_SCHOOL = "10000A"

# The valid range is wide because the field holds both weighted and unweighted GPAs.
MIN_VALID_GPA = 0.5
MAX_VALID_GPA = 6.0

MISSING_GPA_MARKER = "---"


def clean_school_records(school_records: DataFrame, strict: bool = False) -> DataFrame:
    """Add `gpa_value`, three 0/1 flags and `problem`, the reason a GPA is unusable (null for a valid GPA).

    Supports batch and streaming DataFrames. With `strict`, the query fails on text that is neither a number nor
    a known placeholder.
    """
    gpa_text = trim("gpa")
    school_code = col("sbgi_code")
    gpa_value = col("gpa_value")
    is_ged = school_code.eqNullSafe(GED_SCHOOL)
    parsed_gpa = parse_number(col("gpa"))
    if strict:
        error_message = concat(lit("Unreadable high-school GPA: "), gpa_text)
        parsed_gpa = coalesce(
            parsed_gpa,
            when(~gpa_text.isin("", MISSING_GPA_MARKER), raise_error(error_message)),
        )
    is_in_range = gpa_value.between(MIN_VALID_GPA, MAX_VALID_GPA)
    validation_rules = {
        "ged_score": is_ged,
        "blank": gpa_text.isNull() | (gpa_text == ""),
        "dashes": gpa_text == MISSING_GPA_MARKER,
        "not_a_number": gpa_value.isNull(),
        "too_low": gpa_value < MIN_VALID_GPA,
        "too_high": gpa_value > MAX_VALID_GPA,
    }
    return school_records.withColumn(
        "gpa_value", when(~is_ged, parsed_gpa)
    ).withColumns(
        {
            "ged_flag": flag(is_ged),
            "valid_flag": flag(is_in_range),
            "invalid_gpa_flag": flag(~is_in_range & school_code.isNotNull()),
            "problem": first_match(validation_rules),
        }
    )


def latest_valid_record() -> Column:
    """Aggregate over cleaned records: the latest record with a valid GPA, with fields `gpa` and `graduated`.

    A null activity date sorts as the latest. Ties are broken by higher GPA, then by later graduation date.
    """
    return latest_record(
        col("valid_flag") == 1,
        undated=col("activity_date").isNull(),
        changed=col("activity_date"),
        gpa=col("gpa_value"),
        graduated=col("graduation_date"),
    )


def aggregate_high_school_by_person(
    school_records: DataFrame, strict: bool = False
) -> DataFrame:
    """Aggregate to one row per person: latest valid GPA, its graduation month and year, GED and invalid-GPA flags."""
    latest_valid = latest_valid_record()
    return (
        clean_school_records(school_records.filter(col("pidm").isNotNull()), strict)
        .groupBy("pidm")
        .agg(
            latest_valid["gpa"].alias("hs_gpa"),
            month(latest_valid["graduated"]).alias("high_school_grad_month"),
            year(latest_valid["graduated"]).alias("high_school_grad_year"),
            F.max("ged_flag").alias("has_ged"),
            F.max("invalid_gpa_flag").alias("had_invalid_gpa"),
        )
    )


def school_gpa_cleansing(spark: SparkSession, folder: str) -> DataFrame:
    """Return every high-school record with its parsed GPA, flagging GED scores and out-of-range values."""
    return clean_school_records(
        StudentRecords(spark, folder).table("school_records")
    ).select(
        "pidm",
        "activity_date",
        "gpa_value",
        "ged_flag",
        "valid_flag",
        "invalid_gpa_flag",
        month("graduation_date").alias("high_school_grad_month"),
        year("graduation_date").alias("high_school_grad_year"),
    )


def high_school_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's latest valid high-school GPA, and whether any record was a GED or out of range."""
    return aggregate_high_school_by_person(
        StudentRecords(spark, folder).table("school_records")
    )
