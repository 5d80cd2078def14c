"""Streaming aggregations of course load, aid offers and high-school GPAs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, count, size, trunc, when

from cohortspark.features.course_load import was_taken
from cohortspark.features.high_school import clean_school_records, latest_valid_record
from cohortspark.functions import terms
from cohortspark.functions.numbers import (
    HOURS_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    divide_and_round,
)
from cohortspark.sources.records import StudentRecords
from cohortspark.streaming.live_table import LiveTable


def live_velocity(records: StudentRecords) -> LiveTable:
    """Track average credit hours per season attended, by student and level.

    The state holds a sum and a set of seasons, so it grows with the number of seasons rather than the row count.
    """
    key = ["pidm", "levl_code"]
    seasons = collect_set(terms.season_of("term_code"))
    total_hours = F.sum("credit_hr")
    state_df = (
        records.stream("registrations", was_taken())
        .dropna(subset=[*key, "term_code", "credit_hr"])
        .groupBy(*key)
        .agg(
            size(seasons).cast("long").alias("n_seasons"),
            array_max(seasons).alias("last_season"),
            total_hours.cast(HOURS_TOTAL_TYPE).alias("credit_hrs"),
            divide_and_round(total_hours, size(seasons), 2).alias(
                "credit_hour_velocity"
            ),
        )
    )
    return LiveTable("credit_hour_velocity", key, state_df)


def live_monthly_offers(records: StudentRecords) -> LiveTable:
    """Track the count and total amount of fall awards by original offer month and fund type."""
    is_offer = (col("orig_offer_amt") > 0) & col("orig_offer_date").isNotNull()
    state_df = (
        records.stream("aid_awards", is_offer & terms.is_fall("period_code"))
        .join(records.code_list("fund", "fund_code", "ftyp_code"), "fund_code", "left")
        .groupBy(trunc("orig_offer_date", "month").alias("offer_month"), "ftyp_code")
        .agg(
            count("*").alias("n_offers"),
            F.sum("orig_offer_amt").cast(MONEY_TOTAL_TYPE).alias("total_offered"),
        )
    )
    return LiveTable("monthly_aid_offers", ["offer_month", "ftyp_code"], state_df)


def live_school_gpa(records: StudentRecords) -> LiveTable:
    """Track each person's latest valid high-school GPA, with counts of valid and rejected records."""
    reason = when(col("pidm").isNull(), "no_pidm").otherwise(col("problem"))
    raw_df = records.stream("school_records")
    validated_df = clean_school_records(raw_df).withColumn("reason", reason)
    state_df = (
        validated_df.filter(col("pidm").isNotNull())
        .groupBy("pidm")
        .agg(
            latest_valid_record()["gpa"].alias("hs_gpa"),
            F.sum("valid_flag").alias("n_valid"),
            count("reason").alias("n_rejected"),
        )
    )
    rejected_df = validated_df.filter(col("reason").isNotNull()).select(
        *raw_df.columns, "reason"
    )
    return LiveTable("school_gpa", ["pidm"], state_df, rejected_df)


def stream_credit_hour_velocity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update and return the table of each student's average credit hours per season."""
    return live_velocity(StudentRecords(spark, folder)).catch_up(output)


def stream_monthly_aid_offers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update and return the table of fall aid offers by month and fund type, including past months."""
    return live_monthly_offers(StudentRecords(spark, folder)).catch_up(output)


def stream_school_record_intake(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest new high-school records, quarantine invalid ones, and return each person's latest valid GPA."""
    return live_school_gpa(StudentRecords(spark, folder)).catch_up(output)
