"""Point-in-time enrolment status, derived from the status change log.

The log tracks two enrolment tests per person and term, `plain` and `flagged`. A student is validly enrolled when
`plain` is Y and `flagged` is N.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from cohortspark.functions import dates, terms
from cohortspark.settings import CURRENT_LABELS, LabelPolicy
from cohortspark.sources.records import StudentRecords

PERSON_TERM = ["pidm", "term_code"]

PLAIN_TEST = "plain"
FLAGGED_TEST = "flagged"


def is_latest_status_enrolled(condition: Column) -> Column:
    """Aggregate: whether the latest dated change matching `condition` is Y. False on a tie or if none match."""

    def latest_change_date(status: str) -> Column:
        return F.max(
            when(condition & (col("enrolled") == status), col("effective_date"))
        )

    latest_enrolled_date = latest_change_date("Y")
    return coalesce(
        latest_enrolled_date > latest_change_date("N"), latest_enrolled_date.isNotNull()
    )


def enrolled_at(test_kind: str, as_of: Column) -> Column:
    """Aggregate over the log rows of a person and term: whether the `test_kind` status was Y at `as_of`."""
    return is_latest_status_enrolled(
        (col("test_kind") == test_kind) & (col("effective_date") <= as_of)
    )


def to_yn_flag(condition: Column) -> Column:
    return when(condition, "Y").otherwise("N")


def get_registration_state(
    records: StudentRecords, term_filter: Column, as_of: Column, streaming: bool = False
) -> DataFrame:
    """Return `signed_up` per person and term: the student passed validation and was validly enrolled at `as_of`.

    A validation passes if its code is listed as both active and valid. Validations and status changes are unioned
    and aggregated instead of joined, so they can be streams and arrive in any order.
    """
    read = records.stream if streaming else records.table
    row_filter = col("pidm").isNotNull() & term_filter
    validation_codes = records.code_list(
        "validation", "code", "active_ind", "valid_status"
    )
    passed_validations = (
        read("student_codes", row_filter & (col("record_type") == "validation"))
        .join(
            validation_codes.filter("active_ind = 'Y' AND valid_status = 'Y'"),
            "code",
            "left_semi",
        )
        .select(*PERSON_TERM, lit(True).alias("passed"))
    )
    signed_up = (
        (count("passed") > 0)
        & enrolled_at(PLAIN_TEST, as_of)
        & ~enrolled_at(FLAGGED_TEST, as_of)
    )
    return (
        passed_validations.unionByName(
            read("enrolment_status", row_filter), allowMissingColumns=True
        )
        .groupBy(*PERSON_TERM)
        .agg(signed_up.alias("signed_up"))
    )


def get_next_fall_registrations(
    records: StudentRecords, labels: LabelPolicy
) -> DataFrame:
    """The persons and terms validly signed up for the fall after the boundary year."""
    is_next_fall = col("term_code").startswith(f"{labels.coming_year}{terms.FALL}")
    state = get_registration_state(
        records, is_next_fall, dates.timestamp_ntz_literal(labels.as_of)
    )
    return state.filter("signed_up").select(*PERSON_TERM)


def registered_ahead(
    spark: SparkSession, folder: str, labels: LabelPolicy = CURRENT_LABELS
) -> DataFrame:
    """Return students validly registered for next fall, who count as retained until its census is available."""
    return get_next_fall_registrations(StudentRecords(spark, folder), labels)


def enrolment_at_term_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's enrolment status 90 days before each term and at its start."""
    records = StudentRecords(spark, folder)
    start = col("start_date")
    statuses = {
        "plain_90_days_before": enrolled_at(
            PLAIN_TEST, start - expr("INTERVAL 90 DAYS")
        ),
        "plain_at_start": enrolled_at(PLAIN_TEST, start),
        "flagged_at_start": enrolled_at(FLAGGED_TEST, start),
    }
    return (
        records.table("enrolment_status")
        .filter(col("pidm").isNotNull())
        .join(
            records.code_list("term", "term_code", "start_date").filter(
                start.isNotNull()
            ),
            "term_code",
        )
        .groupBy(*PERSON_TERM)
        .agg(*[to_yn_flag(status).alias(name) for name, status in statuses.items()])
    )
