"""Streaming aggregations of enrolment status and fall sign-ups, from the status log and sign-up checks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, make_date

from cohortspark.features.enrolment import (
    PERSON_TERM,
    is_latest_status_enrolled,
    get_registration_state,
    to_yn_flag,
)
from cohortspark.functions import terms
from cohortspark.functions.codes import first_match
from cohortspark.settings import (
    CURRENT_LABELS,
    FIRST_STUDY_YEAR,
    SIGN_UP_DEADLINE,
    LabelPolicy,
)
from cohortspark.sources.records import StudentRecords
from cohortspark.streaming.live_table import LiveTable

STATUS_KEY = [*PERSON_TERM, "test_kind"]


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows, regardless of how far apart they arrive.

    Streaming deduplication shuffles all duplicates of a row to one task, so deduplicate each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def live_enrolment(records: StudentRecords) -> LiveTable:
    """Track the latest status per person, term and test kind, with counts of all and late-recorded changes."""
    rejection_rules = {
        f"no_{name}": col(name).isNull()
        for name in (*STATUS_KEY, "effective_date", "enrolled")
    }
    rejection_rules["unknown_status"] = ~col("enrolled").isin("Y", "N")
    log_df = records.stream("enrolment_status").withColumn(
        "reason", first_match(rejection_rules)
    )
    is_late = col("recorded_at") > col("effective_date") + expr("INTERVAL 24 HOURS")
    state_df = (
        _deduplicate_stream(log_df.filter(col("reason").isNull()).drop("reason"))
        .groupBy(*STATUS_KEY)
        .agg(
            to_yn_flag(is_latest_status_enrolled(lit(True))).alias("enrolled"),
            F.max("effective_date").alias("effective_date"),
            count("*").alias("n_changes"),
            count_if(is_late).alias("n_late"),
        )
    )
    return LiveTable(
        "enrolment_state",
        STATUS_KEY,
        state_df,
        log_df.filter(col("reason").isNotNull()),
    )


def live_sign_ups(
    records: StudentRecords, labels: LabelPolicy = CURRENT_LABELS
) -> LiveTable:
    """Track who is signed up for each fall term as of that year's spring deadline."""
    year = terms.year_of("term_code")
    is_tracked_term = year.between(
        FIRST_STUDY_YEAR + 1, labels.coming_year
    ) & terms.is_fall("term_code")
    deadline = make_date(year, *map(lit, SIGN_UP_DEADLINE)).cast("timestamp_ntz")
    state_df = get_registration_state(
        records, is_tracked_term, deadline, streaming=True
    )
    return LiveTable("sign_ups", PERSON_TERM, state_df, present="signed_up")


def stream_enrolment_state(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update and return the table of enrolment status per student and term."""
    return live_enrolment(StudentRecords(spark, folder)).catch_up(output)


def stream_registered_ahead(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    labels: LabelPolicy = CURRENT_LABELS,
) -> DataFrame:
    """Update and return the table of students signed up for each coming fall. Later records can remove a student."""
    return live_sign_ups(StudentRecords(spark, folder), labels).catch_up(output)
