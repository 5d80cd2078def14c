"""Tests that streaming tables match their SQL definitions regardless of arrival order or interruptions."""

from __future__ import annotations

import random

import pytest

from cohortspark.catalog import QUERIES
from cohortspark.definitions import build_sql_definition
from cohortspark.sources.records import StudentRecords
from cohortspark.sources.stored import StoredTable
from cohortspark.streaming.enrolment import (
    live_sign_ups,
    stream_enrolment_state,
    stream_registered_ahead,
)
from cohortspark.streaming.features import live_school_gpa, stream_school_record_intake
from tests.campus import append_to_extract, generate_messy_tables, write_campus
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    stopped_before_publishing,
)

INPUTS = {
    "stream_credit_hour_velocity": ["registrations"],
    "stream_enrolment_state": ["enrolment_status"],
    "stream_monthly_aid_offers": ["aid_awards"],
    "stream_registered_ahead": ["student_codes", "enrolment_status"],
    "stream_school_record_intake": ["school_records"],
}


@pytest.mark.parametrize("name", INPUTS)
def test_shuffled_batches_match_sql_definition_after_restart(spark, tmp_path, name):
    tables = generate_messy_tables(seed=2)
    source = write_campus(tmp_path / "in", code_lists=tables["code_lists"])
    output = str(tmp_path / "out")
    for table in INPUTS[name]:
        random.Random(0).shuffle(tables[table])

    def ingest_batch(batch_index: int):
        for table in INPUTS[name]:
            append_to_extract(source, table, tables[table][batch_index::3])
        return QUERIES[name](spark, source, output)

    assert_same_table(ingest_batch(0), run_sql(build_sql_definition(name), source))
    with stopped_before_publishing("changes"):
        ingest_batch(1)
    assert_same_table(ingest_batch(2), run_sql(build_sql_definition(name), source))


def test_students_are_added_to_and_removed_from_sign_ups(spark, tmp_path):
    source = write_campus(tmp_path / "in")
    output = str(tmp_path / "out")
    events = [
        ("enrolment_status", (1, "202430", "plain", "2024-03-01", "Y"), []),
        ("student_codes", (1, "validation", "202430", "OK"), [(1, "202430")]),
        ("enrolment_status", (1, "202430", "flagged", "2024-05-21", "Y"), []),
    ]
    for table, row, expected in events:
        append_to_extract(source, table, [row])
        assert (
            collect_sorted_rows(stream_registered_ahead(spark, source, output))
            == expected
        )
        assert (
            collect_sorted_rows(
                live_sign_ups(StudentRecords(spark, source)).table(output).read()
            )
            == expected
        )


@pytest.mark.parametrize("name", INPUTS)
def test_rejects_missing_source_or_loaded_tables(spark, tmp_path, name):
    append_to_extract(tmp_path, "code_lists", [])
    with pytest.raises(FileNotFoundError, match=INPUTS[name][0]):
        QUERIES[name](spark, str(tmp_path))
    StoredTable(spark, tmp_path, INPUTS[name][0]).publish(spark.range(1))
    with pytest.raises(ValueError, match="holds loaded tables"):
        QUERIES[name](spark, str(tmp_path))


def test_invalid_status_rows_are_quarantined_once(spark, tmp_path):
    rows = [
        (None, "202430", "plain", "2024-03-01", "Y"),
        (1, "202430", "plain", "2024-03-01", "y"),
        (1, "", "plain"),
    ]
    source = write_campus(tmp_path / "in", enrolment_status=rows)
    output = str(tmp_path / "out")
    for _ in range(2):
        assert stream_enrolment_state(spark, source, output).count() == 0
    reasons = collect_sorted_rows(
        spark.read.parquet(f"{output}/enrolment_state_quarantine"), "reason"
    )
    assert reasons == [("no_pidm",), ("no_term_code",), ("unknown_status",)]


def test_rejected_school_records_are_quarantined_without_overwriting_valid_gpa(
    spark, tmp_path
):
    records = [
        (1, "3.2", None, None, "2020-01-01"),
        (1, "91"),
        (1, "3.0", "10000A"),
        (None, "3.5"),
    ]
    source = write_campus(tmp_path / "in", school_records=records)
    output = str(tmp_path / "out")
    assert collect_sorted_rows(stream_school_record_intake(spark, source, output)) == [
        (1, 3.2, 1, 2)
    ]
    rejected = collect_sorted_rows(
        spark.read.parquet(f"{output}/school_gpa_quarantine"), "gpa", "reason"
    )
    assert rejected == [("3.0", "ged_score"), ("3.5", "no_pidm"), ("91", "too_high")]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    (tmp_path / "school_records.parquet").mkdir()
    stream = live_school_gpa(StudentRecords(spark, tmp_path))
    output = str(tmp_path / "out")
    assert stream.catch_up(output).count() == 0
    with stream.running(output, every="200 milliseconds") as queries:
        append_to_extract(tmp_path, "school_records", [(1, "3.2")])
        queries[0].processAllAvailable()
    assert collect_sorted_rows(stream.table(output).read()) == [(1, 3.2, 1, 0)]
    assert not spark.streams.active
