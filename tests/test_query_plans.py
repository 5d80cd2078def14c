"""Tests for the physical plan properties that determine whether queries scale to large data."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from cohortspark.catalog import QUERIES
from cohortspark.sources.records import StudentRecords
from tests.support import LARGE_SCALE_SETTINGS, collect_sorted_rows, spark_settings

FEATURE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith("cohortspark.features")
]


def explain_query(spark, source: str, query_name: str) -> str:
    with spark_settings(spark, LARGE_SCALE_SETTINGS), redirect_stdout(
        StringIO()
    ) as stdout:
        QUERIES[query_name](spark, source).explain("formatted")
    return stdout.getvalue()


@pytest.fixture(scope="module")
def assembly_plan(spark, messy_campus) -> str:
    return explain_query(spark, messy_campus, "student_year_features")


@pytest.mark.parametrize("name", FEATURE_QUERIES)
def test_feature_queries_avoid_non_equi_joins_single_partitions_and_python_udfs(
    spark, messy_campus, name
):
    plan = explain_query(spark, messy_campus, name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(assembly_plan):
    pushed_filters = " ".join(re.findall("PushedFilters: .*", assembly_plan))
    for predicate in (
        "In(rsts_code",
        "In(gpa_type_ind",
        "EqualTo(record_type,dorm)",
        "StartsWith(term_code,20253)",
    ):
        assert predicate in pushed_filters
    assert not re.search("ReadSchema: .*(notes|crn|recorded_at)", assembly_plan)


def test_largest_tables_are_scanned_once(assembly_plan):
    scanned_tables = re.findall(r"Location: .*/(\w+)\.parquet", assembly_plan)
    for name in (
        "registrations",
        "term_gpa",
        "enrolment_status",
        "census",
        "aid_awards",
    ):
        assert scanned_tables.count(name) == 1


def test_lookup_tables_are_broadcast_only_within_size_limit(
    spark, messy_campus, assembly_plan, monkeypatch
):
    assert "BroadcastHashJoin" in assembly_plan
    monkeypatch.setattr("cohortspark.sources.records.BROADCAST_LIMIT_BYTES", 100)
    assert "Broadcast" not in explain_query(
        spark, messy_campus, "student_year_features"
    )


def test_assembly_partition_count_scales_with_input_size_without_changing_results(
    spark, messy_campus, monkeypatch
):
    expected = collect_sorted_rows(
        QUERIES["student_year_features"](spark, messy_campus)
    )
    n_partitions = spark.sparkContext.defaultParallelism + 9
    bytes_per_task = StudentRecords(spark, messy_campus).size_in_bytes() / (
        n_partitions - 0.5
    )
    monkeypatch.setattr(
        "cohortspark.features.assembly.EXTRACT_BYTES_PER_TASK", bytes_per_task
    )
    assert (
        collect_sorted_rows(QUERIES["student_year_features"](spark, messy_campus))
        == expected
    )
    plan = explain_query(spark, messy_campus, "student_year_features")
    assert re.search(
        rf"hashpartitioning\(pidm#\d+L, {n_partitions}\), REPARTITION_BY_NUM", plan
    )
    assert re.search(
        rf"hashpartitioning\(pidm#\d+L, census_year#\d+, {n_partitions}\), ENSURE_REQUIREMENTS",
        plan,
    )


def test_larger_census_is_shuffled_once_into_more_partitions_without_changing_cohort(
    spark, messy_campus, monkeypatch
):
    expected = collect_sorted_rows(QUERIES["cohort_snapshot"](spark, messy_campus))
    n_partitions = spark.sparkContext.defaultParallelism + 9
    bytes_per_task = StudentRecords(spark, messy_campus).size_in_bytes("census") / (
        n_partitions - 0.5
    )
    monkeypatch.setattr(
        "cohortspark.features.cohort.CENSUS_BYTES_PER_TASK", bytes_per_task
    )
    assert (
        collect_sorted_rows(QUERIES["cohort_snapshot"](spark, messy_campus)) == expected
    )
    plan = explain_query(spark, messy_campus, "student_year_features")
    student_id_shuffles = re.findall(r"hashpartitioning\(id#\d+, (.*)\), (\w+)", plan)
    assert student_id_shuffles == [
        (str(n_partitions), "REPARTITION_BY_NUM"),
        (str(n_partitions), "ENSURE_REQUIREMENTS"),
    ]
