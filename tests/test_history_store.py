"""Test the bucketed history tables for feature parity, shuffle-free joins and incremental refresh."""

from __future__ import annotations

import re
import shutil

import pyarrow.parquet as pq
import pytest

from cohortspark.features.assembly import HISTORIES, assemble_features
from cohortspark.plans.history_store import HistoryStore
from cohortspark.settings import DEFAULT_OPTIONS, FeatureOptions, LabelPolicy
from cohortspark.sources.records import StudentRecords
from cohortspark.sources.validation import InvalidTableError
from tests.campus import append_to_extract, generate_messy_tables, write_campus
from tests.support import (
    LARGE_SCALE_SETTINGS,
    collect_sorted_rows,
    spark_settings,
    stopped_before_publishing,
)

N_BUCKETS = 3
NON_DEFAULT_OPTIONS = {
    "labels": LabelPolicy.for_year(2022),
    "point_in_time_flags": True,
    "concurrent_by_course": True,
    "pacific_islander_fallback": True,
    "strict": True,
}


@pytest.fixture(scope="module")
def filled(spark, messy_campus, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("histories")
    assert HistoryStore(spark, store_dir).refresh(
        StudentRecords(spark, messy_campus), n_buckets=N_BUCKETS
    ) == [*HISTORIES]
    return store_dir


def test_store_missing_from_session_catalog_joins_without_shuffle(
    spark, messy_campus, filled, tmp_path
):
    store = HistoryStore(spark, shutil.copytree(filled, tmp_path / "registrar's copy"))
    for table in store.tables.values():
        spark.sql(f"DROP TABLE {table.notes()['table']}")
    options = FeatureOptions(point_in_time_flags=True)
    with spark_settings(spark, LARGE_SCALE_SETTINGS):
        features_df = store.features(options)
        plan = features_df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and plan.count("Bucketed: true") == len(HISTORIES)
        assert collect_sorted_rows(features_df) == collect_sorted_rows(
            assemble_features(StudentRecords(spark, messy_campus), options)
        )
    assert all(
        len(list(table_dir.glob("*/*.parquet"))) == N_BUCKETS
        for table_dir in filled.glob("histories/*")
    )


def test_raises_on_mismatched_options_or_missing_histories(spark, filled, tmp_path):
    with pytest.raises(InvalidTableError, match="outcomes"):
        HistoryStore(spark, filled).features(DEFAULT_OPTIONS.a_year_earlier())
    with pytest.raises(FileNotFoundError):
        HistoryStore(spark, tmp_path).features()


def test_refresh_rebuilds_only_unpublished_or_stale_tables_and_aggregates_skewed_key(
    spark, tmp_path
):
    source_dir = write_campus(tmp_path / "in", **generate_messy_tables(seed=2))
    store = HistoryStore(spark, tmp_path / "out")

    def refresh(options: FeatureOptions = DEFAULT_OPTIONS) -> list[str]:
        return store.refresh(StudentRecords(spark, source_dir), options)

    with stopped_before_publishing("grades"):
        store.refresh(StudentRecords(spark, source_dir), n_buckets=2)
    assert refresh() == ["grades"] and refresh() == []

    n_rows = store.tables["term_hours"].read().count()
    registrations = pq.read_table(f"{source_dir}/registrations.parquet").to_pylist()
    enrolled_row = next(
        row
        for row in registrations
        if row["pidm"] and row["rsts_code"] == "RE" and row["credit_hr"]
    )
    append_to_extract(source_dir, "registrations", [enrolled_row] * 20_000)
    prior_year_options = DEFAULT_OPTIONS.a_year_earlier()
    assert refresh(prior_year_options) == ["term_hours", "personal_facts", "outcomes"]
    assert store.tables["term_hours"].read().count() == n_rows
    assert {table.notes()["n_buckets"] for table in store.tables.values()} == {2}
    assert collect_sorted_rows(
        store.features(prior_year_options)
    ) == collect_sorted_rows(
        assemble_features(StudentRecords(spark, source_dir), prior_year_options)
    )


@pytest.mark.parametrize("name", HISTORIES)
def test_history_declares_all_dependencies(spark, messy_campus, name):
    history = HISTORIES[name]
    records = StudentRecords(spark, messy_campus)
    input_files = " ".join(
        history.build(records, FeatureOptions(**NON_DEFAULT_OPTIONS)).inputFiles()
    )
    assert set(re.findall(r"/(\w+)\.parquet/", input_files)) == set(history.extracts)
    unrelated_options = FeatureOptions(
        **{
            key: value
            for key, value in NON_DEFAULT_OPTIONS.items()
            if key not in history.options
        }
    )
    plans = (
        history.build(records, options)._jdf.queryExecution().optimizedPlan()
        for options in (DEFAULT_OPTIONS, unrelated_options)
    )
    assert len({re.sub(r"(_\d+)?#\d+", "", plan.toString()) for plan in plans}) == 1


def test_new_store_bucket_count_scales_with_extract_size(
    spark, messy_campus, tmp_path, monkeypatch
):
    def get_bucket_count(megabytes_per_extract: int) -> int:
        monkeypatch.setattr(
            "cohortspark.sources.folders.size_in_bytes",
            lambda *_: megabytes_per_extract * 1024**2,
        )
        return HistoryStore(spark, tmp_path)._n_buckets(
            StudentRecords(spark, messy_campus)
        )

    assert get_bucket_count(600) == 6 * get_bucket_count(100)
