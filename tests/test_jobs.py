"""Tests for jobs that write tables: validation, failure recovery and idempotent reruns."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortspark.cli import main
from cohortspark.features.assembly import student_year_features
from cohortspark.features.cohort import cohort_snapshot
from cohortspark.plans import feature_table
from cohortspark.plans.census_store import apply_delivery, read_delivery
from cohortspark.plans.label_store import get_label_table, label_year_rollover
from cohortspark.plans.load_sources import source_tables_load
from cohortspark.plans.yearly_refresh import yearly_partition_refresh
from cohortspark.sources import folders
from cohortspark.sources.records import StudentRecords
from cohortspark.sources.schemas import SCHEMAS
from cohortspark.sources.stored import (
    PUBLISHED_MARKER,
    StoredTable,
    YearPartitionedTable,
)
from cohortspark.sources.validation import InvalidTableError
from tests.campus import census_row, append_to_extract, person, write_campus
from tests.support import collect_sorted_rows, stopped_before_publishing


def blanks_to_none(value):
    if isinstance(value, dict):
        return {name: blanks_to_none(item) for name, item in value.items()}
    if isinstance(value, list):
        return [blanks_to_none(item) for item in value]
    return None if value == "" else value


def test_load_only_converts_blanks_to_null_and_profiles_every_column(
    spark, messy_campus, tmp_path
):
    report = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            source_tables_load(spark, messy_campus, str(tmp_path))
        )
    }

    expected = {}
    for name in SCHEMAS:
        raw = pq.read_table(f"{messy_campus}/{name}.parquet")
        stored_rows = StudentRecords(spark, tmp_path).raw(name).toArrow().to_pylist()
        assert sorted(map(repr, stored_rows)) == sorted(
            map(repr, blanks_to_none(raw.to_pylist()))
        )
        for column, values in raw.to_pydict().items():
            max_length = max(
                (len(value) for value in values if value and isinstance(value, str)),
                default=None,
            )
            expected[name, column] = (
                len(values),
                values.count(None) + values.count(""),
                values.count(""),
                max_length,
            )
    assert report == expected
    assert collect_sorted_rows(
        cohort_snapshot(spark, str(tmp_path))
    ) == collect_sorted_rows(cohort_snapshot(spark, messy_campus))


def test_load_resumes_after_interruption_and_reloads_only_changed_extracts(
    spark, tmp_path
):
    source = write_campus(tmp_path / "in", persons=[person(1, gender="")])
    output = tmp_path / "out"

    def count_published_versions() -> int:
        return sum(
            len(list((output / name).rglob(PUBLISHED_MARKER))) for name in SCHEMAS
        )

    with stopped_before_publishing("term_gpa"):
        source_tables_load(spark, source, str(output))
    report = collect_sorted_rows(source_tables_load(spark, source, str(output)))
    assert ("persons", "gender", 1, 1, 1, None) in report
    assert ("term_gpa", "pidm", 0, 0, 0, None) in report
    assert count_published_versions() == len(SCHEMAS)

    append_to_extract(source, "persons", [person(2, gender="F")])
    assert ("persons", "gender", 2, 1, 1, 1) in collect_sorted_rows(
        source_tables_load(spark, source, str(output))
    )
    assert count_published_versions() == len(SCHEMAS) + 1


def test_persons_with_duplicate_ids_are_loaded_and_reported(spark, tmp_path):
    source = write_campus(
        tmp_path / "in", persons=[person(1), person(2, id="S1"), person(3)]
    )
    with pytest.warns(UserWarning, match="1 ids belong to several persons"):
        source_tables_load(spark, source, str(tmp_path / "out"))
    assert StudentRecords(spark, tmp_path / "out").raw("persons").count() == 3
    assert collect_sorted_rows(
        StoredTable(spark, tmp_path / "out", "shared_ids").read()
    ) == [("S1", 2)]


def test_schema_mismatch_fails_load_before_any_write(spark, tmp_path):
    source = write_campus(tmp_path / "in")
    pq.write_table(
        pa.table({"pidm": ["1"], "degs_code": ["AW"]}),
        f"{source}/degree_records.parquet/part-0.parquet",
    )
    with pytest.raises(
        InvalidTableError,
        match="pidm should be bigint but is string; grad_date .* missing",
    ):
        source_tables_load(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("persons", [person(1), person(1)]),
        ("persons", [{"pidm": 1}]),
        ("census", [census_row(1, 2020), census_row(1, 2020, campus="1")]),
    ],
)
def test_table_with_key_violation_is_not_published(spark, tmp_path, name, rows):
    with pytest.raises(InvalidTableError, match=name):
        source_tables_load(
            spark, write_campus(tmp_path / "in", **{name: rows}), str(tmp_path / "out")
        )
    assert not StoredTable(spark, tmp_path / "out", name).exists()


def test_census_deliveries_upsert_valid_rows_and_quarantine_invalid_rows(
    spark, tmp_path
):
    source = write_campus(tmp_path / "in", persons=[person(1), person(2)])
    output = str(tmp_path / "out")
    first = [
        census_row(1, 2023, campus="1"),
        *[census_row(1, 2024, campus="1")] * 2,
        census_row(9, 2024),
        census_row(2, 2003),
    ]
    second = [census_row(1, 2024, campus="NA"), census_row(2, 2025, campus="")]
    paths = {
        1: append_to_extract(tmp_path / "first", "census", first),
        2: append_to_extract(tmp_path / "second", "census", second),
    }

    def load_delivery(load_no: int) -> list[tuple]:
        census_df = apply_delivery(
            StudentRecords(spark, source),
            read_delivery(spark, paths[load_no]),
            load_no,
            output,
        )
        return collect_sorted_rows(
            census_df, "pidm", "census_year", "campus", "first_load", "last_load"
        )

    main(
        [
            "load_census",
            "--input",
            source,
            "--output",
            output,
            "--delivery",
            paths[1],
            "--load-no",
            "1",
        ]
    )
    with stopped_before_publishing("out/census"):
        load_delivery(2)
    for load_no in (2, 2, 1):
        assert load_delivery(load_no) == [
            (1, 2023, "1", 1, 1),
            (1, 2024, "NA", 1, 2),
            (2, 2025, None, 2, 2),
        ]
    quarantined_df = StoredTable(spark, output, "quarantine", "load-1").read()
    assert collect_sorted_rows(quarantined_df, "id", "reason") == [
        ("S2", "no_fall_term"),
        ("S9", "unknown_id"),
    ]


def test_label_rollover_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    census = [census_row(1, year) for year in (2022, 2023, 2024)]
    source = write_campus(tmp_path / "in", persons=[person(1)], census=census)
    output = str(tmp_path / "out")
    with stopped_before_publishing("changes"):
        label_year_rollover(spark, source, output)
    for _ in range(2):
        assert collect_sorted_rows(label_year_rollover(spark, source, output)) == [
            (1, 2022, 1, 1, "unchanged"),
            (1, 2023, 0, 1, "updated"),
            (1, 2024, None, 0, "inserted"),
        ]
    assert [
        spark.read.parquet(path).count()
        for path in get_label_table(spark, output).live_paths()
    ] == [2, 2, 0]


def test_yearly_refresh_recovers_from_interruption_without_rewriting_closed_years(
    spark, tmp_path
):
    census = [census_row(1, year) for year in (2022, 2023, 2024, 2024)]
    census += [census_row(2, 2022, admit_code="C"), census_row(9, 2024)]
    source = write_campus(
        tmp_path / "in", persons=[person(1), person(2)], census=census
    )
    output = tmp_path / "out"
    with stopped_before_publishing("labels/00000002"):
        yearly_partition_refresh(spark, source, str(output))
    closed_year_mtimes = {
        path: path.stat().st_mtime_ns
        for path in output.glob("*/*/census_year=2022/*.parquet")
    }
    labelled_partitions = [(2022, 1, 1, 1, 1), (2023, 1, 1, 1, 2), (2024, 1, 1, 0, 2)]
    assert collect_sorted_rows(
        yearly_partition_refresh(spark, source, str(output))
    ) == [
        ("census", 2022, 2, 2, None, 1),
        ("census", 2023, 1, 1, None, 2),
        ("census", 2024, 1, 1, None, 2),
        *(
            (name, *row)
            for name in ("features", "labels")
            for row in labelled_partitions
        ),
    ]
    assert closed_year_mtimes == {
        path: path.stat().st_mtime_ns
        for path in output.glob("*/*/census_year=2022/*.parquet")
    }

    # Corrupt another year's files to verify partition pruning: the read fails if it opens them.
    for path in output.glob("labels/*/census_year=2023/*.parquet"):
        path.write_bytes(b"not Parquet")
    assert collect_sorted_rows(
        YearPartitionedTable(spark, output, "labels").read([2022])
    ) == [(1, 2022, 1)]


def test_id_map_resolves_every_row_version_and_stays_consistent_with_published_table(
    spark, tmp_path
):
    census = [census_row(2, 2021), census_row(10, 2020), census_row(10, 2021)]
    contacts = [(1, "10", "Yes"), (2, "10", "No")]
    source = write_campus(
        tmp_path / "in",
        persons=[person(2), person(10), person(1)],
        census=census,
        contacts=contacts,
    )
    output = str(tmp_path / "out")
    map_output = str(tmp_path / "vault")
    expected = [
        (1, 2020, 10, "S10", 1, 2),
        (2, 2020, 10, "S10", 2, 2),
        (3, 2021, 10, "S10", 1, 2),
    ]
    expected += [(4, 2021, 10, "S10", 2, 2), (5, 2021, 2, "S2", 1, 1)]
    id_map_df = feature_table.published_id_map(
        spark, source, output, map_output=map_output
    )
    assert collect_sorted_rows(id_map_df) == expected and folders.list_folder(
        spark, output
    ) == ["retention_features"]
    assert len(list(tmp_path.glob("out/retention_features/*/census_year=*"))) == 2
    joined_df = id_map_df.select("new_id", "pidm").join(
        feature_table.get_feature_table(spark, output).read(), "new_id"
    )
    assert collect_sorted_rows(joined_df.drop("new_id")) == collect_sorted_rows(
        student_year_features(spark, source)
    )

    append_to_extract(source, "census", [census_row(1, 2020)])
    with stopped_before_publishing("retention_features"):
        feature_table.published_id_map(spark, source, output, map_output=map_output)
    assert collect_sorted_rows(feature_table.read_id_map(spark, output)) == expected


def test_cli_publishes_feature_table_after_interruption(spark, tmp_path):
    census = [
        census_row(2, 2021),
        census_row(2, 2022),
        census_row(10, 2020),
        census_row(10, 2021),
    ]
    source = write_campus(
        tmp_path / "in", persons=[person(2), person(10)], census=census
    )
    output = tmp_path / "out"
    command = ["retention_feature_table", "--input", source, "--output", str(output)]
    with stopped_before_publishing("retention_features"):
        main(command)
    main([*command, "--boundary-year", "2021", "--as-of", "2022-06-01"])

    published_df = StoredTable(spark, output, "retention_features").read()
    assert len(published_df.columns) == 37 and not {"id", "pidm"} & set(
        published_df.columns
    )
    expected = [(1, 2020, 1), (2, 2021, 0), (3, 2021, 0), (4, 2022, 0)]
    assert (
        collect_sorted_rows(published_df, "new_id", "census_year", "retained")
        == expected
    )


@pytest.mark.parametrize("numbers", [[1, 2], [1, 2, 2], [1, 2, 4], [1, 2, 3, 3]])
def test_check_numbering_rejects_gaps_and_duplicates(spark, numbers):
    with pytest.raises(InvalidTableError):
        feature_table.check_numbering(
            spark.createDataFrame([(n,) for n in numbers], "new_id long"), 3
        )


def test_check_numbering_spans_multiple_bitmaps(spark):
    ids_df = spark.range(1, 100_001).toDF("new_id")
    feature_table.check_numbering(ids_df, 100_000)
    with pytest.raises(InvalidTableError, match="99999 of them"):
        feature_table.check_numbering(ids_df.replace(70_000, 7), 100_000)


def test_cohort_row_without_features_fails_validation(spark):
    cohort_df = spark.range(3).selectExpr("id AS pidm", "2020 AS census_year")
    for features_df in (
        cohort_df.filter("pidm > 0"),
        cohort_df.replace(0, 1),
        cohort_df.replace(0, 9),
    ):
        with pytest.raises(InvalidTableError, match="1 cohort"):
            feature_table.check_covers_cohort(features_df, cohort_df)


def test_cli_stores_query_result_under_query_name(spark, messy_campus, tmp_path):
    main(["cohort_snapshot", "--input", messy_campus, "--output", str(tmp_path)])
    assert folders.list_folder(spark, str(tmp_path)) == ["cohort_snapshot"]
    stored_df = StoredTable(spark, tmp_path, "cohort_snapshot").read()
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        cohort_snapshot(spark, messy_campus)
    )
