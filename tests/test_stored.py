from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from cohortspark.operators.staging import (
    create_small_dataframe,
    materialise,
    materialise_with_cleanup,
)
from cohortspark.sources import folders, stored
from cohortspark.sources.stored import KeyedTable, StoredTable, YearPartitionedTable
from tests.support import collect_sorted_rows


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def test_materialise_with_cleanup_removes_intermediate_checkpoints(spark):
    def list_checkpoints() -> set[str]:
        return set(folders.list_folder(spark, folders.get_checkpoint_folder(spark)))

    def double_values(df):
        return materialise(df).selectExpr("key", "2 * value AS value")

    source = materialise(make_key_value_df(spark, ("a", 1)))
    initial_checkpoints = list_checkpoints()
    result = materialise_with_cleanup(
        spark,
        lambda: double_values(
            materialise_with_cleanup(spark, lambda: double_values(source))
        ),
    )
    with pytest.raises(PySparkException):
        materialise_with_cleanup(
            spark, lambda: double_values(source).select("no_such_column")
        )
    assert len(list_checkpoints() - initial_checkpoints) == 1
    assert collect_sorted_rows(materialise(result.union(source))) == [
        ("a", 1),
        ("a", 4),
    ]


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path, "absent").read()


def test_failed_write_or_validation_preserves_previous_version(spark, tmp_path):
    def fail_validation(_):
        raise ValueError("not good enough")

    table = StoredTable(spark, tmp_path)
    table.publish(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(8).selectExpr("'b' AS key", "INT(1 DIV (id - 7)) AS value")
        )
    with pytest.raises(ValueError, match="not good enough"):
        table.publish(make_key_value_df(spark, ("c", 3)), fail_validation)
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.publish(make_key_value_df(spark, ("d", 4)))
    assert collect_sorted_rows(table.read()) == [("d", 4)]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for value in range(2):
        StoredTable(spark, tmp_path).publish(make_key_value_df(spark, ("a", value)))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "00000001-full",
        "00000002-full",
        "notes.txt",
    ]


def test_upsert_keeps_latest_value_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 3)
    table = KeyedTable(spark, tmp_path, key=["key"])
    expected = {}
    for changes in [
        {"a": 1, None: 1, "z": 0},
        {"a": 2, "b": None},
        {"a": 3, None: 3},
        {},
        {"b": 5},
        {"b": 5},
    ]:
        table.upsert(make_key_value_df(spark, *changes.items()))
        expected |= changes
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            make_key_value_df(spark, *expected.items())
        )
        assert len(table.live_paths()) <= 3


@pytest.mark.parametrize(
    ("rewrite_share", "kinds"), [(0, ["full"]), (1_000, ["full", "merged"])]
)
def test_deleted_keys_stay_deleted_through_both_kinds_of_compaction(
    spark, tmp_path, monkeypatch, rewrite_share, kinds
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    monkeypatch.setattr(stored, "REWRITE_SHARE", rewrite_share)
    table, expected = KeyedTable(spark, tmp_path, key=["key"]), {}
    for changes in [
        {"a": 1, "b": 1, None: 1, "never": 0},
        {"a": 0},
        {None: 0, "c": 3},
        {"c": 0},
        {"a": 5},
    ]:
        table.upsert(
            make_key_value_df(spark, *changes.items()).selectExpr(
                "*", "value > 0 AS present"
            ),
            "present",
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(table.read().collect()) == expected
    assert [path.rpartition("-")[2] for path in table.live_paths()] == kinds


def test_replace_overwrites_year_partitions_even_with_no_rows(spark, tmp_path):
    def make_yearly_df(*rows):
        return create_small_dataframe(spark, rows, "census_year int, value int")

    table = YearPartitionedTable(spark, tmp_path)
    table.replace(
        make_yearly_df((2020, 1), (2021, 1), (2021, 2), (2022, 1)), [2020, 2021, 2022]
    )
    table.replace(make_yearly_df((2020, 9), (2021, 3)), [2021, 2022])
    assert collect_sorted_rows(table.read()) == [(2020, 1), (2021, 3)]
    assert (
        collect_sorted_rows(table.read([2022]))
        == collect_sorted_rows(table.read([1999]))
        == []
    )
