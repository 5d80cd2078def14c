"""Schema and key validation for the source extracts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count

from cohortspark.functions.codes import any_of
from cohortspark.operators.staging import map_concurrently
from cohortspark.sources.records import StudentRecords
from cohortspark.sources.schemas import KEYS, SCHEMAS


class InvalidTableError(ValueError):
    """Raised when a table violates its declared schema, its key constraint or a job's validation rule."""


def check_schema(spark: SparkSession, table_name: str, path: str) -> None:
    """Raise on a type mismatch or a missing column, which an explicit schema would silently read as nulls."""
    actual_types = {
        field.name: field.dataType.simpleString()
        for field in spark.read.parquet(path).schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise InvalidTableError(f"{table_name}: {'; '.join(errors)}")


def check_schemas(
    records: StudentRecords, table_names: Iterable[str] = tuple(SCHEMAS)
) -> None:
    map_concurrently(
        records.spark,
        lambda name: check_schema(records.spark, name, records.path(name)),
        table_names,
    )


def check_key(table_name: str, df: DataFrame) -> None:
    """Raise if nulls or duplicate keys violate the extract's key constraint, if it has one."""
    if key := KEYS.get(table_name):
        has_null = any_of(
            col(column).isNull() for column in key.columns + key.also_filled
        )
        by_key = (df.distinct() if key.copies_allowed else df).groupBy(*key.columns)
        if (
            n_invalid := by_key.agg(((count("*") > 1) | bool_or(has_null)).alias("bad"))
            .filter("bad")
            .count()
        ):
            raise InvalidTableError(
                f"{table_name}: {n_invalid} values of the key {key.columns} are repeated or not filled"
            )
