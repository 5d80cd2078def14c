"""Validate the extracts, load them into stored tables and profile every column."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, inline

from cohortspark.operators.staging import map_concurrently, union_all
from cohortspark.sources import folders
from cohortspark.sources.records import StudentRecords, blanks_as_null
from cohortspark.sources.schemas import SCHEMAS, TEXT
from cohortspark.sources.stored import StoredTable
from cohortspark.sources.validation import check_key, check_schemas


def _load_extract(records: StudentRecords, name: str, output: str) -> dict[str, int]:
    """Store one extract unless its fingerprint is unchanged, and return the empty-string count per text column."""
    schema = SCHEMAS[name]
    table = StoredTable(records.spark, output, name)
    metadata = {"source": records.fingerprint(name)}
    if table.notes().get("source") != metadata["source"]:
        check_key(name, records.raw(name))
        blank_count_exprs = [
            expr(f"count_if({f.name} = '') AS {f.name}")
            for f in schema
            if f.dataType == TEXT
        ]
        with table.new_version(notes=metadata) as path:
            blanks_as_null(records.raw(name), schema).write.parquet(path)
            # Avoid observe() on the write: it leaves Spark 4.1 unable to serialise this session's fitted models for tasks.
            metadata["blanks"] = (
                records.raw(name).agg(*blank_count_exprs).first().asDict()
            )
    return table.notes()["blanks"]


def _build_column_report(
    df: DataFrame, name: str, blank_counts: dict[str, int]
) -> DataFrame:
    def build_stats_sql(column: str) -> str:
        max_length_sql = (
            f"max(length({column}))" if column in blank_counts else "CAST(NULL AS INT)"
        )
        return f"""struct(
            '{name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
            count(*) - count({column}) AS n_null, {blank_counts.get(column, 0)}L AS n_emptied, {max_length_sql} AS max_chars
        )"""

    stats_sql = ", ".join(build_stats_sql(column) for column in SCHEMAS[name].names)
    return df.selectExpr(f"array({stats_sql}) AS report").select(inline("report"))


def _report_shared_ids(records: StudentRecords) -> None:
    persons_per_id = (
        records.raw("persons")
        .dropna(subset="id")
        .groupBy("id")
        .agg(count("*").alias("n_persons"))
    )
    report = StoredTable(records.spark, records.folder, "shared_ids")
    if n_shared := report.publish(persons_per_id.filter("n_persons > 1")).count():
        warnings.warn(
            f"{n_shared} ids belong to several persons; they are listed in {report.folder}",
            stacklevel=3,
        )


def source_tables_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store all twelve extracts with empty strings converted to nulls, and profile the stored columns.

    All schemas are validated before any table is written, and each table must pass its key check to be published. A
    rerun skips tables whose source is unchanged. Any batch job can then use `output` as its input folder.
    Persons who share an id are still loaded, and the duplicate ids are reported in the `shared_ids` table.
    """
    output = output or folders.new_run_folder(spark, "sources")
    records = StudentRecords(spark, folder)
    check_schemas(records)
    blank_counts = map_concurrently(
        spark, lambda name: _load_extract(records, name, output), SCHEMAS
    )
    stored_records = StudentRecords(spark, output)
    _report_shared_ids(stored_records)
    return union_all(
        _build_column_report(stored_records.raw(name), name, counts)
        for name, counts in zip(SCHEMAS, blank_counts)
    )
