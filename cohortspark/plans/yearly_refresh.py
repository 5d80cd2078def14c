"""Partition the census, label and feature tables by census year, so a refresh overwrites only years that can change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_distinct, isnull, lit

from cohortspark.features.assembly import student_year_features
from cohortspark.features.cohort import with_join_error
from cohortspark.features.labels import retention_label
from cohortspark.operators.staging import (
    collect_summary,
    map_concurrently,
    create_small_dataframe,
    union_all,
)
from cohortspark.plans.census_store import CENSUS_KEY, CENSUS_VALUES
from cohortspark.settings import DEFAULT_OPTIONS, FeatureOptions
from cohortspark.sources import folders
from cohortspark.sources.records import StudentRecords
from cohortspark.sources.stored import YearPartitionedTable

TABLES = ("census", "labels", "features")


def write_years(
    spark: SparkSession,
    folder: str,
    output: str,
    years: Sequence[int],
    run_no: int,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> None:
    """Overwrite the given year partitions of the census, label and feature tables, leaving the others unchanged.

    Each table is updated atomically, so an interrupted run is safe to retry.
    """
    records = StudentRecords(spark, folder)
    joined_df = with_join_error(records.table("census").distinct(), records)
    tables = {
        "census": joined_df.filter(isnull("problem")).select(
            *CENSUS_KEY, "pidm", *CENSUS_VALUES
        ),
        "labels": retention_label(spark, folder, options.labels),
        "features": student_year_features(spark, folder, options),
    }
    map_concurrently(
        spark,
        lambda name: YearPartitionedTable(spark, output, name).replace(
            tables[name], years, {"run": run_no}
        ),
        TABLES,
    )


def partition_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the counts for each non-empty year partition of each stored table, and the last run that wrote it."""

    def summarise_table(name: str) -> DataFrame:
        table = YearPartitionedTable(spark, output, name)
        df = table.read()
        last_runs = [
            (year, table.notes_at(path)["run"])
            for year, path in table.versions_by_year().items()
        ]
        n_retained = (
            F.sum("retained") if "retained" in df.columns else lit(None).cast("long")
        )
        return (
            df.groupBy("census_year")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("pidm").alias("n_students"),
                n_retained.alias("n_retained"),
            )
            .join(
                broadcast(
                    create_small_dataframe(
                        spark, last_runs, "census_year int, last_run int"
                    )
                ),
                "census_year",
            )
            .select(lit(name).alias("table_name"), "*")
        )

    return union_all(map(summarise_table, TABLES))


def yearly_partition_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
    run_no: int = 2,
) -> DataFrame:
    """Overwrite the partitions from the previous boundary year onwards, and report on all stored years.

    Labels in those partitions can still change. An empty store is first backfilled to match last year's run.
    """
    output = output or folders.new_run_folder(spark, "yearly")
    tables = [YearPartitionedTable(spark, output, name) for name in TABLES]
    previous_options = options.a_year_earlier()
    source_years = collect_summary(
        StudentRecords(spark, folder)
        .raw("census")
        .select("census_year")
        .dropna()
        .distinct()
    )
    years = {year for (year,) in source_years}.union(
        *(table.versions_by_year() for table in tables)
    )
    first_refresh_year = previous_options.labels.boundary_year
    if not all(table.exists() for table in tables):
        write_years(
            spark,
            folder,
            output,
            [year for year in years if year <= first_refresh_year],
            run_no - 1,
            previous_options,
        )
    write_years(
        spark,
        folder,
        output,
        [year for year in years if year >= first_refresh_year],
        run_no,
        options,
    )
    return partition_report(spark, output)
