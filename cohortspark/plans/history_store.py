"""Store student histories bucketed by person, so that features can be assembled without a shuffle.

Extracts arrive at different times, and usually only one or two change between runs. The store shuffles each extract
once per delivery. Histories are aggregated before bucketing to limit skew: even if one account makes up a third of an
extract, its row count in the bucket is bounded by the number of calendar dates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.features.assembly import (
    HISTORIES,
    estimate_assembly_partitions,
    join_histories,
)
from cohortspark.operators.staging import map_concurrently
from cohortspark.settings import DEFAULT_OPTIONS, FeatureOptions
from cohortspark.sources import folders
from cohortspark.sources.bucketed import BucketedTable
from cohortspark.sources.records import StudentRecords
from cohortspark.sources.validation import InvalidTableError, check_schemas


def _join_by_student_year(rows: DataFrame, yearly: DataFrame) -> DataFrame:
    """Left join `yearly` to `rows` on student and year.

    The years are compared by subtraction so that Spark does not treat them as a join key, which would force a shuffle.
    """
    yearly_renamed = yearly.withColumnsRenamed(
        {"pidm": "own_pidm", "census_year": "own_year"}
    )
    is_same_year = col("census_year").cast("long") - col("own_year") == 0
    return rows.join(
        yearly_renamed, [col("pidm") == col("own_pidm"), is_same_year], "left"
    ).drop("own_pidm", "own_year")


class HistoryStore:
    """Manages one bucketed table in `folder` for each entry in `HISTORIES`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = {
            name: BucketedTable(spark, folder, "histories", name) for name in HISTORIES
        }

    def _n_buckets(self, records: StudentRecords) -> int:
        if bucket_counts := [
            table.notes()["n_buckets"]
            for table in self.tables.values()
            if table.exists()
        ]:
            return max(bucket_counts)
        # Feature assembly runs one task per bucket, so the bucket count sets its parallelism.
        return max(
            estimate_assembly_partitions(records),
            self.spark.sparkContext.defaultParallelism,
        )

    def _refresh(
        self,
        records: StudentRecords,
        options: FeatureOptions,
        n_buckets: int,
        name: str,
    ) -> bool:
        history = HISTORIES[name]
        table = self.tables[name]
        expected_metadata = {
            "sources": list(map(records.fingerprint, history.extracts)),
            "options": history.settings(options),
            "n_buckets": n_buckets,
        }
        stored_metadata = table.notes()
        if is_stale := any(
            stored_metadata.get(key) != value
            for key, value in expected_metadata.items()
        ):
            table.publish(
                history.build(records, options).filter("pidm IS NOT NULL"),
                "pidm",
                n_buckets,
                expected_metadata,
            )
        return is_stale

    def refresh(
        self,
        records: StudentRecords,
        options: FeatureOptions = DEFAULT_OPTIONS,
        n_buckets: int | None = None,
    ) -> list[str]:
        """Rebuild the histories whose extracts, options or bucket count have changed, and return their names.

        If `n_buckets` is omitted, an existing store keeps its bucket count. Rerunning resumes an interrupted refresh.
        """
        check_schemas(records)
        refresh_history = partial(
            self._refresh, records, options, n_buckets or self._n_buckets(records)
        )
        return [
            name
            for name, rebuilt in zip(
                HISTORIES, map_concurrently(self.spark, refresh_history, HISTORIES)
            )
            if rebuilt
        ]

    def features(self, options: FeatureOptions = DEFAULT_OPTIONS) -> DataFrame:
        """Return the same rows as `assemble_features` in one stage, with one task per bucket and no extract reads.

        Raises if a history was built with different values for the options it depends on.
        """
        histories = {name: table.read() for name, table in self.tables.items()}
        for name, history in HISTORIES.items():
            if (
                stored_options := self.tables[name].notes()["options"]
            ) != history.settings(options):
                raise InvalidTableError(
                    f"The history {name} was built under {stored_options}; refresh the store"
                )
        return join_histories(histories, options, _join_by_student_year)


def bucketed_student_year_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
    n_buckets: int | None = None,
) -> DataFrame:
    """Refresh the bucketed histories in `output`, and assemble all features from them without a shuffle."""
    store = HistoryStore(spark, output or folders.new_run_folder(spark, "histories"))
    store.refresh(StudentRecords(spark, folder), options, n_buckets)
    return store.features(options).drop("id")
