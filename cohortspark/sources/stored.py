"""Versioned Parquet tables with crash-safe replace and upsert operations.

Each write goes to a new numbered subfolder of the table and is committed by writing a marker file.
Readers never see partial writes, reruns never duplicate rows, and files are never overwritten or deleted.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from cohortspark.operators.lookup import join_null_safe
from cohortspark.operators.staging import create_small_dataframe, union_all
from cohortspark.sources import folders

PUBLISHED_MARKER = "_PUBLISHED"
METADATA_FILE = "_NOTES.json"
FULL = "full"
CHANGES = "changes"
MERGED = "merged"

# Compact after this many deltas. Rewrite the whole table only if they reach this fraction of the snapshot's size.
COMPACT_AFTER = 100
REWRITE_SHARE = 0.25

_VERSION_PATTERN = re.compile(rf"(\d{{8}})-({FULL}|{CHANGES}|{MERGED})")
_TOMBSTONE_COLUMN = "_deleted"


class VersionedFolder:
    """A folder of numbered versions. Readers ignore unpublished versions."""

    def __init__(self, spark: SparkSession, folder: str, *names: str):
        self.spark = spark
        self.folder = folders.join_path(folder, *names)

    def _versions(self) -> list[str]:
        return [
            name
            for name in folders.list_folder(self.spark, self.folder)
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def live_paths(self) -> list[str]:
        """Return the paths of the latest snapshot and its active deltas. Older folders are safe to delete."""
        paths: list[str] = []
        for name in reversed(self._versions()):
            is_superseded = (
                bool(paths) and paths[0].endswith(MERGED) and not name.endswith(FULL)
            )
            if not is_superseded and folders.exists(
                self.spark, folders.join_path(self.folder, name, PUBLISHED_MARKER)
            ):
                paths.insert(0, folders.join_path(self.folder, name))
                if name.endswith(FULL):
                    break
        return paths

    def exists(self) -> bool:
        return bool(self.live_paths())

    def required_paths(self) -> list[str]:
        if not (paths := self.live_paths()):
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return paths

    def notes(self) -> dict:
        """Return the metadata of the latest published version, or an empty dict if there is none."""
        paths = self.live_paths()
        return self.notes_at(paths[-1]) if paths else {}

    def notes_at(self, path: str) -> dict:
        return json.loads(
            folders.read_text(self.spark, folders.join_path(path, METADATA_FILE))
        )

    def read_at(self, path: str, schema: StructType | None = None) -> DataFrame:
        """Read one version in its original column order, including partition columns."""
        if schema is None and (schema_json := self.notes_at(path).get("schema")):
            schema = StructType.fromJson(schema_json)
        if schema is None:
            return self.spark.read.parquet(path)
        return self.spark.read.schema(schema).parquet(path).select(schema.names)

    @contextmanager
    def new_version(self, kind: str = FULL, notes: dict | None = None) -> Iterator[str]:
        """Yield the output path for the next version.

        If the block succeeds, publish the version with `notes` as metadata, including updates made in the block.
        """
        latest_version = max(
            (int(name.partition("-")[0]) for name in self._versions()), default=0
        )
        path = folders.join_path(self.folder, f"{latest_version + 1:08d}-{kind}")
        yield path
        folders.write_text(
            self.spark, folders.join_path(path, METADATA_FILE), json.dumps(notes or {})
        )
        folders.write_text(self.spark, folders.join_path(path, PUBLISHED_MARKER), "")


class StoredTable(VersionedFolder):
    """A table that is fully replaced on every write."""

    def read(self) -> DataFrame:
        return self.read_at(self.required_paths()[0])

    def write_at(
        self, path: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `rows` to a new version's path and read them back."""
        rows.write.partitionBy(*partition_by).parquet(path)
        return self.read_at(path, rows.schema)

    def publish(
        self,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        partition_by: Sequence[str] = (),
        notes: dict | None = None,
    ) -> DataFrame:
        """Replace the table and return the stored rows. If `validate` raises, the previous version stays current."""
        with self.new_version(
            notes={"schema": rows.schema.jsonValue(), **(notes or {})}
        ) as path:
            stored_df = self.write_at(path, rows, partition_by)
            if validate:
                validate(stored_df)
        return stored_df


class YearPartitionedTable(VersionedFolder):
    """A table partitioned by `census_year` whose partitions can be replaced without rewriting the others."""

    def replace(
        self, rows: DataFrame, years: Collection[int], notes: dict | None = None
    ) -> None:
        """Atomically replace the `years` partitions with the matching `rows`. A year with no rows becomes empty."""
        metadata = {
            "schema": rows.schema.jsonValue(),
            "years": sorted(years),
            **(notes or {}),
        }
        with self.new_version(CHANGES, metadata) as path:
            rows.filter(col("census_year").isin(*years)).write.partitionBy(
                "census_year"
            ).parquet(path)

    def versions_by_year(self) -> dict[int, str]:
        """Map each year to the path of the latest version that wrote it."""
        return {
            year: path
            for path in self.live_paths()
            for year in self.notes_at(path)["years"]
        }

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the given years (all by default), pruning the other partitions."""
        schema = StructType.fromJson(self.notes_at(self.required_paths()[-1])["schema"])
        years_by_path: dict[str, list[int]] = {}
        for year, path in self.versions_by_year().items():
            if years is None or year in years:
                years_by_path.setdefault(path, []).append(year)
        dfs = [
            self.read_at(path).filter(col("census_year").isin(path_years))
            for path, path_years in years_by_path.items()
        ]
        return union_all(dfs or [create_small_dataframe(self.spark, [], schema)])


class KeyedTable(VersionedFolder):
    """A merge-on-read table with null-safe upserts on `key`. Each upsert writes only the incoming rows."""

    def __init__(
        self, spark: SparkSession, folder: str, *names: str, key: Sequence[str]
    ):
        super().__init__(spark, folder, *names)
        self.key = list(key)

    def _newest_changes(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        changes_df = self.spark.read.schema(
            StructType([*schema]).add(_TOMBSTONE_COLUMN, "boolean")
        ).parquet(*paths)
        # Version numbers are zero-padded, so sorting by file path also sorts by version.
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_metadata.file_path"))
        )
        return (
            changes_df.withColumn("_recency", recency_rank)
            .filter("_recency = 1")
            .drop("_recency")
        )

    def read(self) -> DataFrame:
        snapshot_path, *delta_paths = self.required_paths()
        snapshot_df = self.spark.read.parquet(snapshot_path)
        if not delta_paths:
            return snapshot_df
        changed_keys_df = (
            self.spark.read.schema(snapshot_df.schema)
            .parquet(*delta_paths)
            .select(*self.key)
        )
        upserts_df = (
            self._newest_changes(snapshot_df.schema, delta_paths)
            .filter(f"{_TOMBSTONE_COLUMN} IS NOT TRUE")
            .drop(_TOMBSTONE_COLUMN)
        )
        return join_null_safe(
            snapshot_df, changed_keys_df, self.key, "left_anti"
        ).unionByName(upserts_df)

    def upsert(self, rows: DataFrame, present: str | None = None) -> None:
        """Idempotently upsert `rows`, which must be unique by key.

        If `present` names a boolean column, keys where it is false are deleted. The column itself is not stored.
        """
        live_paths = self.live_paths()
        if present:
            rows = (
                rows.withColumn(_TOMBSTONE_COLUMN, ~col(present))
                if live_paths
                else rows.filter(col(present))
            ).drop(present)
        with self.new_version(CHANGES if live_paths else FULL) as path:
            rows.write.parquet(path)
        if len(live_paths) >= COMPACT_AFTER:
            self._compact()

    def _compact(self) -> None:
        snapshot_path, *delta_paths = self.required_paths()
        snapshot_bytes, *delta_bytes = (
            folders.size_in_bytes(self.spark, path)
            for path in (snapshot_path, *delta_paths)
        )
        if sum(delta_bytes) >= REWRITE_SHARE * snapshot_bytes:
            kind, compacted_df = FULL, self.read()
        else:
            kind = MERGED
            compacted_df = self._newest_changes(
                self.spark.read.parquet(snapshot_path).schema, delta_paths
            )
        with self.new_version(kind) as path:
            compacted_df.write.parquet(path)
