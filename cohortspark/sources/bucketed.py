"""A stored table that is hash-bucketed by a key, so joins and aggregations on that key avoid a shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortspark.sources import folders
from cohortspark.sources.stored import VersionedFolder


class BucketedTable(VersionedFolder):
    """A versioned, bucketed table that needs no shared metastore. Spark reads bucketing metadata only from its catalog,
    so each version stores its own layout and is registered as an external table in the session that reads it.
    """

    def publish(
        self, df: DataFrame, key: str, n_buckets: int, metadata: dict | None = None
    ) -> None:
        """Replace the table with `df`, writing one sorted file per bucket. `key` must not be heavily skewed."""
        table_name = f"bucketed_{uuid.uuid4().hex}"
        layout = {
            "schema": df.schema.toNullable().jsonValue(),
            "table": table_name,
            "key": key,
            "n_buckets": n_buckets,
        }
        with self.new_version(notes={**layout, **(metadata or {})}) as path:
            writer = (
                df.repartition(n_buckets, key)
                .write.bucketBy(n_buckets, key)
                .sortBy(key)
            )
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=folders.qualify_path(self.spark, path),
            )

    def read(self) -> DataFrame:
        (path,) = self.required_paths()
        layout = self.notes_at(path)
        if not self.spark.catalog.tableExists(layout["table"]):
            location = (
                folders.qualify_path(self.spark, path)
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {layout["table"]} ({StructType.fromJson(layout["schema"]).toDDL()})
                USING parquet CLUSTERED BY ({layout["key"]}) SORTED BY ({layout["key"]})
                INTO {layout["n_buckets"]} BUCKETS LOCATION '{location}'"""
            )
        return self.spark.table(layout["table"])
