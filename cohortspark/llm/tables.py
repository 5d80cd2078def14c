"""Schemas and reader for the corpus tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.llm.batches import limit_arrow_batches
from cohortspark.sources import folders

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A table up to this size may be a single row group, which only one task can read.
SINGLE_TASK_BYTES = 32 * 1024**2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, and limit the session's Arrow batch size to allow for large rows.

    Small single-file tables are repartitioned to use all cores.
    """
    limit_arrow_batches(spark)
    path = folders.join_path(folder, f"{name}.parquet")
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if (
        len(df.inputFiles()) == 1
        and folders.size_in_bytes(spark, path) <= SINGLE_TASK_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df
