"""Incrementally load the census table from yearly deliveries that may overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, least, lit

from cohortspark.features.cohort import with_join_error
from cohortspark.operators.staging import checkpoint_eagerly, collect_summary
from cohortspark.sources.records import StudentRecords, blanks_as_null
from cohortspark.sources.schemas import SCHEMAS
from cohortspark.sources.stored import KeyedTable, StoredTable
from cohortspark.sources.validation import check_key, check_schema

CENSUS_KEY = ["id", "census_year"]
CENSUS_VALUES = [name for name in SCHEMAS["census"].names if name not in CENSUS_KEY]


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read a census delivery with the declared schema, converting empty strings to nulls."""
    check_schema(spark, "census", path)
    return blanks_as_null(
        spark.read.schema(SCHEMAS["census"]).parquet(path), SCHEMAS["census"]
    )


def apply_delivery(
    records: StudentRecords, delivery: DataFrame, load_no: int, output: str
) -> DataFrame:
    """Upsert delivery number `load_no` into `output`/census by id and year, and return the stored table.

    Rows with no matching person or fall term are written to `output`/quarantine with a rejection reason. Each
    stored row tracks the first and last load it appeared in, so loads are idempotent and replaying an old
    load does not overwrite newer data.
    """
    table = KeyedTable(records.spark, output, "census", key=CENSUS_KEY)
    joined_df = checkpoint_eagerly(with_join_error(delivery.distinct(), records))
    valid_df = joined_df.filter(col("problem").isNull())
    check_key("census", valid_df)

    rejected_df = joined_df.filter(col("problem").isNotNull()).withColumnRenamed(
        "problem", "reason"
    )
    StoredTable(records.spark, output, "quarantine", f"load-{load_no}").publish(
        rejected_df
    )

    first_load = lit(load_no)
    if table.exists():
        years = [
            row.census_year
            for row in collect_summary(valid_df.select("census_year").distinct())
        ]
        existing_df = (
            table.read()
            .filter(col("census_year").isin(years))
            .select(*CENSUS_KEY, "first_load", "last_load")
        )
        valid_df = valid_df.join(existing_df, CENSUS_KEY, "left").filter(
            coalesce("last_load", lit(load_no)) <= load_no
        )
        first_load = least("first_load", first_load)
    audit_cols = (first_load.alias("first_load"), lit(load_no).alias("last_load"))
    table.upsert(valid_df.select(*CENSUS_KEY, "pidm", *CENSUS_VALUES, *audit_cols))
    return table.read()
