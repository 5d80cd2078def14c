"""Main job: build and publish the pseudonymised feature table from raw student records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    lit,
    row_number,
    when,
    xxhash64,
)

from cohortspark.features.assembly import (
    FEATURE_COLUMNS,
    HISTORIES,
    assemble_features,
    version_count,
)
from cohortspark.features.cohort import STUDENT_YEAR, build_cohort
from cohortspark.operators.ordering import with_row_number
from cohortspark.operators.staging import materialise, run_concurrently
from cohortspark.settings import DEFAULT_OPTIONS, FeatureOptions
from cohortspark.sources import folders
from cohortspark.sources.records import StudentRecords
from cohortspark.sources.stored import StoredTable
from cohortspark.sources.validation import InvalidTableError, check_schemas


def check_covers_cohort(df: DataFrame, cohort: DataFrame) -> None:
    """Raise unless `df` and `cohort` contain the same student-years, each exactly once.

    Compares row counts and an XOR checksum of the key hashes, so no join is needed when they match.
    """
    combined_keys = cohort.select(*STUDENT_YEAR, lit(1).alias("side")).union(
        df.select(*STUDENT_YEAR, lit(-1))
    )
    if any(combined_keys.agg(F.sum("side"), bit_xor(xxhash64(*STUDENT_YEAR))).first()):
        n_missing = cohort.join(df, STUDENT_YEAR, "left_anti").count()
        raise InvalidTableError(
            f"The feature rows are not those of the cohort: {n_missing} cohort student-years have none"
        )


def check_numbering(df: DataFrame, n_rows: int) -> None:
    """Raise unless `df` has `n_rows` rows whose `new_id` runs from 1 to `n_rows`.

    Distinct ids are counted with bitmaps, so each id takes one bit in the shuffle.
    """
    valid_id = when(col("new_id").between(1, n_rows), col("new_id"))
    n_distinct = bitmap_count(
        bitmap_construct_agg(bitmap_bit_position(valid_id))
    ).alias("n_numbers")
    bucket_counts = df.groupBy(bitmap_bucket_number(valid_id)).agg(
        count("*").alias("n_stored"), n_distinct
    )
    n_stored, n_ids = (
        total or 0
        for total in bucket_counts.agg(F.sum("n_stored"), F.sum("n_numbers")).first()
    )
    if not n_rows == n_stored == n_ids:
        raise InvalidTableError(
            f"Expected new_id from 1 to {n_rows}, found {n_ids} of them in {n_stored} rows"
        )


def get_feature_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, output, "retention_features")


def read_id_map(spark: SparkSession, output: str) -> DataFrame:
    """Read the mapping from `new_id` to student for the table currently published in `output`."""
    table = get_feature_table(spark, output)
    return table.read_at(table.notes_at(*table.required_paths())["id_map"])


def _build_id_map(numbered: DataFrame) -> DataFrame:
    version_no = (
        row_number()
        .over(Window.partitionBy(*STUDENT_YEAR).orderBy("new_id"))
        .alias("version_no")
    )
    return numbered.select(
        "new_id",
        "census_year",
        "pidm",
        "id",
        version_no,
        version_count().alias("n_versions"),
    )


def retention_feature_table(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
    map_output: str | None = None,
) -> DataFrame:
    """Publish and return the 37-column table of features and label per student and fall census.

    Rows are identified only by `new_id`, a deterministic, sequential surrogate key. The id map back to the students is
    stored separately, in `map_output` if given. The table is partitioned by year and records the path of its id map in
    its metadata. It replaces the version in `output` only after both the table and the map pass validation.
    """
    output = output or folders.new_run_folder(spark, "features")
    records = StudentRecords(spark, folder)
    check_schemas(records)
    cohort = materialise(HISTORIES["cohort"].build(records, options))
    features = assemble_features(records, options, cohort=cohort)
    numbered = with_row_number(
        features, "new_id", ["id", "census_year"], ties=[*FEATURE_COLUMNS, "pidm"]
    )
    feature_table = get_feature_table(spark, output)
    id_map_table = StoredTable(spark, map_output or output, "id_map")
    output_df = numbered.select("new_id", *FEATURE_COLUMNS)
    n_rows = numbered.count()

    def check_id_map(id_map: DataFrame) -> None:
        first_versions = id_map.filter("version_no = 1")
        run_concurrently(
            spark,
            lambda: check_numbering(id_map, n_rows),
            lambda: check_covers_cohort(first_versions, cohort),
        )

    metadata = {"schema": output_df.schema.jsonValue()}
    with feature_table.new_version(notes=metadata) as path:
        run_concurrently(
            spark,
            lambda: check_numbering(
                feature_table.write_at(path, output_df, ["census_year"]), n_rows
            ),
            lambda: id_map_table.publish(_build_id_map(numbered), check_id_map),
        )
        (metadata["id_map"],) = id_map_table.required_paths()
    return feature_table.read_at(path, output_df.schema)


def published_id_map(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
    map_output: str | None = None,
) -> DataFrame:
    """Publish the feature table, and return the stored mapping from `new_id` to student."""
    output = output or folders.new_run_folder(spark, "features")
    retention_feature_table(spark, folder, output, options, map_output)
    return read_id_map(spark, output)


def pseudonymous_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort student-year's identifiers with a sequential surrogate key, assigned in id and year order.

    These keys differ from those in the published table, which has one per version. For those, see `published_id_map`.
    """
    cohort = build_cohort(StudentRecords(spark, folder)).select(*STUDENT_YEAR, "id")
    return with_row_number(cohort, "new_id", ["id", "census_year", "pidm"])
