"""The four modelling datasets: entering or returning, undergraduate or graduate.

Every modelling query accepts either a folder of raw records or a folder written by `model_datasets`, in which case
feature assembly is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.features.assembly import student_year_features, version_count
from cohortspark.features.cohort import STUDENT_YEAR, in_study_years
from cohortspark.functions.codes import first_match
from cohortspark.operators.staging import materialise
from cohortspark.settings import DEFAULT_OPTIONS, FeatureOptions
from cohortspark.sources import folders
from cohortspark.sources.stored import VersionedFolder
from cohortspark.sources.validation import InvalidTableError

NUMERIC = """
    first_offer last_offer weighted_offer credit_hour_velocity term_cum_gpa_same_level term_cum_gpa_ug
    transfer_hours credit_hrs high_school_grad_year age_at_start_fall total_student_loan_in_season
    total_scholarships_in_season hs_gpa
""".split()

CATEGORICAL = """
    advantage entering admit_term classification program nation_of_citizenship levl campus admit_code
    high_school_grad_month ipeds_race gender citz_code first_generation state_status residency
    family_income_category_in_aidy pell_grant_recipient has_ged had_invalid_gpa started_pave
""".split()

PREDICTORS = NUMERIC + CATEGORICAL
ROW_COLUMNS = [*STUDENT_YEAR, "dataset", "fold", "retained"]

DATASETS = (
    "entering_graduate",
    "entering_undergraduate",
    "returning_graduate",
    "returning_undergraduate",
)

N_FOLDS = 5
TEST_FOLD = 0
TRAINING_FOLDS = tuple(fold for fold in range(N_FOLDS) if fold != TEST_FOLD)

SEED = 20_170_831

ROW_SCHEMA = ", ".join(
    ["pidm bigint, census_year int, dataset string, fold int, retained int"]
    + [f"{name} double" for name in NUMERIC]
    + [f"{name} string" for name in CATEGORICAL]
)

# Fitting makes many short passes: smaller tasks are dominated by overhead, larger ones strain executor memory.
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 500_000


def is_training() -> Column:
    return col("fold") != TEST_FOLD


def is_leaver() -> Column:
    return col("retained") == 0


def filter_by_dataset(rows: DataFrame, dataset: str) -> DataFrame:
    return rows.filter(col("dataset") == dataset)


def cells(rows: DataFrame, keep: Sequence[str], predictors: Sequence[str]) -> DataFrame:
    """Unpivot `predictors` into `predictor` and `value` columns. The predictors must share one type."""
    return rows.unpivot(list(keep), list(predictors), "predictor", "value")


def read_predictor_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictor rows written by `model_datasets`. Raises if `folder` is missing, incomplete or incompatible."""
    store = VersionedFolder(spark, folder)
    path, *_ = store.required_paths()
    if store.notes().get("datasets") != ROW_SCHEMA:
        raise InvalidTableError(
            f"{folder} does not hold modelling datasets of the expected schema"
        )
    datasets = spark.read.schema(ROW_SCHEMA).parquet(
        folders.join_path(path, "datasets")
    )
    excluded = spark.read.schema(f"{ROW_SCHEMA}, reason string").parquet(
        folders.join_path(path, "set_aside")
    )
    return excluded.unionByName(datasets, allowMissingColumns=True)


def build_predictor_rows(
    spark: SparkSession, folder: str, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return all feature rows in the modelling schema, with a non-null `reason` on those excluded from training.

    Folds are assigned by person ID, so all years of a student fall on the same side of any split.
    Stored datasets are returned unchanged and reflect the options they were built with.
    """
    if VersionedFolder(spark, folder).exists():
        return read_predictor_rows(spark, folder)
    exclusion_reason = first_match(
        {
            "outside_study_years": ~in_study_years(options.labels),
            "no_level": col("levl").isNull(),
            "conflicting_versions": version_count() > 1,
        }
    )
    return (
        student_year_features(spark, folder, options)
        .withColumn("reason", exclusion_reason)
        .selectExpr(
            *STUDENT_YEAR,
            "lower(entering || '_' || levl) AS dataset",
            f"CAST(pmod(pidm, {N_FOLDS}) AS INT) AS fold",
            "retained",
            *[f"CAST({name} AS DOUBLE) AS {name}" for name in NUMERIC],
            *[f"CAST({name} AS STRING) AS {name}" for name in CATEGORICAL],
            "reason",
        )
    )


def filter_eligible_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(col("reason").isNull()).drop("reason")


def load_modelling_rows(
    spark: SparkSession, folder: str, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Load the labelled, unambiguous student-years of all four datasets."""
    return filter_eligible_rows(build_predictor_rows(spark, folder, options))


def repartition_deterministically(rows: DataFrame) -> DataFrame:
    """Repartition and sort `rows` so the layout depends only on the student-year keys and the row count.

    Bootstrap samples, mini-batches and floating-point sums all depend on the layout. Fixing it makes a fit independent
    of the cluster, the input order and any filtered-out rows. Triggers a count, so `rows` should be materialised.
    """
    n_rows = rows.count()
    n_partitions = math.ceil(
        max(1, math.sqrt(n_rows / MIN_ROWS_PER_TASK), n_rows / MAX_ROWS_PER_TASK)
    )
    # A synthetic row shares the student-year key of its source row.
    key_columns = [
        name for name in (*STUDENT_YEAR, "synthetic_no") if name in rows.columns
    ]
    return rows.repartition(n_partitions, *key_columns).sortWithinPartitions(
        *key_columns
    )


def load_modelling_and_training_rows(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return all modelling rows, materialised as Parquet, and their training subset."""
    rows = materialise(load_modelling_rows(spark, folder))
    return rows, rows.filter(is_training())


def model_datasets(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write one partition per dataset, plus the excluded rows with their reasons. Returns the datasets."""
    output = output or folders.new_run_folder(spark, "datasets")
    rows = materialise(build_predictor_rows(spark, folder, options))
    datasets = filter_eligible_rows(rows)
    metadata = {
        "datasets": ", ".join(map(" ".join, datasets.dtypes)),
        "options": repr(options),
    }
    with VersionedFolder(spark, output).new_version(notes=metadata) as path:
        datasets.write.partitionBy("dataset").parquet(
            folders.join_path(path, "datasets")
        )
        rows.filter(col("reason").isNotNull()).write.parquet(
            folders.join_path(path, "set_aside")
        )
    return filter_eligible_rows(read_predictor_rows(spark, output))
