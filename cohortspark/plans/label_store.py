"""Store the retention labels and roll them forward each year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.features.labels import retention_label
from cohortspark.functions.dates import timestamp_ntz_literal
from cohortspark.settings import CURRENT_LABELS, LabelPolicy
from cohortspark.sources import folders
from cohortspark.sources.stored import KeyedTable


def get_label_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, "labels", key=STUDENT_YEAR)


def _label_policy_struct(labels: LabelPolicy) -> Column:
    return struct(
        lit(labels.boundary_year).alias("boundary_year"),
        timestamp_ntz_literal(labels.as_of).alias("as_of"),
    )


def upsert_labels(
    table: KeyedTable, incoming_df: DataFrame, labels: LabelPolicy
) -> None:
    """Upsert the new or changed student-years from `incoming_df`, labelled under the policy `labels`, into `table`.

    Each stored row records the policy that produced it and its previous label. Repeating a merge writes no rows.
    """
    existing_df = table.read() if table.exists() else incoming_df.limit(0)
    joined_df = incoming_df.join(
        existing_df.selectExpr(*STUDENT_YEAR, "retained AS retained_before"),
        STUDENT_YEAR,
        "left",
    )
    changed_df = joined_df.filter("retained IS DISTINCT FROM retained_before")
    table.upsert(
        changed_df.select(
            *STUDENT_YEAR,
            "retained_before",
            "retained",
            _label_policy_struct(labels).alias("run"),
        )
    )


def with_merge_outcome(stored_labels: DataFrame, labels: LabelPolicy) -> DataFrame:
    """Return each stored label with its value before the run under the policy `labels`, and the merge `outcome`."""
    previous_label = when(
        col("run") == _label_policy_struct(labels), col("retained_before")
    ).otherwise(col("retained"))
    outcome = (
        when(previous_label.isNull(), "inserted")
        .when(previous_label != col("retained"), "updated")
        .otherwise("unchanged")
    )
    return stored_labels.select(
        *STUDENT_YEAR,
        previous_label.alias("retained_before"),
        "retained",
        outcome.alias("outcome"),
    )


def label_year_rollover(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    labels: LabelPolicy = CURRENT_LABELS,
) -> DataFrame:
    """Roll the stored labels forward to the policy `labels` and return them with their merge outcomes.

    Inserts the new cohort and replaces last year's provisional, registration-based labels with census-based
    ones. An empty store is first backfilled using last year's policy.
    """
    table = get_label_table(spark, output or folders.new_run_folder(spark, "labels"))
    if not table.exists():
        previous_policy = LabelPolicy.for_year(labels.boundary_year - 1)
        is_backfill_year = col("census_year") <= previous_policy.boundary_year
        upsert_labels(
            table,
            retention_label(spark, folder, previous_policy).filter(is_backfill_year),
            previous_policy,
        )
    upsert_labels(table, retention_label(spark, folder, labels), labels)
    return with_merge_outcome(table.read(), labels)
