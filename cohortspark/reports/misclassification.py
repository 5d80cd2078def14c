"""Model error analysis by student segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortspark.functions.codes import flag
from cohortspark.ml.datasets import (
    CATEGORICAL,
    N_FOLDS,
    NUMERIC,
    cells,
    is_leaver,
    load_modelling_and_training_rows,
)
from cohortspark.ml.learners import Lasso
from cohortspark.ml.metrics import is_at_risk
from cohortspark.ml.risk_model import RiskModel
from cohortspark.ml.trials import Split, fold_splits
from cohortspark.operators.distribution import frequency_bin, ranked_values
from cohortspark.operators.staging import map_concurrently, union_all
from cohortspark.sources import folders
from cohortspark.sources.stored import StoredTable


def compute_out_of_fold_errors(df: DataFrame) -> DataFrame:
    """Add an out-of-fold LASSO `risk`, and flag false negatives (`missed`) and false positives (`false_alarm`)."""

    def score_fold(split: Split) -> DataFrame:
        return RiskModel.fit(Lasso(), split.training, split.preparation).score(
            split.held_out, df.columns
        )

    scored = union_all(
        map_concurrently(
            df.sparkSession,
            score_fold,
            fold_splits(df, range(N_FOLDS), with_bins=False),
        )
    )
    return scored.withColumns(
        {
            "missed": flag(is_leaver() & ~is_at_risk()),
            "false_alarm": flag(~is_leaver() & is_at_risk()),
        }
    )


def summarize_errors_by_segment(scored: DataFrame) -> DataFrame:
    """Aggregate errors by dataset, predictor and `segment`: a category (including null) or a decile (0 for nulls)."""
    keys = ["dataset", "predictor"]
    id_cols = ["dataset", "retained", "risk", "missed", "false_alarm"]
    measures = {
        "n_rows": lit(1),
        "n_leavers": flag(is_leaver()),
        "n_missed": col("missed"),
        "n_false_alarms": col("false_alarm"),
        "risks": col("risk"),
    }

    def sum_by_segment(df: DataFrame, segment: Column) -> DataFrame:
        return df.groupBy(*keys, segment.cast("string").alias("segment")).agg(
            *[F.sum(c).alias(c) for c in measures]
        )

    categories = sum_by_segment(
        cells(scored, id_cols, CATEGORICAL).withColumns(measures), col("value")
    )
    deciles = sum_by_segment(
        ranked_values(cells(scored, id_cols, NUMERIC), keys, **measures),
        frequency_bin(10),
    )
    rate_exprs = (
        "(n_missed + n_false_alarms) / n_rows AS error_rate",
        "risks / n_rows AS mean_risk",
    )
    return categories.union(deciles).selectExpr("*", *rate_exprs).drop("risks")


def misclassified_student_profile(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store out-of-fold risk scores, then count false negatives and positives per predictor category and decile."""
    df, _ = load_modelling_and_training_rows(spark, folder)
    table = StoredTable(
        spark, output or folders.new_run_folder(spark, "errors"), "held_out_errors"
    )
    return summarize_errors_by_segment(table.publish(compute_out_of_fold_errors(df)))
