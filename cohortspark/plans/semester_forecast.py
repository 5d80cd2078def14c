"""Forecast attrition after each semester, using models trained only on prior years."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sequence,
    zip_with,
)

from cohortspark.functions import terms
from cohortspark.functions.codes import flag
from cohortspark.functions.numbers import array_sum, logistic
from cohortspark.ml.metrics import evaluate
from cohortspark.ml.preparation import array_sql, literal_sql
from cohortspark.ml.regression import fit_regressions
from cohortspark.ml.risk_model import DEFAULT_RISK
from cohortspark.operators.staging import collect_summary, materialise
from cohortspark.plans.semester_panel import semester_retention_panel
from cohortspark.settings import CURRENT_LABELS, FIRST_STUDY_YEAR, LabelPolicy
from cohortspark.sources import folders
from cohortspark.sources.stored import StoredTable

FIRST_FORECAST_YEAR = FIRST_STUDY_YEAR + 1

# The log-odds are piecewise linear in each predictor between these knots, and constant outside them. The knots are
# fixed, so they cannot leak information from later years into a model.
SPLINE_KNOTS = {
    "semester_no": (1, 2, 3, 4, 6, 8, 10, 14),
    "credit_hrs": (0, 3, 6, 9, 12, 15, 18, 24),
    "credit_hrs_change": (-12, -6, -2, 0, 2, 6, 12),
    "credit_hrs_trend": (-12, -6, -2, 0, 2, 6, 12),
    "prior_gpa": (0, 1, 2, 2.5, 3, 3.5, 4),
    "prior_gpa_change": (-1, -0.25, 0, 0.25, 1),
    "prior_gpa_trend": (-1, -0.25, 0, 0.25, 1),
}

# Prior standard deviation of each spline segment's effect on the log-odds.
SPLINE_PRIOR_STD = 0.3


def _is_outcome_observed(labels: LabelPolicy) -> Column:
    return col("semester") < f"{labels.coming_year}{terms.FALL}"


def with_trend_features(panel: DataFrame) -> DataFrame:
    """Add `_change` and `_trend` columns for course load and GPA.

    `_change` is the difference from the student's previous semester, and `_trend` from the mean of all earlier ones.
    """
    student_window = Window.partitionBy("pidm").orderBy("semester")
    preceding_window = student_window.rowsBetween(Window.unboundedPreceding, -1)
    trend_cols = {}
    for name in ("credit_hrs", "prior_gpa"):
        value = col(name).cast("double")
        trend_cols[f"{name}_change"] = value - lag(value).over(student_window)
        trend_cols[f"{name}_trend"] = value - avg(value).over(preceding_window)
    return panel.withColumns(trend_cols)


def _model_terms() -> Column:
    spline_exprs = [
        f"least(greatest((DOUBLE({name}) - {low}) / {high - low}, 0), 1)"
        for name, knots in SPLINE_KNOTS.items()
        for low, high in pairwise(knots)
    ]
    features = expr(
        array_sql(
            [*spline_exprs, *(f"DOUBLE({name} IS NULL)" for name in SPLINE_KNOTS)],
            "DOUBLE",
        )
    )
    return array_append(features, terms.is_fall("semester").cast("double")).alias(
        "terms"
    )


def rolling_forecasts(
    panel: DataFrame,
    labels: LabelPolicy = CURRENT_LABELS,
    first_year: int = FIRST_FORECAST_YEAR,
) -> DataFrame:
    """Predict `risk` for panel rows from `first_year` onwards, training on the `n_train` labelled rows of prior years.

    All years' models are fitted in the same passes over the data. Years after the upcoming one have identical training
    data, so they share a model. The risk defaults to 0.5 when the training data does not contain both classes.
    """
    year = col("year")
    has_left = col("outcome") == "left"
    last_year = max(labels.coming_year + 1, first_year)
    passthrough_cols = ["pidm", "semester", "outcome"]
    features = materialise(
        with_trend_features(panel).select(
            *passthrough_cols, terms.year_of("semester").alias("year"), _model_terms()
        )
    )
    model_years = sequence(greatest(year + 1, lit(first_year)), lit(last_year)).alias(
        "models"
    )
    training_df = features.filter(_is_outcome_observed(labels)).select(
        model_years, has_left.cast("double").alias("label"), "terms"
    )

    labels_by_model_year = training_df.select(
        explode("models").alias("year"), "label"
    ).groupBy("year")
    training_counts = collect_summary(
        labels_by_model_year.agg(
            count("*").alias("n_rows"), F.sum("label").alias("n_leavers")
        )
    )
    trainable_years = [
        row.year for row in training_counts if 0 < row.n_leavers < row.n_rows
    ]
    fits = fit_regressions(
        training_df,
        trainable_years,
        1 + sum(map(len, SPLINE_KNOTS.values())),
        SPLINE_PRIOR_STD,
    )
    n_train = {row.year: row.n_rows for row in training_counts}
    models = [
        {
            "n_train": n_train.get(model_year, 0),
            "weights": (
                fits[model_year].coefficients.tolist() if fits.get(model_year) else None
            ),
        }
        for model_year in range(first_year, last_year + 1)
    ]
    models_by_year = expr(
        literal_sql(models, "array<struct<n_train: bigint, weights: array<double>>>")
    )
    model = models_by_year[least(year, lit(last_year)) - first_year]
    weighted_terms = zip_with(
        model["weights"],
        array_prepend("terms", 1.0),
        lambda weight, term: weight * term,
    )
    risk = coalesce(logistic(array_sum(weighted_terms)), lit(DEFAULT_RISK))
    return features.filter(year >= first_year).select(
        *passthrough_cols, model["n_train"].alias("n_train"), risk.alias("risk")
    )


def semester_leaving_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    labels: LabelPolicy = CURRENT_LABELS,
) -> DataFrame:
    """Forecast each student's risk of leaving after each semester, using models trained only on prior years.

    Writes the panel, `forecasts` partitioned by semester, and `forecast_metrics` per completed semester to `output`.
    """
    output = output or folders.new_run_folder(spark, "forecast")
    forecasts = rolling_forecasts(
        semester_retention_panel(spark, folder, output, labels), labels
    )
    rebalanced = forecasts.hint("rebalance", "semester")
    stored_forecasts = StoredTable(spark, output, "forecasts").publish(
        rebalanced, partition_by=["semester"]
    )
    labelled_forecasts = stored_forecasts.filter(
        _is_outcome_observed(labels)
    ).withColumn("retained", flag(col("outcome") != "left"))
    StoredTable(spark, output, "forecast_metrics").publish(
        evaluate(labelled_forecasts, ["semester"])
    )
    return stored_forecasts
