"""Build the early-warning list: train on past years, then rank the latest students by attrition risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml.datasets import filter_eligible_rows, build_predictor_rows
from cohortspark.ml.learners import Lasso, Learner
from cohortspark.ml.risk_model import RiskModel
from cohortspark.operators.ordering import with_row_number
from cohortspark.operators.staging import (
    collect_summary,
    map_concurrently,
    materialise,
    union_all,
)
from cohortspark.plans.model_selection import risks_by_chosen_models
from cohortspark.settings import DEFAULT_OPTIONS, FeatureOptions
from cohortspark.sources import folders
from cohortspark.sources.stored import StoredTable, VersionedFolder


def train_on_history(
    df: DataFrame, before_year: int, output: str, learner: Learner | None = None
) -> None:
    """Fit a model on all eligible rows before `before_year`, regardless of fold, and save it in `output`."""
    training_df = filter_eligible_rows(df).filter(col("census_year") < before_year)
    model = RiskModel.fit(learner or Lasso(), training_df)
    with VersionedFolder(df.sparkSession, output, "model").new_version() as path:
        model.save(df.sparkSession, path)


def ranked_list_table(spark: SparkSession, output: str, year: int) -> StoredTable:
    return StoredTable(spark, output, "ranked", str(year))


def rank_with_saved_model(
    df: DataFrame, output: str, study: str | None = None
) -> DataFrame:
    """Score `df` with the model saved in `output`, and overwrite the ranked list for each year in `df`.

    If `study` points to a study's results folder, each dataset is scored with its selected model instead, and rows
    without a model rank last. A student-year with conflicting versions is assigned its highest risk score.
    """
    spark = df.sparkSession
    passthrough_cols = [*STUDENT_YEAR, "program"]
    if study:
        scores = risks_by_chosen_models(df, study, passthrough_cols)
    else:
        scores = RiskModel.load(
            spark, *VersionedFolder(spark, output, "model").required_paths()
        ).score(df, passthrough_cols)
    max_scores = scores.groupBy(*STUDENT_YEAR, "program").agg(
        F.max("risk").alias("risk")
    )
    ranked = with_row_number(
        max_scores, "risk_rank", [desc("risk"), "pidm"], by=["census_year"]
    )

    def publish(year: int) -> DataFrame:
        return ranked_list_table(spark, output, year).publish(
            ranked.filter(col("census_year") == year)
        )

    years = [
        year for (year,) in collect_summary(ranked.select("census_year").distinct())
    ]
    return union_all(map_concurrently(spark, publish, years) or [ranked])


def score_census_years(
    spark: SparkSession,
    folder: str,
    output: str,
    years: Sequence[int],
    options: FeatureOptions = DEFAULT_OPTIONS,
    study: str | None = None,
) -> DataFrame:
    """Rescore and rank the given years from current records with a saved model, without retraining."""
    predictors = build_predictor_rows(spark, folder, options).filter(
        col("census_year").isin(*years)
    )
    return rank_with_saved_model(materialise(predictors), output, study)


def at_risk_scoring(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train on the years with census-based labels, and rank students from the boundary year onwards."""
    output = output or folders.new_run_folder(spark, "at-risk")
    predictors = materialise(build_predictor_rows(spark, folder, options))
    train_on_history(predictors, options.labels.boundary_year, output)
    return rank_with_saved_model(
        predictors.filter(col("census_year") >= options.labels.boundary_year), output
    )
