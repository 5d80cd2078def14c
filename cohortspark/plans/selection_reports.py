"""Report on model selection results: significance of AUC differences, and feature importance for neural models.

`compare_selected_models` and `explain_neural_models` take stored datasets and the corresponding output folder of
`select_models`. Neither fits any models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.ml.datasets import is_training, load_modelling_rows
from cohortspark.ml.delong import compute_auc_differences, score_with_rules
from cohortspark.ml.learners import LEARNERS, Neural
from cohortspark.ml.neural import NeuralAdditiveModel, ranked_by_contribution
from cohortspark.ml.risk_model import RiskModel
from cohortspark.operators.staging import collect_summary, run_concurrently
from cohortspark.plans.model_selection import (
    SELECTION_DESIGN,
    stored_dataset_model_selection,
)
from cohortspark.plans.model_study import StudyDesign
from cohortspark.reports.warning_rules import GPA_RULE
from cohortspark.settings import DEFAULT_OPTIONS, FeatureOptions
from cohortspark.sources import folders
from cohortspark.sources.stored import StoredTable


def compare_selected_models(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Store and return paired test-set ROC-AUC differences among the selected models and the low-GPA baseline rule."""
    model_names = {
        row.model
        for row in collect_summary(StoredTable(spark, output, "selection").read())
    }
    rule_scores = score_with_rules(
        load_modelling_rows(spark, folder).filter(~is_training()), GPA_RULE
    )
    scores = (
        StoredTable(spark, output, "predictions")
        .read()
        .select(rule_scores.columns)
        .union(rule_scores)
    )
    differences = compute_auc_differences(
        scores, [*(name for name in LEARNERS if name in model_names), *GPA_RULE]
    )
    return StoredTable(spark, output, "auc_differences").publish(differences)


def explain_neural_models(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Rank each dataset's predictors by their contribution to the log-odds of leaving in its saved neural model.

    The ranking, the contributions for every training row and the shape functions are stored alongside the models.
    """
    selection = collect_summary(
        StoredTable(spark, output, "selection")
        .read()
        .filter(f"model = '{Neural.name}'")
    )
    if not selection:
        raise ValueError(f"The selection in {output} has no neural models")
    models = NeuralAdditiveModel(
        {row.dataset: RiskModel.load(spark, row.model_path) for row in selection}
    )
    training_df = load_modelling_rows(spark, folder).filter(is_training())

    def publish(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, output, f"neural_{name}").publish(df)

    contributions, _ = run_concurrently(
        spark,
        lambda: publish("contributions", models.contributions(training_df)),
        lambda: publish(
            "shape_functions",
            models.with_bins_of(training_df).shape_functions(training_df),
        ),
    )
    return publish("importances", ranked_by_contribution(contributions))


def _run_selection_job(
    spark: SparkSession,
    folder: str,
    output: str | None,
    options: FeatureOptions,
    design: StudyDesign,
) -> tuple[str, str]:
    """Run model selection, and return its datasets folder and results folder."""
    output = output or folders.new_run_folder(spark, "selection")
    stored_dataset_model_selection(spark, folder, output, options, design)
    return folders.join_path(output, "datasets"), output


def model_auc_differences(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
    design: StudyDesign = SELECTION_DESIGN,
) -> DataFrame:
    """Run model selection, and test for significant AUC differences among the models and the GPA rule."""
    return compare_selected_models(
        spark, *_run_selection_job(spark, folder, output, options, design)
    )


def neural_feature_importance(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
    design: StudyDesign = SELECTION_DESIGN,
) -> DataFrame:
    """Run model selection, and rank each dataset's predictors by their importance in its tuned neural model."""
    return explain_neural_models(
        spark, *_run_selection_job(spark, folder, output, options, design)
    )
