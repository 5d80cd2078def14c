"""Experiments on all four datasets combined: tuning, model comparison, class balancing and feature ablation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, get, lit

from cohortspark.ml.balancing import balanced, group_scales, mean_filled_numbers
from cohortspark.ml.datasets import (
    N_FOLDS,
    PREDICTORS,
    TRAINING_FOLDS,
    is_training,
    load_modelling_and_training_rows,
)
from cohortspark.ml.learners import Additive, Forest, Lasso
from cohortspark.ml.metrics import COUNTS, RATES, evaluate
from cohortspark.ml.preparation import learn_preparation
from cohortspark.ml.risk_model import RiskModel
from cohortspark.ml.trials import (
    Split,
    fold_splits,
    held_out_scores,
    trial_metrics,
    with_choice,
)
from cohortspark.operators.staging import (
    map_concurrently,
    create_small_dataframe,
    materialise,
    union_all,
)
from cohortspark.sources import folders
from cohortspark.sources.stored import StoredTable

TUNING_CANDIDATES = (
    *(Lasso(penalty) for penalty in (0.03, 0.01, 0.001)),
    *(Forest(depth) for depth in (3, 6, 9)),
    *(Additive(steps) for steps in (4, 8, 16)),
)

DEMOGRAPHIC_PREDICTORS = """
    age_at_start_fall nation_of_citizenship ipeds_race gender citz_code first_generation state_status residency
""".split()

AID_PREDICTORS = """
    first_offer last_offer weighted_offer total_student_loan_in_season total_scholarships_in_season
    family_income_category_in_aidy pell_grant_recipient
""".split()

PREDICTOR_GROUPS = {
    "none": [],
    "demographic": DEMOGRAPHIC_PREDICTORS,
    "aid": AID_PREDICTORS,
    "academic": [
        name
        for name in PREDICTORS
        if name not in DEMOGRAPHIC_PREDICTORS + AID_PREDICTORS
    ],
    "all": PREDICTORS,
}

REPORTED_METRICS = ("n_train", "n_test", "n_test_leavers", *COUNTS, *RATES)


def cross_validated_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate three settings per model on the four training folds and flag each model's best by ROC-AUC."""
    _, training = load_modelling_and_training_rows(spark, folder)
    splits = fold_splits(training, TRAINING_FOLDS)
    metrics = trial_metrics(
        held_out_scores(splits, TUNING_CANDIDATES), splits, TUNING_CANDIDATES
    )
    return with_choice(metrics, "model").select(
        "model",
        col("setting").cast("decimal(5,3)"),
        get(lit(list(TRAINING_FOLDS)), "split_no").alias("fold"),
        "n_train",
        col("n_test").alias("n_valid"),
        "roc_auc",
        "mean_roc_auc",
        "chosen",
    )


def model_comparison(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare the three models on the same five folds. Stores the out-of-fold scores and computes metrics from them."""
    learners = (Lasso(), Forest(), Additive())
    rows, _ = load_modelling_and_training_rows(spark, folder)
    splits = fold_splits(rows, range(N_FOLDS))
    model_name = get(lit([learner.name for learner in learners]), "learner_no")
    table = StoredTable(
        spark, output or folders.new_run_folder(spark, "comparison"), "held_out_risks"
    )
    scores = table.publish(
        held_out_scores(splits, learners).withColumn("model", model_name)
    )
    return trial_metrics(scores, splits, learners).selectExpr(
        "model", "split_no AS fold", *REPORTED_METRICS
    )


def smote_recall_effect(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Evaluate the same LASSO with and without SMOTE on the real test rows, and store their risk scores."""
    rows, training = load_modelling_and_training_rows(spark, folder)
    scales = group_scales(training)
    oversampled = materialise(balanced(training, scales))
    original = oversampled.filter(~col("is_synthetic"))
    test = mean_filled_numbers(rows.filter(~is_training()), scales)
    preparation = learn_preparation(original, with_bins=False)
    splits = [Split(original, preparation, test), Split(oversampled, preparation, test)]

    balancing = get(lit(["none", "smote"]), "split_no").alias("balancing")
    n_train = get(lit([preparation.n_rows, oversampled.count()]), "split_no").cast(
        "long"
    )
    table = StoredTable(
        spark, output or folders.new_run_folder(spark, "smote-effect"), "test_risks"
    )
    scores = table.publish(held_out_scores(splits, [Lasso()]).select(balancing, "*"))
    return (
        trial_metrics(scores, splits, [Lasso()])
        .withColumn("n_train", n_train)
        .select(balancing, *REPORTED_METRICS)
    )


def feature_group_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a LASSO attrition model on demographic, academic or aid features alone, on all features and on none."""
    rows, training = load_modelling_and_training_rows(spark, folder)
    test = rows.filter(~is_training())
    preparation = learn_preparation(training, with_bins=False)

    def score_group(group: str) -> DataFrame:
        if predictors := PREDICTOR_GROUPS[group]:
            scores = RiskModel.fit(
                Lasso(predictors=predictors), training, preparation
            ).score(test, ["retained"])
        else:
            scores = test.select(
                "retained",
                lit(preparation.n_leavers / max(preparation.n_rows, 1)).alias("risk"),
            )
        return scores.withColumn("feature_group", lit(group))

    metrics = evaluate(
        union_all(map_concurrently(spark, score_group, PREDICTOR_GROUPS)),
        ["feature_group"],
    )
    valid_metrics = metrics.filter(
        col("roc_auc").isNotNull() & lit(preparation.has_both_classes)
    )
    group_sizes = [
        (name, len(columns), preparation.n_rows)
        for name, columns in PREDICTOR_GROUPS.items()
    ]
    return (
        create_small_dataframe(
            spark, group_sizes, "feature_group string, n_predictors int, n_train long"
        )
        .withColumn("n_test", lit(test.count()).cast("long"))
        .join(
            broadcast(valid_metrics.select("feature_group", "roc_auc", "log_loss")),
            "feature_group",
            "left",
        )
    )
