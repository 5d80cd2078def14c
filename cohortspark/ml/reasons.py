"""Explain each student's random forest risk score with per-predictor SHAP values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, get, lit, posexplode_outer

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml.datasets import (
    PREDICTORS,
    ROW_COLUMNS,
    load_modelling_and_training_rows,
)
from cohortspark.ml.learners import Forest
from cohortspark.ml.preparation import array_sql
from cohortspark.ml.risk_model import DEFAULT_RISK, RiskModel
from cohortspark.ml.tree_shap import Node, Trees, read_trees
from cohortspark.operators.arrays import ROWS_PER_BATCH, to_lists, to_matrix
from cohortspark.sources import folders
from cohortspark.sources.stored import VersionedFolder


def _ranked_contributions(
    trees: Trees, feature_names: Sequence[str], features: Column
) -> Column:
    """Return an array of (`feature`, `contribution`) structs, sorted by descending contribution, then by name."""
    name_order = np.argsort(feature_names).astype(np.int32)

    def explain_batch(batch: pa.Array) -> pa.Array:
        chunks = np.array_split(
            to_matrix(batch), len(batch) // (2 * ROWS_PER_BATCH) + 1
        )
        shap_values = np.vstack([trees.shapley_values(chunk) for chunk in chunks])
        ranked = name_order[
            np.argsort(-shap_values[:, name_order], axis=1, kind="stable")
        ]
        fields = {
            "feature": ranked.ravel(),
            "contribution": np.take_along_axis(shap_values, ranked, axis=1).ravel(),
        }
        return to_lists(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)),
            len(name_order),
        )

    return arrow_udf(
        explain_batch, "array<struct<feature: int, contribution: double>>"
    )(features)


def explain_saved_forest(
    df: DataFrame, path: str, keep_cols: Sequence[str] = ROW_COLUMNS
) -> DataFrame:
    """Explain the predictions of the random forest `RiskModel` saved at `path`, without a shuffle.

    Returns one row per input row and `predictor`. `contribution` is the exact Shapley value, so an input row's
    contributions plus `base_risk` sum to its `risk`. `reason_rank` is 1 for the highest contribution. The input may
    be new data, including null and unseen values.
    """
    model = RiskModel.load(df.sparkSession, path)
    if not isinstance(model.learner, Forest):
        raise ValueError(
            f"{path} holds a model of the kind {model.learner.name}, and no forest"
        )
    if model.classifier:
        trees = read_trees(df.sparkSession, folders.join_path(path, "classifier"))
        terms = {term.predictor: term.expression for term in model.terms}
    else:
        trees = Trees((Node(1.0, DEFAULT_RISK),))
        terms = dict.fromkeys(PREDICTORS, "0D")
    reasons = _ranked_contributions(
        trees, list(terms), expr(array_sql(terms.values(), "DOUBLE"))
    )
    scored_df = model.preparation.attach(model.score(df, df.columns))
    explained_df = scored_df.select(*keep_cols, "risk", reasons.alias("reasons"))
    return explained_df.select(
        "*", posexplode_outer("reasons").alias("place", "reason")
    ).select(
        *keep_cols,
        get(lit(list(terms)), "reason.feature").alias("predictor"),
        "reason.contribution",
        (col("place") + 1).alias("reason_rank"),
        lit(trees.base_risk()).alias("base_risk"),
        "risk",
    )


def forest_risk_reasons(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the random forest and return each predictor's contribution to the risk of every student-year.

    The model is saved to `output`, along with its preprocessing parameters and the training weight of every branch.
    """
    modelling_df, training_df = load_modelling_and_training_rows(spark, folder)
    with VersionedFolder(
        spark, output or folders.new_run_folder(spark, "forest")
    ).new_version() as path:
        RiskModel.fit(Forest(), training_df).save(spark, path)
    return explain_saved_forest(modelling_df, path).select(
        *STUDENT_YEAR,
        "predictor",
        "fold",
        "retained",
        "contribution",
        "reason_rank",
        "base_risk",
        "risk",
    )
