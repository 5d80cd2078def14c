"""Fit, score, save and load a student attrition model together with its preprocessing."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortspark.functions.numbers import array_sum, logistic
from cohortspark.ml.datasets import (
    PREDICTORS,
    ROW_COLUMNS,
    repartition_deterministically,
)
from cohortspark.ml.learners import (
    LEARNERS,
    BINARY_LABEL_METADATA,
    Forest,
    Learner,
    Neural,
    element_at_sql,
)
from cohortspark.ml.logistic import LogisticFit
from cohortspark.ml.networks import Networks
from cohortspark.ml.preparation import Preparation, Term, learn_preparation
from cohortspark.ml.term_values import Values, labelled, picked, scaled
from cohortspark.operators.blocks import pack_blocks
from cohortspark.sources import folders

# Risk assigned to every row when the training data did not contain both classes.
DEFAULT_RISK = 0.5

INTERCEPT = "(intercept)"


def leaver_label() -> Column:
    return F.expr("DOUBLE(1 - retained)").alias("label", metadata=BINARY_LABEL_METADATA)


def repartition_predictors(training_df: DataFrame) -> DataFrame:
    return repartition_deterministically(training_df).select("retained", *PREDICTORS)


def encode_predictors(
    learner: Learner, predictors_df: DataFrame, preparation: Preparation
) -> DataFrame:
    """Encode `repartition_predictors` output, packed or not, as `label` (1 for leavers) and the learner's columns."""
    return pack_blocks(predictors_df, partial(labelled, learner.columns(preparation)))


def prepare_training_inputs(
    learner: Learner, training_df: DataFrame, preparation: Preparation
) -> DataFrame:
    """Repartition, encode and checkpoint the training data so that it is not re-encoded on every pass."""
    return encode_predictors(learner, repartition_predictors(training_df), preparation)


@dataclass(frozen=True)
class RiskModel:
    """A fitted attrition model. `classifier` is None if the training data did not contain both classes."""

    learner: Learner
    preparation: Preparation
    classifier: LogisticFit | RandomForestClassificationModel | Networks | None = None

    @classmethod
    def fit(
        cls,
        learner: Learner,
        training_df: DataFrame,
        preparation: Preparation | None = None,
    ) -> RiskModel:
        """Fit the model on `training_df`, and the preprocessing too unless `preparation` is given."""
        preparation = preparation or learn_preparation(training_df, learner.needs_bins)
        if not preparation.has_both_classes:
            return cls(learner, preparation)
        return cls(
            learner,
            preparation,
            learner.fit(
                prepare_training_inputs(learner, training_df, preparation), preparation
            ),
        )

    @cached_property
    def terms(self) -> tuple[Term, ...]:
        return self.learner.terms(self.preparation) if self.classifier else ()

    def score(self, df: DataFrame, keep_cols: Sequence[str] = ROW_COLUMNS) -> DataFrame:
        """Return `keep_cols` and `risk`, the probability of leaving. Null and unseen values are supported."""
        if self.classifier is None:
            return df.select(*keep_cols, lit(DEFAULT_RISK).alias("risk"))
        if isinstance(self.learner, Neural):
            inputs_df = self.learner.inputs(self.preparation, df, keep_cols).withColumn(
                "parts", self.classifier.parts()
            )
            return inputs_df.select(
                *keep_cols, logistic(array_sum("parts")).alias("risk")
            )
        if isinstance(self.learner, Forest):
            # Copy the model to drop its training summary, which would serialise the whole session into every task.
            scored_df = self.classifier.copy().transform(
                self.preparation.vectorise(df, self.terms, keep_cols)
            )
            return scored_df.select(
                *keep_cols, vector_to_array(col("probability"))[1].alias("risk")
            )
        contributions_sql = ", ".join(
            [f"{self.intercept!r}D", *self.log_odds_parts().values()]
        )
        log_odds = array_sum(F.expr(f"array({contributions_sql})"))
        return self.preparation.attach(df).select(
            *keep_cols, logistic(log_odds).alias("risk")
        )

    def risk_values(self) -> Values:
        """Return the equivalent of `score` as a function of an Arrow batch within a task. Forests use `ForestTop`."""
        if self.classifier is None:
            return lambda batch: np.full(len(batch), DEFAULT_RISK)
        if isinstance(self.learner, Neural):
            networks, (numeric_fn, slots_fn) = (
                self.classifier,
                self.learner.columns(self.preparation).values(),
            )
            intercept = networks.weights[0]
            contribution_fns = [
                lambda batch: networks.forward(numeric_fn(batch), slots_fn(batch))[
                    0
                ].sum(axis=1)
            ]
        else:
            intercept = self.intercept
            contribution_fns = [
                (
                    partial(picked, weights, term.values)
                    if term.levels
                    else partial(scaled, *weights, term.values)
                )
                for term, weights in self.weights()
                if any(weights)
            ]

        def score_batch(batch: pa.RecordBatch) -> np.ndarray:
            log_odds = sum(
                (fn(batch) for fn in contribution_fns), np.full(len(batch), intercept)
            )
            with np.errstate(over="ignore"):
                return 1 / (1 + np.exp(-log_odds))

        return score_batch

    @property
    def intercept(self) -> float:
        return self.classifier.intercept if self.classifier else 0.0

    def weights(self) -> list[tuple[Term, list[float]]]:
        """Return each term of a linear model with its coefficients."""
        coefficients = iter(self.classifier.coefficients if self.classifier else ())
        return [
            (term, list(islice(coefficients, len(term.names)))) for term in self.terms
        ]

    def non_zero_coefficients(self) -> list[tuple[str, float]]:
        """Return (name, value) pairs for a linear model's non-zero coefficients, including the intercept."""
        named_weights = [
            pair
            for term, weights in self.weights()
            for pair in zip(term.names, weights)
        ]
        return [
            (name, weight)
            for name, weight in [(INTERCEPT, self.intercept), *named_weights]
            if weight
        ]

    def log_odds_parts(self) -> dict[str, str]:
        """Return a SQL expression for the log-odds contribution of each predictor that a linear model uses.

        The expressions must be evaluated on the output of `Preparation.attach`.
        """
        contributions = defaultdict(list)
        for term, weights in self.weights():
            if any(weights):
                expr = (
                    element_at_sql(weights, term.expression)
                    if term.levels
                    else f"{weights[0]!r}D * {term.expression}"
                )
                contributions[term.predictor].append(expr)
        return {name: f"({' + '.join(exprs)})" for name, exprs in contributions.items()}

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to `folder`, which must not already contain one."""
        metadata = {
            "kind": self.learner.name,
            "learner": asdict(self.learner),
            "preparation": asdict(self.preparation),
        }
        if isinstance(self.classifier, Networks):
            metadata["networks"] = {
                **asdict(self.classifier),
                "weights": self.classifier.weights.tolist(),
            }
        elif isinstance(self.classifier, LogisticFit):
            metadata["logistic"] = asdict(self.classifier)
        elif self.classifier:
            self.classifier.save(folders.join_path(folder, "classifier"))
        folders.write_text(
            spark, folders.join_path(folder, "model.json"), json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModel:
        metadata = json.loads(
            folders.read_text(spark, folders.join_path(folder, "model.json"))
        )
        learner = LEARNERS[metadata["kind"]](**metadata["learner"])
        preparation = Preparation(**metadata["preparation"])
        if not preparation.has_both_classes:
            return cls(learner, preparation)
        if params := metadata.get("networks"):
            return cls(
                learner,
                preparation,
                Networks(**params | {"weights": np.array(params["weights"])}),
            )
        if params := metadata.get("logistic"):
            return cls(learner, preparation, LogisticFit(**params))
        return cls(
            learner,
            preparation,
            RandomForestClassificationModel.load(
                folders.join_path(folder, "classifier")
            ),
        )
