"""Detect pairwise predictor interactions that the additive model misses (Lou, Caruana, Gehrke and Hooker, 2013).

A split matches a predictor's values up to a threshold, one of its categories, or its nulls. Two splits form a 2x2
table, and the contrast of its mean residuals measures the interaction that main effects cannot explain. One aggregation
computes the 2D residual histograms for all pairs. After a cumulative sum along the numeric predictors, each entry is
the cell that matches both splits, and the other three cells are derived from the marginal totals.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
)

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml.datasets import (
    NUMERIC,
    PREDICTORS,
    cells,
    is_training,
    load_modelling_and_training_rows,
)
from cohortspark.ml.delong import compute_auc_differences
from cohortspark.ml.learners import Additive
from cohortspark.ml.metrics import evaluate
from cohortspark.ml.preparation import (
    Preparation,
    Term,
    array_sql,
    bucketise_sql,
    index_lookup_sql,
)
from cohortspark.ml.risk_model import RiskModel
from cohortspark.ml.shapes import contributions
from cohortspark.ml.term_values import cells_of_cuts
from cohortspark.operators.distribution import ranked_values
from cohortspark.operators.staging import (
    collect_summary,
    create_small_dataframe,
    materialise,
    run_concurrently,
    union_all,
)
from cohortspark.sources import folders
from cohortspark.sources.stored import StoredTable

# Numeric split thresholds are the values on either side of each boundary of this many equal quantile intervals.
N_THRESHOLD_STEPS = 20
N_INTERACTION_TERMS = 5

PAIR_SCHEMA = (
    "predictor_a string, predictor_b string, limit_a double, category_a string, limit_b double, category_b string,"
    " n_a long, n_b long, n_both long, contrast double, strength double, pair_rank int"
)


class Split(NamedTuple):
    predictor: str
    limit: float | None = None
    category: str | None = None

    @property
    def selects(self) -> str:
        """Null-safe SQL predicate for the rows that match this split."""
        if self.limit is not None:
            return f"({self.predictor} <= {self.limit!r}D) IS TRUE"
        value = (
            "NULL"
            if self.category is None
            else f"STRING(X'{self.category.encode().hex()}')"
        )
        return f"{self.predictor} <=> {value}"


@dataclass(frozen=True)
class AdditiveWithInteractions(Additive):
    """Additive model that fits the interaction terms in `joint` together with the main effects."""

    joint: tuple[Term, ...] = ()

    def terms(self, preparation: Preparation) -> tuple[Term, ...]:
        return (*super().terms(preparation), *self.joint)


def _find_split_thresholds(df: DataFrame) -> dict[str, list[float]]:
    """Return each numeric predictor's values less than one rank from a quantile, including the min and max."""
    ranked_df = ranked_values(cells(df, [], NUMERIC).dropna(), ["predictor"])
    position = f"step * (total_n - 1) / {N_THRESHOLD_STEPS}"
    near_quantile = f"exists(sequence(0, {N_THRESHOLD_STEPS}), step -> running_n - n - 1 < {position} AND {position} < running_n)"
    thresholds = defaultdict(list)
    for name, value in sorted(
        collect_summary(ranked_df.filter(near_quantile).select("predictor", "value"))
    ):
        thresholds[name].append(value)
    return thresholds


def _bin_rows(df: DataFrame, preparation: Preparation) -> tuple[DataFrame, DataFrame]:
    """Return each row's `residual` and `bins`, and a broadcast table of candidate splits.

    A bin matches every split from its own index to `through`, inclusive.
    """
    thresholds = _find_split_thresholds(df)
    splits = []
    bin_exprs = []
    for name in sorted(PREDICTORS):
        null_bin, values = len(splits), list(preparation.value_counts(name))
        splits.append((null_bin, null_bin, *Split(name)))
        if name in NUMERIC:
            last_split, offset_sql = null_bin + len(thresholds[name]), bucketise_sql(
                name, thresholds[name][:-1]
            )
            splits += [
                (null_bin + i, last_split, *Split(name, limit))
                for i, limit in enumerate(thresholds[name], start=1)
            ]
        else:
            offset_sql = f"1 + {index_lookup_sql(name, values)}"
            splits += [
                (null_bin + i, null_bin + i, *Split(name, None, value))
                for i, value in enumerate(values, start=1)
            ]
        bin_exprs.append(f"{null_bin} + IF({name} IS NULL, 0, {offset_sql})")
    schema = "cut int, through int, predictor string, limit double, category string"
    binned_df = materialise(
        df.selectExpr("residual", f"{array_sql(bin_exprs, 'INT')} AS bins")
    )
    return binned_df, broadcast(create_small_dataframe(df.sparkSession, splits, schema))


def _aggregate_split_pairs(binned_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return the row count `n` and residual sum `total` for each non-empty intersection of `cut_a` and `cut_b`."""
    histogram_df = (
        binned_df.select("*", posexplode("bins").alias("position", "cut_a"))
        .selectExpr(
            "residual",
            "cut_a",
            f"explode(slice(bins, position + 1, {len(PREDICTORS)})) AS cut_b",
        )
        .groupBy("cut_a", "cut_b")
        .agg(count("*").alias("n"), F.sum("residual").alias("total"))
    )
    for split_col in ("cut_a", "cut_b"):
        histogram_df = (
            histogram_df.join(
                splits_df.selectExpr(f"cut AS {split_col}", "through"), split_col
            )
            .withColumn(split_col, explode(sequence(split_col, "through")))
            .groupBy("cut_a", "cut_b")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        )
    return materialise(histogram_df)


def find_best_splits(df: DataFrame, preparation: Preparation) -> DataFrame:
    """Return the strongest pair of splits for each predictor pair, with schema `PAIR_SCHEMA`.

    `df` should be materialised and hold the rows `preparation` was fitted on, with a `residual` column. `strength` is
    the reduction in the residual sum of squares beyond the two splits' main effects. Both `contrast` and `strength`
    are 0 if any cell is empty.
    """
    binned_df, splits_df = _bin_rows(df, preparation)
    histogram_df = _aggregate_split_pairs(binned_df, splits_df)
    marginals_df = (
        histogram_df.filter("cut_a = cut_b")
        .selectExpr("cut_a AS cut", "n", "total")
        .join(splits_df, "cut")
    )
    for side in "ab":
        suffixed_df = marginals_df.toDF(
            *[f"{name}_{side}" for name in marginals_df.columns]
        )
        histogram_df = histogram_df.join(broadcast(suffixed_df), f"cut_{side}")

    def build_cell_exprs(name: str, grand_total: float) -> list[str]:
        return [
            name,
            f"({grand_total!r}D - {name}_a - {name}_b + {name})",
            f"({name}_a - {name})",
            f"({name}_b - {name})",
        ]

    sizes, totals = map(
        build_cell_exprs,
        ("n", "total"),
        binned_df.agg(count("*"), F.sum("residual")).first(),
    )
    all_non_empty = f"least({', '.join(sizes)}) > 0"
    contrast = " ".join(
        f"{sign} {total} / {size}" for sign, total, size in zip("++--", totals, sizes)
    )
    strength = f"pow({contrast}, 2) / ({' + '.join(f'1 / {size}' for size in sizes)})"
    struct_fields = f"""
        IF({all_non_empty}, {strength}, 0D) AS strength, cut_a, cut_b, limit_a, category_a, limit_b, category_b,
        n_a, n_b, n AS n_both, IF({all_non_empty}, {contrast}, 0D) AS contrast"""
    by_pair = histogram_df.filter("predictor_a != predictor_b").groupBy(
        "predictor_a", "predictor_b"
    )
    best_splits = collect_summary(by_pair.agg(expr(f"max(struct({struct_fields}))")))
    ranked_pairs = enumerate(
        sorted(best_splits, key=lambda pair: (-pair[2].strength, *pair[:2])), start=1
    )
    rows = [
        (a, b, *stats[3:], stats.strength, rank) for rank, (a, b, stats) in ranked_pairs
    ]
    return create_small_dataframe(df.sparkSession, rows, PAIR_SCHEMA)


def build_interaction_term(pair: Row, n_rows: int) -> Term:
    """Build an interaction term from a `PAIR_SCHEMA` row, with one level per cell of its 2x2 table."""
    a, b = (
        Split(*(pair[f"{field}_{side}"] for field in Split._fields)) for side in "ab"
    )
    only_a = pair.n_a - pair.n_both
    only_b = pair.n_b - pair.n_both
    counts = {
        "neither": n_rows - pair.n_a - only_b,
        "second": only_b,
        "first": only_a,
        "both": pair.n_both,
    }
    expression = f"(2 * INT({a.selects}) + INT({b.selects}))"
    values = partial(cells_of_cuts, [tuple(a), tuple(b)])
    return Term(
        f"{a.predictor} & {b.predictor}",
        expression,
        values,
        tuple(counts),
        tuple(counts.values()),
    )


def predictor_interactions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    n_joint_terms: int = N_INTERACTION_TERMS,
) -> DataFrame:
    """Rank all predictor pairs by interaction strength and refit the additive model with the strongest.

    Writes four tables to `output`: the training `residuals`, the extended model's `contributions` on the test set, the
    `metrics` of both models, and their `auc_difference` with its confidence interval. Returns an empty DataFrame unless
    the training set contains both classes.
    """
    output = output or folders.new_run_folder(spark, "interactions")
    df, train_df = load_modelling_and_training_rows(spark, folder)
    base_model = RiskModel.fit(Additive(), train_df)
    test_df = df.filter(~is_training())
    if not base_model.classifier:
        return create_small_dataframe(spark, [], PAIR_SCHEMA)

    def publish(name: str, table_df: DataFrame) -> DataFrame:
        return StoredTable(spark, output, name).publish(table_df)

    residuals_df = base_model.score(train_df, train_df.columns).withColumn(
        "residual", expr("1 - retained - risk")
    )
    pairs_df = find_best_splits(
        publish("residuals", residuals_df), base_model.preparation
    )
    top_pairs = collect_summary(
        pairs_df.filter(f"pair_rank <= {n_joint_terms} AND strength > 0")
    )
    learner = AdditiveWithInteractions(
        joint=tuple(
            build_interaction_term(pair, base_model.preparation.n_rows)
            for pair in top_pairs
        )
    )
    models = {
        "with_pairs": RiskModel.fit(learner, train_df, base_model.preparation),
        "additive": base_model,
    }

    keep_cols = [*STUDENT_YEAR, "retained"]
    scores_df = materialise(
        union_all(
            model.score(test_df, keep_cols).withColumn("model", lit(name))
            for name, model in models.items()
        )
    )
    run_concurrently(
        spark,
        lambda: publish("contributions", contributions(models["with_pairs"], test_df)),
        lambda: publish("metrics", evaluate(scores_df, ["model"])),
        lambda: publish(
            "auc_difference", compute_auc_differences(scores_df, list(models), by=())
        ),
    )
    return pairs_df
