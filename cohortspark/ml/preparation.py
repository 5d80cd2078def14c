"""Feature preprocessing: learn predictor statistics before fitting and use them to build feature vectors.

A `Preparation` lists every category in its training data, however rare, so it is as large as its model's
coefficients. Like the coefficients, it is embedded in the query plan and saved with the model.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from cohortspark.ml import term_values
from cohortspark.ml.datasets import (
    CATEGORICAL,
    NUMERIC,
    repartition_deterministically,
    cells,
    is_leaver,
)
from cohortspark.ml.scaling import learn_scales, standard_score
from cohortspark.operators.distribution import frequency_bin
from cohortspark.operators.ordering import with_running_totals
from cohortspark.operators.staging import collect_summary, run_concurrently

# Number of equal-frequency bins that are merged to build step functions of numeric predictors.
MAX_BINS = 32

MISSING = "(missing)"


@dataclass(frozen=True)
class Term:
    """A model input derived from one predictor, computed in SQL by `expression` or inside a task by `values`.

    A term without `levels` is numeric. Otherwise it is an index into `levels` and is one-hot encoded, with null
    encoded as all zeros. `counts` holds the number of training rows per level.
    """

    predictor: str
    expression: str
    values: term_values.Values = field(compare=False, repr=False)
    levels: tuple[str, ...] = ()
    counts: tuple[int, ...] = ()

    @property
    def names(self) -> list[str]:
        return [f"{self.predictor}={level}" for level in self.levels] or [
            self.predictor
        ]


def array_sql(expressions: Iterable[str], element_type: str) -> str:
    """Build SQL for an array of many long `expressions`, such as all terms of a model.

    The higher-order function stops Spark's codegen from compiling them into one method that is too large for the JVM
    to optimise, which would be about three times slower.
    """
    return f"transform(array({', '.join(expressions)}), element -> CAST(element AS {element_type}))"


def literal_sql(value: object, schema: str) -> str:
    """Build SQL for a literal of any size and content. Spark parses it once, during plan optimisation."""
    return f"from_json(STRING(X'{json.dumps(value).encode().hex()}'), '{schema}')"


def index_lookup_sql(name: str, values: Sequence[str]) -> str:
    """Build SQL for the index of a column's value in `values`, or null if absent. Spark scans maps and arrays
    linearly, so this uses a hash table whose buckets are maps with about one entry each.
    """
    buckets = [{} for _ in range(len(values) + 1)]
    for index, value in enumerate(values):
        buckets[zlib.crc32(value.encode()) % len(buckets)][value] = index
    return f"{literal_sql(buckets, 'array<map<string, int>>')}[INT(crc32({name}) % {len(buckets)})][{name}]"


def bucketise_sql(name: str, edges: Sequence[float], first_bucket: int = 1) -> str:
    """Build SQL that finds a value's bucket by binary search over the ascending `edges`."""
    if not edges:
        return str(first_bucket)
    middle = len(edges) // 2
    lower = bucketise_sql(name, edges[:middle], first_bucket)
    upper = bucketise_sql(name, edges[middle + 1 :], first_bucket + middle + 1)
    return f"IF({name} <= {edges[middle]!r}D, {lower}, {upper})"


@dataclass(frozen=True)
class Preparation:
    """Preprocessing statistics for one training set.

    scales: count, mean, spread, low and high of each numeric predictor.
    categories: all values of each categorical predictor, including null, most frequent first, as
        [value, row count, leaver count].
    bins: the non-empty, unmerged bins of each numeric predictor as [bin number, max value, row count], if requested.
    """

    n_rows: int
    n_leavers: int
    scales: dict[str, dict[str, float | None]]
    categories: dict[str, list[list]]
    bins: dict[str, list[list]]

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_leavers < self.n_rows

    def value_counts(self, name: str) -> dict[str, int]:
        """Return the training row count of each non-null value, most frequent first."""
        return {
            value: n_rows
            for value, n_rows, _ in self.categories.get(name, [])
            if value is not None
        }

    def score_term(self, name: str) -> Term:
        """Build the z-score term for a numeric predictor."""
        mean = self.scales[name]["mean"]
        std = self.scales[name]["spread"]
        return Term(
            name,
            standard_score(name),
            partial(term_values.standard_scores, name, mean, std),
        )

    def category_term(self, name: str) -> Term:
        """Build a term with one level per training value, followed by one for null. Unseen values get no level."""
        counts = self.value_counts(name)
        index_sql = (
            f"IF({name} IS NULL, {len(counts)}, {index_lookup_sql(name, list(counts))})"
        )
        values = partial(term_values.positions, name, [*counts, None])
        return Term(
            name,
            index_sql,
            values,
            (*counts, MISSING),
            (*counts.values(), self.n_rows - sum(counts.values())),
        )

    def missing_term(self, name: str) -> Term:
        """Build the missing-value indicator for a numeric predictor."""
        values = partial(term_values.missing_marks, name)
        n_missing = self.n_rows - self.scales[name]["count"]
        return Term(
            name, f"IF({name} IS NULL, 0, NULL)", values, (MISSING,), (n_missing,)
        )

    def intervals(
        self, name: str, n_bins: int
    ) -> list[tuple[float | None, float | None, int]]:
        """Return up to `n_bins` right-closed quantile bins as (lower, upper, row count). Outer bounds are None."""
        merged = [
            list(run)
            for _, run in groupby(
                self.bins.get(name, []), lambda b: (b[0] - 1) * n_bins // MAX_BINS
            )
        ]
        edges = [run[-1][1] for run in merged[:-1]]
        return list(
            zip(
                [None, *edges],
                [*edges, None],
                [sum(n_rows for _, _, n_rows in run) for run in merged],
            )
        )

    def interval_term(self, name: str, n_bins: int) -> Term:
        """Build a binned term with one level for null, followed by one per interval."""
        intervals = self.intervals(name, n_bins) or [(None, None, 0)]
        edges = [upper for _, upper, _ in intervals[:-1]]
        counts = [n_rows for _, _, n_rows in intervals]
        levels = (
            MISSING,
            *(f"through {edge}" for edge in edges),
            f"above {edges[-1]}" if edges else "any",
        )
        index_sql = f"IF({name} IS NULL, 0, {bucketise_sql(name, edges)})"
        values = partial(term_values.interval_numbers, name, edges)
        return Term(
            name, index_sql, values, levels, (self.n_rows - sum(counts), *counts)
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the constant `scales` column that term expressions may reference."""
        schema = ", ".join(
            f"{name} struct<mean: double, spread: double>" for name in NUMERIC
        )
        return df.withColumn("scales", expr(literal_sql(self.scales, schema)))

    def vectorise(
        self, df: DataFrame, terms: Sequence[Term], keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return `keep_cols` and a `features` vector of the numeric and one-hot encoded terms, in order."""

        def to_column(index: int, term: Term) -> Column:
            if not term.levels:
                return expr(term.expression).alias(f"term_{index}")
            # Nulls map to an extra last level, which the encoder drops. Declaring the level count avoids a scan in fit.
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": len(term.levels) + 1}
            }
            return expr(f"nvl({term.expression}, {len(term.levels)})").alias(
                f"level_{index}", metadata=metadata
            )

        stages = [
            VectorAssembler(
                inputCols=[f"term_{index}" for index in range(len(terms))],
                outputCol="features",
            )
        ]
        if nominal_indices := [
            index for index, term in enumerate(terms) if term.levels
        ]:
            inputs, outputs = (
                [f"{prefix}_{index}" for index in nominal_indices]
                for prefix in ("level", "term")
            )
            stages.insert(0, OneHotEncoder(inputCols=inputs, outputCols=outputs))
        terms_df = self.attach(df).select(
            *keep_cols, *[to_column(*indexed_term) for indexed_term in enumerate(terms)]
        )
        return (
            Pipeline(stages=stages)
            .fit(terms_df)
            .transform(terms_df)
            .select(*keep_cols, "features")
        )


EMPTY_PREPARATION = Preparation(0, 0, {}, {}, {})


@dataclass(frozen=True)
class GroupOverlap:
    """Overlapping group membership: `copies` emits a row once per group, based only on the columns in `parts`."""

    parts: Sequence[str]
    copies: Callable[[DataFrame], DataFrame]


def _class_counts() -> list[Column]:
    return [count("*").alias("n_rows"), count_if(is_leaver()).alias("n_leavers")]


def _value_counts(
    train_df: DataFrame,
    by: str,
    predictors: Sequence[str],
    overlap: GroupOverlap | None,
) -> DataFrame:
    """Count rows and leavers per group, predictor and value. Overlapping groups replicate counts, not input rows."""
    group_cols = overlap.parts if overlap else [by]
    value_cols = ["predictor", "value"]
    counts_df = (
        cells(train_df, [*group_cols, "retained"], predictors)
        .groupBy(*group_cols, *value_cols)
        .agg(*_class_counts())
    )
    if not overlap:
        return counts_df
    return (
        overlap.copies(counts_df)
        .groupBy(by, *value_cols)
        .agg(*[F.sum(name).alias(name) for name in ("n_rows", "n_leavers")])
    )


def _learn_categories(
    train_df: DataFrame, by: str, overlap: GroupOverlap | None
) -> dict[object, dict[str, list]]:
    counts_df = _value_counts(train_df, by, CATEGORICAL, overlap)
    categories = defaultdict(dict)
    for group, predictor, *stats in sorted(
        collect_summary(counts_df), key=lambda row: (-row.n_rows, row.value or "")
    ):
        categories[group].setdefault(predictor, []).append(stats)
    return categories


def learn_bins(
    train_df: DataFrame, by: str, overlap: GroupOverlap | None = None
) -> dict[object, dict[str, list]]:
    """Compute the equal-frequency bins (`Preparation.bins`) for each group."""
    counts_df = _value_counts(train_df, by, NUMERIC, overlap).selectExpr(
        by, "predictor", "value", "n_rows AS n"
    )
    ranked_df = with_running_totals(
        counts_df.dropna(subset="value"), ["n"], ["value"], [by, "predictor"]
    )
    bins_df = ranked_df.groupBy(by, "predictor", frequency_bin(MAX_BINS)).agg(
        F.max("value"), F.sum("n")
    )
    bins = defaultdict(dict)
    for group, predictor, *stats in sorted(collect_summary(bins_df)):
        bins[group].setdefault(predictor, []).append(stats)
    return bins


def learn_preparations(
    train_df: DataFrame,
    by: str,
    with_bins: bool = True,
    known_scales: DataFrame | None = None,
    overlap: GroupOverlap | None = None,
) -> dict[object, Preparation]:
    """Learn one `Preparation` per value of the low-cardinality column `by`, in shared passes over the data.

    Passing `known_scales` avoids the shuffle needed to compute the scales. With an `overlap`, its `copies` adds `by`.
    """
    grouped_df = overlap.copies(train_df) if overlap else train_df
    class_counts, scales, categories, bins = run_concurrently(
        train_df.sparkSession,
        lambda: collect_summary(grouped_df.groupBy(by).agg(*_class_counts())),
        lambda: dict(
            collect_summary(
                known_scales
                or learn_scales(repartition_deterministically(grouped_df), by)
            )
        ),
        lambda: _learn_categories(train_df, by, overlap),
        lambda: learn_bins(train_df, by, overlap) if with_bins else {},
    )
    return {
        group: Preparation(
            *counts,
            scales[group].asDict(recursive=True),
            categories[group],
            bins.get(group, {}),
        )
        for group, *counts in class_counts
    }


def learn_preparation(train_df: DataFrame, with_bins: bool = True) -> Preparation:
    """Learn a single `Preparation` from all of `train_df`."""
    return learn_preparations(train_df.withColumn("all", lit(0)), "all", with_bins).get(
        0, EMPTY_PREPARATION
    )
