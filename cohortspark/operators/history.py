"""Latest-record and point-in-time aggregations over an entity's history."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from cohortspark.functions.codes import any_of


def latest_record(condition: Column, **order_by: Column) -> Column:
    """Return an aggregate expression for the maximum struct of the `order_by` fields among rows matching `condition`.

    Fields are compared in the order given, with nulls lowest. Unlike a ranking window, this aggregates before the
    shuffle, so even a heavily skewed entity costs one row per task. It also works on streaming DataFrames.
    """
    return F.max(
        when(
            condition,
            struct(*[column.alias(name) for name, column in order_by.items()]),
        )
    )


@dataclass(frozen=True)
class Measure:
    """A metric computed from sums over the history rows that match a snapshot row.

    `counts` is the filter condition and may reference both sides of the join. `formula` receives the sum of each
    column in `amounts`.
    """

    name: str
    counts: Column
    amounts: Sequence[str]
    formula: Callable[..., Column]


def _build_measure_columns(measures: Sequence[Measure]) -> list[Column]:
    agg_exprs = []
    for measure in measures:
        sums = [
            F.sum(when(measure.counts, col(col_name))) for col_name in measure.amounts
        ]
        agg_exprs.append(measure.formula(*sums).alias(measure.name))
        agg_exprs.append((count_if(measure.counts) > 0).alias(f"has_{measure.name}"))
    return agg_exprs


def point_in_time(
    snapshots_df: DataFrame,
    history_df: DataFrame,
    entity_col: str,
    period_col: str,
    measures: Sequence[Measure],
) -> DataFrame:
    """Compute all `measures` per entity and period with one join and one aggregation.

    A snapshot row is kept if a history row matches it for any measure. `has_<name>` distinguishes a measure with no
    matching rows from one whose values are all null. Pre-aggregate `history_df` to the grain the conditions need, so
    that each entity's join fan-out is bounded by the number of calendar periods.
    """
    joined_df = snapshots_df.join(history_df, entity_col).filter(
        any_of(measure.counts for measure in measures)
    )
    return joined_df.groupBy(entity_col, period_col).agg(
        *_build_measure_columns(measures)
    )


def with_point_in_time(
    df: DataFrame, history_df: DataFrame, entity_col: str, measures: Sequence[Measure]
) -> DataFrame:
    """Like `point_in_time`, but keep every snapshot row and column of `df`, whose rows must be distinct.

    The result stays partitioned by `entity_col`, so further histories can be joined without reshuffling it.
    """
    return (
        df.join(history_df, entity_col, "left")
        .groupBy(df.columns)
        .agg(*_build_measure_columns(measures))
    )
