"""Means and standard deviations of numeric columns, computed separately for a few groups such as datasets or folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortspark.ml.datasets import NUMERIC


def learn_scales(
    training_df: DataFrame, group_col: str, columns: Sequence[str] = NUMERIC
) -> DataFrame:
    """Return one row per group with a `scales` struct that has a field of statistics for each column.

    Each field holds the `count`, `mean`, minimum (`low`), maximum (`high`) and population standard deviation (`spread`)
    of the non-null values. `spread` is null unless there are at least two distinct values.
    """
    fields_sql = ", ".join(f"""struct(
            avg({name}) AS mean, IF(min({name}) < max({name}), stddev_pop({name}), NULL) AS spread,
            min({name}) AS low, max({name}) AS high, count({name}) AS count
        ) AS {name}""" for name in columns)
    return training_df.groupBy(group_col).agg(expr(f"struct({fields_sql}) AS scales"))


def with_scales(df: DataFrame, scales_df: DataFrame, group_col: str) -> DataFrame:
    return df.join(broadcast(scales_df.select(group_col, "scales")), group_col, "left")


def standard_score(name: str) -> str:
    """Return SQL for a column's z-score, which is 0 for a null value or a constant column."""
    return f"coalesce(({name} - scales.{name}.mean) / scales.{name}.spread, 0D)"


def fill_mean_sql(name: str) -> str:
    """Return SQL that imputes a column's nulls with its mean."""
    return f"coalesce({name}, scales.{name}.mean)"
