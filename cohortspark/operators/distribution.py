"""Exact quantiles and equal-frequency bins, computed from value counts.

The column expressions in this module operate on the output of `ranked_values`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when

from cohortspark.operators.ordering import with_running_totals


def ranked_values(df: DataFrame, by: Sequence[str], **sums: Column) -> DataFrame:
    """Return one row per group and distinct `value`, including null, with cumulative counts by ascending value.

    `n` is the number of occurrences, or 0 for null. `running_n` and `total_n` are its running and group totals. Each
    additional aggregate in `sums` also gets `running_` and `total_` columns.
    """
    extra_aggs = [F.sum(column).alias(name) for name, column in sums.items()]
    counts_df = df.groupBy(*by, "value").agg(count("value").alias("n"), *extra_aggs)
    return with_running_totals(counts_df, ["n", *sums], ["value"], by)


def quantile(share: float) -> Column:
    """Return an aggregate expression for the quantile at `share` (0 to 1), using linear interpolation."""

    def value_at(position: Column) -> Column:
        return F.min(when(col("running_n") > position, col("value")))

    position = (col("total_n") - 1) * share
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def frequency_bin(n_bins: int) -> Column:
    """Return the value's bin from 1 to `n_bins`, based on the fraction of smaller values. Ties share a bin."""
    return expr(
        f"IF(value IS NULL, 0, CAST(1 + {n_bins} * (running_n - n) DIV total_n AS INT))"
    )
