"""Row numbers and running totals over groups too large for one task.

A window function sends each group to a single task. These operators range-partition and sort the rows instead, process
each partition independently, and exchange only one subtotal per group and partition. The partitions are checkpointed
because their boundaries are sampled and would change if recomputed.

Use these operators for a few large groups; prefer a plain window for many small ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructField, StructType

from cohortspark.operators.lookup import join_null_safe
from cohortspark.operators.staging import (
    checkpoint_eagerly,
    collect_summary,
    create_small_dataframe,
)

_PARTITION_ID_COLUMN = "_slice"


def _range_partition(
    df: DataFrame,
    order_by: Sequence[Column | str],
    tiebreakers: Sequence[Column | str] = (),
) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by, *tiebreakers
    )
    return sorted_df.withColumn(_PARTITION_ID_COLUMN, spark_partition_id())


def _with_partition_offsets(
    df: DataFrame, subtotals_df: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Join each row to the `subtotals_df` row for its group and partition.

    Each subtotal x in `sum_cols` becomes `carry_x`, the sum over earlier partitions, and `total_x`, the group total.
    """
    subtotal_rows = sorted(
        collect_summary(subtotals_df), key=lambda row: row[_PARTITION_ID_COLUMN]
    )
    totals: dict[tuple, list] = defaultdict(lambda: [0] * len(sum_cols))
    prefix_sums = []
    for row in subtotal_rows:
        group = tuple(row[name] for name in by)
        prefix_sums.append((row, group, totals[group]))
        totals[group] = [
            total + (row[name] or 0) for total, name in zip(totals[group], sum_cols)
        ]

    base_fields = [field for field in subtotals_df.schema if field.name not in sum_cols]
    offset_fields = [
        StructField(f"{prefix}_{name}", subtotals_df.schema[name].dataType)
        for prefix in ("carry", "total")
        for name in sum_cols
    ]
    offsets = [
        (*[row[field.name] for field in base_fields], *carry, *totals[group])
        for row, group, carry in prefix_sums
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, StructType(base_fields + offset_fields)
    )
    return join_null_safe(df, broadcast(offsets_df), [*by, _PARTITION_ID_COLUMN])


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1.

    Groups are range-partitioned on `order_by` only. If that leaves small sets of tied rows, the `ties` columns break
    the ties within each partition.
    """
    partitioned_df = checkpoint_eagerly(
        _range_partition(df, [*by, *order_by], ties).withColumn(
            "_position", monotonically_increasing_id()
        )
    )
    counts_df = partitioned_df.groupBy(*by, _PARTITION_ID_COLUMN).agg(
        F.min("_position").alias("_first"), count("*").alias("rows")
    )
    row_number = col("carry_rows") + col("_position") - col("_first") + 1
    return _with_partition_offsets(partitioned_df, counts_df, by, ["rows"]).select(
        *df.columns, row_number.alias(name)
    )


def with_running_totals(
    df: DataFrame,
    sum_cols: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each column x in `sum_cols`, add `running_x`, its inclusive running total, and `total_x`, its group total.

    Aggregate to one row per `order_by` value first, which also prevents frequent values from skewing a partition.
    """
    partitioned_df = checkpoint_eagerly(_range_partition(df, [*by, *order_by]))
    subtotals_df = partitioned_df.groupBy(*by, _PARTITION_ID_COLUMN).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    window = (
        Window.partitionBy(*by, _PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = [
        (col(f"carry_{name}") + coalesce(F.sum(name).over(window), lit(0))).alias(
            f"running_{name}"
        )
        for name in sum_cols
    ]
    total_cols = [f"total_{name}" for name in sum_cols]
    return _with_partition_offsets(partitioned_df, subtotals_df, by, sum_cols).select(
        *df.columns, *running_cols, *total_cols
    )
