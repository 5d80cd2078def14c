"""Join helpers that guard against duplicated or dropped rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, struct, when

from cohortspark.functions.codes import all_of


def lookup_one(
    df: DataFrame, lookup_df: DataFrame, key: str, lookup_name: str
) -> DataFrame:
    """Left join at most one entry of `lookup_df` to each row on `key`. Unmatched rows get nulls.

    The query fails, reporting the key, if a row matches conflicting entries. Exact duplicates are allowed, as are
    conflicts on keys that no row references.
    """
    value_cols = [name for name in lookup_df.columns if name != key]
    entry = struct(*value_cols)
    deduped_df = lookup_df.groupBy(key).agg(
        F.min(entry).alias("entry"), (F.min(entry) != F.max(entry)).alias("ambiguous")
    )
    ambiguity_error = raise_error(
        concat(lit(f"Ambiguous {lookup_name} lookup: several entries for "), key)
    )
    validated = {
        name: when(col("ambiguous"), ambiguity_error).otherwise(col(name))
        for name in value_cols
    }
    return (
        df.join(deduped_df.select(key, "entry.*", "ambiguous"), key, "left")
        .withColumns(validated)
        .drop("ambiguous")
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys` using null-safe equality. The key columns come from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
