"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    getbit,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
)

from cohortspark.functions.numbers import deterministic_uniform
from cohortspark.operators.staging import materialise, materialise_with_cleanup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document even if its id is null or not unique. Rows sharing it are duplicates.
DOCUMENT_KEY = ("doc_key", "text_key")
NULL_ID_SENTINEL = 2**63 - 1

BROADCAST_BYTES = 32 * 1024**2

# The key prefilter is a bitmap of hashed keys, broadcast in at most this many Spark bitmap buckets (32 MB in total).
MAX_SIEVE_BUCKETS = 8192
_BUCKET_BITS = 32768
_PREFILTER_BITS_PER_KEY = 32


def extract_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace. A null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` reads it inside a loop over an array."""
    return transform(array(value), lambda computed: func(computed))[0]


def positions(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of `struct_col` to `rows` as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows, "result")
    struct_df = rows.withColumn(temp_col, struct_col)
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def _repartition_per_core(rows: DataFrame) -> DataFrame:
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def stage_compacted(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as one file per core. Shuffle partitions are sized for text, so ids would get tiny files."""
    return materialise(_repartition_per_core(rows))


def stores_only_its_findings(
    find: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a search to materialise its results, which contain no text, and delete its intermediate tables."""

    @wraps(find)
    def wrapper(df: DataFrame, *args: object) -> DataFrame:
        return materialise_with_cleanup(
            df.sparkSession, lambda: _repartition_per_core(find(df, *args))
        )

    return wrapper


def _fits_broadcast(staged_df: DataFrame, values_per_row: Column | None) -> bool:
    """Return whether the estimated size of a materialised table is at most `BROADCAST_BYTES`.

    Each column counts as eight bytes. For a table with arrays, `values_per_row` gives the number of array elements.
    """
    n_values = lit(len(staged_df.columns) + 2) + (
        0 if values_per_row is None else values_per_row
    )
    return 8 * (staged_df.agg(F.sum(n_values)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(
    staged_df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialised table if it is small enough. Larger tables use a shuffle join."""
    return (
        broadcast(staged_df)
        if _fits_broadcast(staged_df, values_per_row)
        else staged_df
    )


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute `agg_exprs` grouped by `keys`, for joining back to rows whose keys may be skewed.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. Passing the keys through
    an aggregate hides their partitioning from Spark, which forces another shuffle of this small side.
    """
    aliased_keys = [col(key).alias(f"_{key}") for key in keys]
    grouped_df = rows.groupBy(aliased_keys).agg(
        *[F.min(key).alias(key) for key in keys], *agg_exprs
    )
    return grouped_df.drop(*[f"_{key}" for key in keys])


def non_null_id(name: str) -> Column:
    """Cast an id column to long, replacing nulls with a sentinel that sorts last."""
    return coalesce(col(name).cast("long"), lit(NULL_ID_SENTINEL)).alias(name)


def document_key() -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return [non_null_id("doc_id").alias("doc_key"), xxhash64("text").alias("text_key")]


def split_by_key_prefilter(
    docs: DataFrame, key: Sequence[Column], staged_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `key` may match a `DOCUMENT_KEY` in `staged_df` and rows that cannot match.

    `docs` is not shuffled. With more keys than the largest bitmap has bits, most rows would pass the prefilter, so
    all rows are returned as candidates.
    """
    n_keys = staged_df.count()
    if n_keys > MAX_SIEVE_BUCKETS * _BUCKET_BITS:
        return docs, docs.limit(0)
    n_buckets = min(
        n_keys * _PREFILTER_BITS_PER_KEY // _BUCKET_BITS + 1, MAX_SIEVE_BUCKETS
    )

    def hash_to_bucket_and_bit(*columns: Column | str) -> tuple[Column, Column]:
        key_hash = xxhash64(*columns)
        return pmod(shiftright(key_hash, 32), n_buckets), pmod(key_hash, _BUCKET_BITS)

    temp_cols = bucket_col, bitmap_col = unique_column_name(
        docs, "bucket"
    ), unique_column_name(docs, "bitmap")
    bits_df = staged_df.select(*hash_to_bucket_and_bit(*DOCUMENT_KEY)).toDF(
        "bucket", "bit"
    )
    # Repartition before aggregating; otherwise every task would shuffle a bitmap for every bucket.
    bitmap_df = materialise(
        bits_df.repartition("bucket")
        .groupBy("bucket")
        .agg(bitmap_construct_agg("bit"))
        .toDF(*temp_cols)
    )
    bucket, bit = hash_to_bucket_and_bit(*key)
    byte = conv(F.hex(substring(bitmap_col, shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    is_set = getbit(byte, bit % 8).eqNullSafe(1)
    joined_df = docs.join(broadcast(bitmap_df), bucket == col(bucket_col), "left")
    return joined_df.filter(is_set).drop(*temp_cols), joined_df.filter(~is_set).drop(
        *temp_cols
    )


def join_by_document(
    docs: DataFrame,
    staged_df: DataFrame,
    how: str,
    values_per_row: Column | None = None,
    key: Sequence[Column] = (),
) -> DataFrame:
    """Join `docs` on `key` (default: `document_key()`) to a materialised table keyed by `DOCUMENT_KEY`.

    A small table is broadcast, so no text is shuffled. Otherwise, only documents that pass the key prefilter are
    shuffled. The join adds no key columns to those already in `docs`.
    """
    key, key_cols = key or document_key(), [
        unique_column_name(docs, name) for name in DOCUMENT_KEY
    ]
    right_df = staged_df.withColumnsRenamed(
        dict(zip(DOCUMENT_KEY, key_cols, strict=True))
    )
    condition = [
        left_key == col(name) for left_key, name in zip(key, key_cols, strict=True)
    ]
    if _fits_broadcast(staged_df, values_per_row):
        return docs.join(broadcast(right_df), condition, how).drop(*key_cols)
    candidate_df, unmatched_df = split_by_key_prefilter(docs, key, staged_df)
    return (
        candidate_df.join(right_df, condition, how)
        .union(unmatched_df.join(right_df.limit(0), condition, how))
        .drop(*key_cols)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents that have the numeric `label`, deterministically by a hash of their id.

    If an id has several labels, the highest is used.
    """
    max_labels_df = (
        labels.dropna(subset=["doc_id", label])
        .groupBy("doc_id")
        .agg(F.max(label).alias(label))
    )
    sample_key = deterministic_uniform(0, "labelled", "doc_id")
    # Downsample first, so the single task that selects the lowest keys reads only about twice `max_rows` rows.
    candidate_df = max_labels_df.filter(
        sample_key < (2 * max_rows + 100) / max(labels.count(), 1)
    )
    sample_df = materialise(candidate_df.orderBy(sample_key, "doc_id").limit(max_rows))
    return docs.drop(label).join(broadcast_if_small(sample_df), "doc_id")
