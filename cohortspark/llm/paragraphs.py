"""Substring deduplication using paragraph-level MinHash LSH.

A paragraph is a line that meets a minimum word count, or a run of shorter lines that meets it in total. Paragraphs
that collide in an LSH band are verified by exact Jaccard similarity and clustered into connected components. Only
the first paragraph in each cluster is kept.

LSH misses a duplicate passage embedded in an otherwise unique line, so `passages` detects those at word granularity.
Paragraphs too short for a reliable MinHash estimate are matched by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    nullif,
    sort_array,
    when,
)

from cohortspark.llm.batches import (
    key_change_mask,
    iter_chunks,
    flatten_bytes,
    sizes_to_offsets,
    sum_segments,
)
from cohortspark.llm.frames import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    broadcast_if_small,
    stage_compacted,
    stores_only_its_findings,
)
from cohortspark.llm.passages import (
    SPAN_SCHEMA,
    get_cluster_duplicates,
    build_passage_search,
    compute_spans,
)
from cohortspark.llm.similarity import (
    DIGEST_COLUMNS,
    SET_SCHEMA,
    SimilarityConfig,
    prepare_cluster_search,
    compute_set_signatures,
    digest_lanes,
)
from cohortspark.llm.spans import (
    extract_excerpts,
    keyed_contents,
    merge_spans,
    with_spans_removed,
)
from cohortspark.llm.words import (
    TokenisedTexts,
    shingle_counts,
    shingle_hashes,
    split_words,
)
from cohortspark.operators.staging import materialise

PARAGRAPH_SIMILARITY = SimilarityConfig(band_rows=4, miss_chance=1e-3)


def _merge_short_runs(
    bounds: np.ndarray, hard_bounds: np.ndarray, min_words: int
) -> np.ndarray:
    """Drop boundaries between two runs that are both shorter than `min_words`, except those in `hard_bounds`."""
    is_short = np.diff(bounds) < min_words
    between_short_runs = np.zeros(len(bounds), bool)
    between_short_runs[1:-1] = is_short[:-1] & is_short[1:]
    return bounds[~between_short_runs | np.isin(bounds, hard_bounds)]


def _paragraph_bounds(
    texts: pa.Array, words: TokenisedTexts, min_words: int
) -> np.ndarray:
    """Return the starting word offset of each long line or run of short lines, followed by the final end offset.

    Runs are merged in full, so the position of their line breaks does not matter. A blank line ends a run unless
    both sides are still too short.
    """
    (data, offsets), text_bounds = flatten_bytes(texts), sizes_to_offsets(words.counts)
    line_breaks = np.searchsorted(
        words.starts, np.union1d(np.flatnonzero(data == ord("\n")), offsets)
    )
    follows_words = key_change_mask(line_breaks)
    merged_bounds = _merge_short_runs(
        line_breaks[follows_words],
        np.append(line_breaks[~follows_words], text_bounds),
        min_words,
    )
    return _merge_short_runs(merged_bounds, text_bounds, min_words)


def _sketch_paragraphs(
    similarity: SimilarityConfig, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each paragraph's span, signature and `is_all` flag (whether it covers the entire text).

    Short paragraphs report zero shingles but still carry a digest of their shingles.
    """
    shingle_size = similarity.shingle_words
    for docs in iter_chunks(batches, "content"):
        words = split_words(docs["content"])
        bounds = _paragraph_bounds(docs["content"], words, min_words)
        first_word_idx = bounds[:-1]
        n_words = np.diff(bounds)
        is_text_boundary = np.isin(bounds, sizes_to_offsets(words.counts))
        shingles = shingle_hashes(words._replace(counts=n_words), shingle_size)
        counts = shingle_counts(n_words, shingle_size)
        is_long = n_words >= min_words
        signatures = compute_set_signatures(
            shingles[is_long.repeat(counts)], counts * is_long, similarity
        )
        for name, lane in digest_lanes(shingles[~is_long.repeat(counts)]).items():
            signatures[name][~is_long] = sum_segments(lane, counts[~is_long])
        spans = compute_spans(docs, words, first_word_idx, n_words)
        yield pa.record_batch(
            {
                **spans,
                **signatures,
                "is_all": is_text_boundary[:-1] & is_text_boundary[1:],
            }
        )


def _find_duplicate_spans(
    contents: DataFrame, similarity: SimilarityConfig, min_words: int
) -> DataFrame:
    """Return the spans of duplicate paragraphs and passages, excluding first occurrences.

    `is_short` flags spans that have fewer than `min_words` words and are not an entire document.
    """
    signatures = contents.withColumn("start", lit(0)).mapInArrow(
        partial(_sketch_paragraphs, similarity, min_words),
        f"{SPAN_SCHEMA}, {SET_SCHEMA}, is_all boolean",
    )
    paragraphs = materialise(
        signatures.withColumn("node", monotonically_increasing_id())
    )
    cluster_search = prepare_cluster_search(paragraphs, similarity)
    passage_search = build_passage_search(contents, 2 * min_words - 1)
    excerpts = extract_excerpts(
        contents,
        cluster_search.wanted.unionByName(
            passage_search.wanted, allowMissingColumns=True
        ),
    )

    clusters = stage_compacted(
        cluster_search.finish(excerpts.filter("node IS NOT NULL"))
    )
    long_duplicates = get_cluster_duplicates(
        paragraphs.join(broadcast_if_small(clusters), "node"), ["root"]
    )
    short_duplicates = get_cluster_duplicates(
        paragraphs.filter("n_shingles = 0"),
        DIGEST_COLUMNS,
        (~col("is_all")).alias("is_short"),
    )
    return short_duplicates.unionByName(
        long_duplicates.union(passage_search.finish(excerpts.filter("node IS NULL"))),
        allowMissingColumns=True,
    )


@stores_only_its_findings
def _aggregate_removal_spans(
    contents: DataFrame,
    similarity: SimilarityConfig,
    min_words: int,
    remove_short: bool,
) -> DataFrame:
    def merge_spans_where(condition: Column) -> Column:
        return merge_spans(
            when(condition, col("start")), when(condition, col("start") + col("length"))
        )

    duplicates = _find_duplicate_spans(contents, similarity, min_words)
    is_retained = col("is_short").eqNullSafe(True) & lit(not remove_short)
    return duplicates.groupBy(*DOCUMENT_KEY).agg(
        merge_spans_where(~is_retained).alias("removed_spans"),
        merge_spans_where(is_retained).alias("short_copy_spans"),
        sort_array(
            collect_set(
                when(~is_retained, nullif("first.doc_key", lit(NULL_ID_SENTINEL)))
            )
        ).alias("first_seen_in"),
    )


def remove_duplicate_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
    min_words: int = 25,
    remove_short: bool = False,
) -> DataFrame:
    """Remove near-duplicate paragraphs of at least `min_words` words and duplicate passages, keeping the earliest.

    Consecutive shorter lines count as one paragraph. If that is still below `min_words`, it is matched exactly, and a
    duplicate is removed if it is an entire document. Short duplicates within a document are usually headings or stock
    phrases that the text needs, so they are removed only with `remove_short` and otherwise listed in `short_copy_spans`.

    A passage is removed in full if it has at least `2 * min_words - 1` words and another occurrence starts earlier.
    Occurrences are ordered by `doc_id` (nulls last), then by offset, so a phrase repeated back to back keeps its first
    occurrence. Adds `removed_spans` (in UTF-8 bytes), `first_seen_in` (documents containing an earlier occurrence of
    the removed text) and the columns from `with_spans_removed`.

    Texts of any length are searched in full. Null and empty texts have nothing removed and get an empty `kept_text`.
    Duplicate rows count as one document and all get the same result. Empty input returns an empty DataFrame.
    """
    if min_words < similarity.shingle_words:
        raise ValueError("A paragraph must have at least the words of one shingle")
    removals = _aggregate_removal_spans(
        keyed_contents(docs), similarity, min_words, remove_short
    )
    array_columns = {
        name: coalesce(name, array()) for name in ("short_copy_spans", "first_seen_in")
    }
    return with_spans_removed(docs, removals).withColumns(array_columns)
