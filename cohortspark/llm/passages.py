"""Find sliding word windows that duplicate an earlier window, at any position within a line.

Enumerating every window would produce one row per word. Instead:

1. Each window selects a content-defined anchor (a minimizer), an n-gram half its length. Consecutive windows with the
   same anchor form a segment, so identical windows fall in segments with identical anchors.
2. A segment with a unique anchor contains no duplicates, and a later copy of a segment is a duplicate in full.
3. Distinct segments that share an anchor mark where a duplicate starts or ends. Only their windows are enumerated.

Segments and windows are compared by two 64-bit hashes: one of the anchor and one of the full word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from cohortspark.llm.batches import (
    key_change_mask,
    iter_chunks,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from cohortspark.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_small,
    aggregate_for_skew_join,
    stage_compacted,
)
from cohortspark.llm.spans import PendingSearch
from cohortspark.llm.words import (
    TokenisedTexts,
    make_rolling_hasher,
    split_words,
    sliding_window_argmin,
)
from cohortspark.operators.staging import materialise, materialise_with_cleanup

SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "length"]
SPAN_SCHEMA = "doc_key bigint, text_key bigint, start int, length int"

_WORD_RUN_SCHEMA = f"{SPAN_SCHEMA}, anchor bigint, wording bigint"


def compute_spans(
    texts: pa.RecordBatch,
    words: TokenisedTexts,
    first_word_idx: np.ndarray,
    n_words: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the `SPAN_COLUMNS` for each run of words, including its trailing whitespace.

    The `start` column of `texts` is each text's byte offset within its document.
    """
    offsets = flatten_bytes(texts["content"])[1]
    text_idx = (
        np.searchsorted(sizes_to_offsets(words.counts), first_word_idx, side="right")
        - 1
    )
    start = words.starts[first_word_idx]
    stop = np.minimum(
        np.append(words.starts, offsets[-1])[first_word_idx + n_words],
        offsets[text_idx + 1],
    )
    return {
        **{name: texts[name].take(text_idx) for name in DOCUMENT_KEY},
        "start": (
            start - offsets[text_idx] + texts["start"].to_numpy()[text_idx]
        ).astype(np.int32),
        "length": (stop - start).astype(np.int32),
    }


def get_cluster_duplicates(
    clustered: DataFrame, cluster_keys: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Return the `SPAN_COLUMNS` of all but the earliest row in each cluster, with the earliest span as `first`."""
    span = struct(*SPAN_COLUMNS)
    first_spans = aggregate_for_skew_join(
        clustered, cluster_keys, F.min(span).alias("first"), count("*").alias("size")
    ).filter("size > 1")
    return (
        clustered.join(first_spans, list(cluster_keys))
        .filter(span != col("first"))
        .select(*SPAN_COLUMNS, "first", *extra_columns)
    )


def _extract_word_runs(
    window: int, joined: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the span and hashes of every window, or of every segment if `joined` is true."""
    anchor_size = window // 2 + 1
    for texts in iter_chunks(batches, "content"):
        words = split_words(texts["content"])
        hash_runs = make_rolling_hasher(words)
        word_idx = np.arange(len(words.codes))
        anchor_hashes = hash_runs(
            word_idx, np.minimum(anchor_size, len(word_idx) - word_idx)
        )
        window_starts = concat_ranges(
            sizes_to_offsets(words.counts)[:-1],
            np.maximum(words.counts - window + 1, 0),
        )
        anchor_idx = sliding_window_argmin(anchor_hashes, window - anchor_size + 1)[
            window_starts
        ]
        run_starts = np.flatnonzero(
            key_change_mask(anchor_idx if joined else window_starts)
        )
        first_word_idx = window_starts[run_starts]
        n_words = np.diff(run_starts, append=len(window_starts)) + window - 1
        hashes = {
            "anchor": anchor_hashes[anchor_idx[run_starts]],
            "wording": hash_runs(first_word_idx, n_words),
        }
        signed_hashes = {name: values.view(np.int64) for name, values in hashes.items()}
        yield pa.record_batch(
            compute_spans(texts, words, first_word_idx, n_words) | signed_hashes
        )


def build_passage_search(contents: DataFrame, window: int) -> PendingSearch:
    """Build a search for spans that together cover exactly the `window`-word runs occurring earlier in the corpus.

    Each span has an earlier occurrence as `first`. Frequent passages only ever go through aggregations and joins.
    """

    def find_candidate_segments() -> DataFrame:
        segments = materialise(
            contents.withColumn("start", lit(0)).mapInArrow(
                partial(_extract_word_runs, window, True), _WORD_RUN_SCHEMA
            )
        )
        shared_anchors = stage_compacted(
            segments.groupBy("anchor").count().filter("count > 1").drop("count")
        )
        return segments.join(broadcast_if_small(shared_anchors), "anchor")

    candidates = materialise_with_cleanup(
        contents.sparkSession, find_candidate_segments
    )
    distinct_segments = stage_compacted(
        candidates.groupBy("anchor", "wording").agg(
            F.min(struct(*SPAN_COLUMNS)).alias("place")
        )
    )
    boundary_anchors = aggregate_for_skew_join(
        distinct_segments, ["anchor"], count("*").alias("n_wordings")
    ).filter("n_wordings > 1")

    def finish_search(boundary_excerpts: DataFrame) -> DataFrame:
        windows = materialise(
            boundary_excerpts.select(*SPAN_COLUMNS, "content").mapInArrow(
                partial(_extract_word_runs, window, False), _WORD_RUN_SCHEMA
            )
        )
        return get_cluster_duplicates(
            candidates.unionByName(windows), ["anchor", "wording"]
        )

    return PendingSearch(
        distinct_segments.join(boundary_anchors, "anchor").select("place.*"),
        finish_search,
    )
