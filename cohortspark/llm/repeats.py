"""Suffix-array deduplication: remove every byte of any long substring that occurs more than once in the corpus.

Repeats are found by bounded interval expansion on a Burrows-Wheeler transform (see `suffixes`). The corpus is too
large for one task to index, so it is partitioned to co-locate equal substrings:

1. Each minimum-length window selects an anchor, a shorter substring, based only on the window's content. Consecutive
   windows with the same anchor form a segment, so equal windows belong to segments with equal anchors.
2. A segment whose anchor occurs only once cannot contain a repeat. Identical segments are counted and deduplicated
   by a 128-bit digest, leaving one representative regardless of the number of copies.
3. The remaining segments are shuffled by anchor and indexed, with many anchors per transform.
4. If an anchor is too frequent for one task, its segments are processed recursively as a separate corpus with longer
   anchors. At the last level the anchor is the window itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    expr,
    inline,
    lit,
    sequence,
    struct,
    substring,
    transform,
)

from cohortspark.llm.batches import (
    CHUNK_BYTES,
    key_change_mask,
    iter_chunks,
    flatten_bytes,
    iter_group_chunks,
)
from cohortspark.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_small,
    join_by_document,
    evaluate_once,
    aggregate_for_skew_join,
    stage_compacted,
    stores_only_its_findings,
)
from cohortspark.llm.spans import (
    extract_excerpts,
    keyed_contents,
    merge_spans,
    with_spans_removed,
)
from cohortspark.llm.suffixes import find_repeat_starts
from cohortspark.llm.words import HASH_MULTIPLIER, sliding_window_argmin
from cohortspark.operators.staging import materialise

# An anchor whose distinct segments exceed this many bytes is split using longer anchors.
MAX_ANCHOR_BYTES = CHUNK_BYTES
# Long texts are processed in overlapping chunks of this many windows.
WINDOWS_PER_CHUNK = CHUNK_BYTES // 2

_NARROWING_FACTOR = 20
_GRAM_BYTES = 8
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SEGMENT_SCHEMA = (
    "doc_key bigint, text_key bigint, start int, length int, copies int, overhang int, "
    "anchor bigint, n_anchors int, digest_high bigint, digest_low bigint"
)


def _split_into_chunks(contents: DataFrame, window: int) -> DataFrame:
    def split_content(content: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            chunk = substring(content, start + 1, WINDOWS_PER_CHUNK + window - 1)
            return struct(start.alias("start"), chunk.alias("content"))

        return transform(
            sequence(lit(0), F.length(content) - window, lit(WINDOWS_PER_CHUNK)),
            build_chunk,
        )

    return contents.filter(F.length("content") >= window).select(
        *DOCUMENT_KEY, inline(evaluate_once(col("content"), split_content))
    )


def _hash_ranges(
    hash_fn: Callable[[bytes], bytes],
    text: bytes,
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Hash the given ranges of `text`, returning one row of 64-bit words per range."""
    digests = b"".join(
        hash_fn(text[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    )
    return np.frombuffer(digests, np.int64).reshape(len(starts), -1)


def _split_into_segments(
    window: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split text chunks into segments. Each window's anchor starts within its first `choices` bytes.

    In periodic text the same anchor recurs every few bytes. A run of identical segments is emitted once, with its count
    in `copies` and its extent past the first segment in `overhang`. Other adjacent segments with equal anchors are merged.
    """
    for chunks in iter_chunks(batches, "content"):
        data, offsets = flatten_bytes(chunks["content"])
        text = data.tobytes() + bytes(_GRAM_BYTES)
        anchor_positions = sliding_window_argmin(
            np.ndarray(len(data), "<u8", text, strides=1) * HASH_MULTIPLIER, choices
        )
        window_stops = offsets[1:] - window + 1
        boundaries = np.union1d(
            np.flatnonzero(key_change_mask(anchor_positions)),
            np.concatenate([offsets, window_stops]),
        )
        chunk_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < window_stops[chunk_idx]
        chunk_idx, starts, stops = (
            chunk_idx[in_bounds],
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds] + window - 1,
        )
        anchor_starts = anchor_positions[starts]
        anchors = _hash_ranges(
            xxhash.xxh3_64_digest,
            text,
            anchor_starts,
            anchor_starts + window - choices + 1,
        )[:, 0]
        digests = _hash_ranges(xxhash.xxh3_128_digest, text, starts, stops)

        key_changed = key_change_mask(chunk_idx, *digests.T)
        in_run = ~(key_changed & np.append(key_changed[1:], True))
        first_idx = np.flatnonzero(
            key_change_mask(chunk_idx, anchors, in_run) | (in_run & key_changed)
        )
        counts, chunk_idx, is_run, digests = (
            np.diff(first_idx, append=len(starts)),
            chunk_idx[first_idx],
            in_run[first_idx],
            digests[first_idx],
        )
        starts = starts[first_idx]
        group_stops = stops[first_idx + counts - 1]
        stops = np.where(is_run, stops[first_idx], group_stops)
        if (is_merged := ~is_run & (counts > 1)).any():
            digests[is_merged] = _hash_ranges(
                xxhash.xxh3_128_digest, text, starts[is_merged], stops[is_merged]
            )
        span_columns = {
            "start": starts
            - offsets[chunk_idx]
            + chunks["start"].to_numpy()[chunk_idx],
            "length": stops - starts,
            "copies": np.where(is_run, counts, 1),
            "overhang": group_stops - stops,
        }
        yield pa.record_batch(
            {
                **{name: chunks[name].take(chunk_idx) for name in DOCUMENT_KEY},
                **{
                    name: values.astype(np.int32)
                    for name, values in span_columns.items()
                },
                "anchor": anchors[first_idx],
                "n_anchors": np.where(is_run, 1, counts).astype(np.int32),
                **dict(zip(_DIGEST_COLUMNS, digests.T, strict=True)),
            }
        )


def _index_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments, _ in iter_group_chunks(batches, ["anchor"], "content"):
        data, offsets = flatten_bytes(segments["content"])
        is_repeat = find_repeat_starts(data, offsets, window)
        boundaries = np.union1d(np.flatnonzero(key_change_mask(is_repeat)), offsets)
        starts = boundaries[:-1][is_repeat[boundaries[:-1]]]
        stops = boundaries[1:][is_repeat[boundaries[:-1]]] + window - 1
        segment_idx = np.searchsorted(offsets, starts, side="right") - 1
        ranges = {
            "low": starts - offsets[segment_idx],
            "high": stops - offsets[segment_idx],
        }
        yield pa.record_batch(
            {
                **{name: segments[name].take(segment_idx) for name in _DIGEST_COLUMNS},
                **ranges,
            }
        )


def _find_repeated_ranges(
    distinct_segments: DataFrame, contents: DataFrame, window: int, choices: int
) -> DataFrame:
    """Return the segment digest, `low` and `high` of each range repeated across or within distinct segments."""
    anchors = aggregate_for_skew_join(
        distinct_segments,
        ["anchor"],
        ((F.sum("n_anchors") > 1) & (F.min("copies") == 1)).alias("is_open"),
        (F.sum("length") > MAX_ANCHOR_BYTES).alias("is_crowded"),
    )
    candidates = distinct_segments.join(anchors.filter("is_open"), "anchor")
    segments = extract_excerpts(
        contents,
        candidates.select(
            "place.*", "length", "anchor", *_DIGEST_COLUMNS, "is_crowded"
        ),
    )
    repeated_ranges = (
        segments.filter("NOT is_crowded")
        .select("anchor", *_DIGEST_COLUMNS, "content")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_index_segments, window),
            "digest_high bigint, digest_low bigint, low bigint, high bigint",
        )
        .distinct()
    )
    skewed_segments = (
        segments.filter("is_crowded")
        .select(*_DIGEST_COLUMNS, "content")
        .toDF(*DOCUMENT_KEY, "content")
    )
    if skewed_segments.isEmpty():
        return repeated_ranges
    skewed_spans = _find_repeated_spans(
        skewed_segments, window, max(choices // _NARROWING_FACTOR, 1)
    )
    return repeated_ranges.union(
        skewed_spans.select(*DOCUMENT_KEY, inline("removed_spans"))
    )


def _find_repeated_spans(contents: DataFrame, window: int, choices: int) -> DataFrame:
    """Return `DOCUMENT_KEY` and `removed_spans` (the spans covered by repeated windows) for each text with repeats."""
    segments = materialise(
        _split_into_chunks(contents, window).mapInArrow(
            partial(_split_into_segments, window, choices), _SEGMENT_SCHEMA
        )
    )
    repeated_anchors = stage_compacted(
        segments.groupBy("anchor")
        .agg(expr("sum(copies * n_anchors) AS n"))
        .filter("n > 1")
        .drop("n")
    )
    candidates = segments.join(broadcast_if_small(repeated_anchors), "anchor")
    distinct_segments = candidates.groupBy(
        "anchor", *_DIGEST_COLUMNS, "length", "n_anchors"
    ).agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*DOCUMENT_KEY, "start")).alias("place"),
    )
    distinct_segments = stage_compacted(distinct_segments)
    repeated_ranges = distinct_segments.filter("copies > 1").selectExpr(
        *_DIGEST_COLUMNS, "0 AS low", "length AS high"
    )
    if choices > 1:
        repeated_ranges = repeated_ranges.union(
            _find_repeated_ranges(distinct_segments, contents, window, choices)
        )
    spans = merge_spans(expr("start + low"), expr("start + high + overhang"))
    return (
        candidates.join(repeated_ranges, _DIGEST_COLUMNS)
        .groupBy(*DOCUMENT_KEY)
        .agg(spans.alias("removed_spans"))
    )


@stores_only_its_findings
def _find_spans_by_min_length(contents: DataFrame, min_bytes: int) -> DataFrame:
    return _find_repeated_spans(
        contents,
        min_bytes,
        max(min(min_bytes * 3 // 4, min_bytes - _GRAM_BYTES + 1), 1),
    )


def with_repeats_removed(
    docs: DataFrame, min_bytes: int = 400, report_from: int | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that occurs more than once.

    Adds `removed_spans`, the maximal removed ranges, and the columns of `with_spans_removed`. Every occurrence is
    removed, including the first, so no tie-breaking is needed. Occurrences may be in the same document and may overlap,
    but never cross document boundaries. Repeats are detected in the input, not in the text left after removal.

    If `report_from` sets a shorter length, `n_repeated` reports how many bytes would be removed at that length. Every
    long repeat lies within a span of shorter ones, so the second search only reads documents with a long enough span.

    Texts are searched in full regardless of length. Nothing is removed from null or empty texts. Duplicate rows count
    as repeats of each other, and rows with a null id are processed normally. Empty input produces empty output.
    """
    if not 1 <= (min_bytes if report_from is None else report_from) <= min_bytes:
        raise ValueError(
            "The lengths must be positive, and report_from at most min_bytes"
        )
    if report_from is None:
        return with_spans_removed(
            docs, _find_spans_by_min_length(keyed_contents(docs), min_bytes)
        )
    span_lengths = transform(
        "removed_spans", lambda span: (span["stop"] - span["start"]).cast("long")
    )
    metrics = aggregate(
        span_lengths, lit(0).cast("long"), lambda acc, length: acc + length
    ), array_max(span_lengths)
    repeat_stats = _find_spans_by_min_length(keyed_contents(docs), report_from).select(
        *DOCUMENT_KEY, *metrics
    )
    repeat_stats = repeat_stats.toDF(*DOCUMENT_KEY, "n_repeated", "longest")
    candidate_keys = repeat_stats.filter(col("longest") >= min_bytes).select(
        *DOCUMENT_KEY
    )
    candidates = materialise(
        keyed_contents(
            join_by_document(docs.select("doc_id", "text"), candidate_keys, "left_semi")
        )
    )
    removals = repeat_stats.drop("longest").join(
        _find_spans_by_min_length(candidates, min_bytes), list(DOCUMENT_KEY), "left"
    )
    deduplicated = with_spans_removed(docs, stage_compacted(removals))
    return deduplicated.withColumn("n_repeated", coalesce("n_repeated", lit(0)))
