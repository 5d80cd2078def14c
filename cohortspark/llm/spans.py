"""Extract, merge and remove byte ranges of documents using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cohortspark.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_by_document,
    evaluate_once,
    stage_compacted,
)
from cohortspark.operators.staging import materialise

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


class PendingSearch(NamedTuple):
    """A search deferred until its texts are fetched. `finish` takes the `extract_excerpts` output for the `wanted` ranges.

    This lets several searches share a single join with the documents.
    """

    wanted: DataFrame
    finish: Callable[[DataFrame], DataFrame]


def keyed_contents(docs: DataFrame) -> DataFrame:
    """Select `DOCUMENT_KEY` and the text's UTF-8 bytes as `content`."""
    return docs.select(*document_key(), col("text").cast("binary").alias("content"))


def extract_excerpts(contents: DataFrame, ranges: DataFrame) -> DataFrame:
    """Materialise the distinct rows of `ranges`, adding `content`: `length` bytes of the document from `start`.

    Ranges are grouped by document first, so a document is shuffled at most once, and not at all if there are few ranges.
    Duplicate documents (same id and text) produce each excerpt only once.
    """
    value_columns = [name for name in ranges.columns if name not in DOCUMENT_KEY]
    ranges_by_doc = stage_compacted(
        ranges.groupBy(*DOCUMENT_KEY).agg(
            collect_list(struct(*value_columns)).alias("wishes")
        )
    )
    n_values = size("wishes") * (len(value_columns) + 2)
    join_key = [col(name) for name in DOCUMENT_KEY]
    joined = join_by_document(contents, ranges_by_doc, "inner", n_values, join_key)

    def attach_content(content: Column) -> Column:
        return transform(
            "wishes",
            lambda span: span.withField(
                "content", substring(content, span["start"] + 1, span["length"])
            ),
        )

    excerpts = materialise(
        joined.select(
            *DOCUMENT_KEY, inline(evaluate_once(col("content"), attach_content))
        )
    )
    n_requested = ranges_by_doc.agg(F.sum(size("wishes"))).first()[0] or 0
    return (
        excerpts
        if excerpts.count() <= n_requested
        else materialise(excerpts.distinct())
    )


def merge_spans(start: Column, stop: Column) -> Column:
    """Return an aggregate that merges a group's overlapping or adjacent ranges into sorted spans, ignoring nulls.

    With starts and stops sorted separately, a span ends wherever the next start is greater than the current stop.
    """

    def merge(starts: Column, stops: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda offset, i: (i == 0) | (offset > get(stops, i - 1))
        )
        merged_stops = F.filter(
            stops,
            lambda offset, i: (i == size(stops) - 1) | (offset < get(starts, i + 1)),
        )
        return zip_with(
            merged_starts,
            merged_stops,
            lambda low, high: struct(low.alias("start"), high.alias("stop")),
        )

    starts, stops = [
        sort_array(collect_list(bound.cast("int"))) for bound in (start, stop)
    ]
    return evaluate_once(
        starts,
        lambda all_starts: evaluate_once(
            stops, lambda all_stops: merge(all_starts, all_stops)
        ),
    )


def _align_to_char_boundary(content: Column, offset: Column, direction: int) -> Column:
    """Align `offset` to the nearest UTF-8 character boundary in `direction`."""
    candidates = [offset + direction * step for step in range(4)]
    continuation_flags = [
        substring(content, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))
        for pos in candidates
    ]
    return coalesce(
        *[
            when(~is_continuation, pos)
            for pos, is_continuation in zip(candidates, continuation_flags, strict=True)
        ],
        offset,
    )


def _remove_spans(content: Column, spans: Column, align_to_chars: bool) -> Column:
    def extract_gap(start: Column, stop: Column) -> Column:
        if align_to_chars:
            start = _align_to_char_boundary(content, start, 1)
            stop = _align_to_char_boundary(content, stop, -1)
        return substring(content, start + 1, stop - start).cast("string")

    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(length(content)))
    return concat_ws("", zip_with(starts, stops, extract_gap))


def with_spans_removed(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Join `removals`, a materialised table with one row per `DOCUMENT_KEY`, and remove its `removed_spans`.

    Also adds `n_bytes`, `n_removed`, `kept_bytes` and `kept_text`. Unlike `kept_bytes`, `kept_text` drops the remaining
    bytes of any partially removed character. Null text is treated as empty.
    """
    array_sizes = [
        size(name) for name, dtype in removals.dtypes if dtype.startswith("array")
    ]
    added_columns = [name for name in removals.columns if name not in DOCUMENT_KEY]
    joined = join_by_document(
        docs.drop(*added_columns), removals, "left", 4 * sum(array_sizes)
    )
    spans = coalesce("removed_spans", array().cast(_SPANS_TYPE))
    content = coalesce("text", lit("")).cast("binary")
    return joined.withColumns(
        {
            "removed_spans": spans,
            "n_bytes": length(content).cast("long"),
            "n_removed": aggregate(
                spans, lit(0), lambda acc, span: acc + (span["stop"] - span["start"])
            ).cast("long"),
            "kept_bytes": evaluate_once(
                content, lambda data: _remove_spans(data, spans, False)
            ).cast("binary"),
            "kept_text": evaluate_once(
                content, lambda data: _remove_spans(data, spans, True)
            ),
        }
    )
