"""Main-text extraction using a suffix array over each host's pages.

The token streams of a host's pages are concatenated and their suffixes sorted. Each interval of suffixes with a long
common prefix gives the number of distinct pages containing that substring. Blocks covered by substrings that occur on
many pages are site boilerplate, and the remaining unique runs are the article.

Frequency alone is not enough: reader comments are unique, a host may have a single page, and two articles may quote
the same line. Blocks marked up as navigation, ads or comments are therefore removed too, and between the first and
last block of an article, only text repeated on nearly all of the host's pages is removed. If a class or id merely
contains such a keyword, the block is classified by frequency.

A host too large for one suffix array is sharded, and counts are summed across shards before any page is classified.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from cohortspark.llm.batches import (
    byte_lengths,
    key_change_mask,
    chunk_bounds,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    sum_segments,
    to_struct_array,
    iter_group_chunks,
)
from cohortspark.llm.frames import broadcast_if_small, positions
from cohortspark.llm.html_blocks import (
    ARTICLE,
    CHROME,
    DOUBTFUL,
    FORM,
    HEADER,
    HEADING,
    HIDDEN,
    MAIN,
    NAMED,
    NAMED_AROUND,
    Block,
    parse_page_blocks,
)
from cohortspark.llm.suffixes import build_suffix_array
from cohortspark.llm.words import make_rolling_hasher, split_words
from cohortspark.operators.staging import materialise

# Approximate HTML bytes per suffix array. Larger hosts are sharded into parts, stored as compressed packs of pages.
INDEX_BYTES = 2 * 1024**2
_PACKS_PER_INDEX = 16
_MIN_INDEX_PAGES = 16
_PAGE_BYTES = 256

_PACK_SCHEMA = "host bigint, part bigint, pack struct<pages binary, wordings array<bigint>, draws array<bigint>>"
_COUNT_SCHEMA = "host bigint, substring bigint, holders bigint"

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_COVERAGE_THRESHOLD = 0.6
_MAX_LINK_DENSITY = 0.5
_TEASER_RATIO = 0.1


@dataclass(frozen=True)
class BoilerplateConfig:
    """Frequency thresholds for substrings of `min_tokens` tokens (words and block delimiters).

    A substring is repeated if it occurs on at least `repeated_share` of a host's distinct pages, with a minimum of
    two. It is part of the template if it occurs on at least `template_share`, with a minimum of `template_pages`.
    """

    min_tokens: int = 6
    repeated_share: float = 0.05
    template_share: float = 0.85
    template_pages: int = 5


def count_pages_per_substring(
    tokens: np.ndarray, page_sizes: np.ndarray, length: int
) -> np.ndarray:
    """For each position in the concatenated pages, count the pages containing the `length` tokens starting there."""
    sentinels = tokens.max(initial=0) + 1 + np.arange(len(page_sizes))
    stream = np.insert(tokens, np.cumsum(page_sizes), sentinels)
    suffix_array, is_new_prefix = build_suffix_array(stream, length)
    interval_ids = np.cumsum(is_new_prefix) - 1
    # The suffix sort is stable, so suffixes from the same page are adjacent within an interval.
    n_pages = np.bincount(
        interval_ids[
            key_change_mask(
                interval_ids, sizes_to_segment_ids(page_sizes + 1)[suffix_array]
            )
        ]
    )
    support = np.empty(len(stream), np.int64)
    support[suffix_array] = n_pages[interval_ids]
    return np.delete(support, np.cumsum(page_sizes + 1) - 1)


class _SubstringIndex:
    """Index of the `length`-token substrings in a set of pages. Their 64-bit hashes are consistent across indexes."""

    def __init__(self, pages: list[list[Block]], length: int):
        blocks = [block for page in pages for block in page]
        streams = [f"<{block.element}> {block.text} </>" for block in blocks]
        self.pages = pages
        self.length = length
        self.words = split_words(pa.array(streams, pa.large_string()))
        self.page_sizes = sum_segments(
            self.words.counts, np.array([len(page) for page in pages])
        )
        self.starts = concat_ranges(
            sizes_to_offsets(self.page_sizes)[:-1],
            np.maximum(self.page_sizes - length + 1, 0),
        )
        self.hashes = make_rolling_hasher(self.words)(self.starts, length).view(
            np.int64
        )
        self.in_article = np.array(
            [len(block.text) * bool(block.zones & ARTICLE) for block in blocks], int
        )

    def substrings(self, min_pages: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and page counts of substrings that occur on at least `min_pages` pages."""
        support = count_pages_per_substring(
            self.words.codes, self.page_sizes, self.length
        )[self.starts]
        is_frequent = support >= min_pages
        substrings, first_indices = np.unique(
            self.hashes[is_frequent], return_index=True
        )
        return substrings, support[is_frequent][first_indices]

    def covered(self, substrings: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks whose words are mostly covered by `substrings`."""
        counts = self.words.counts
        offsets = sizes_to_offsets(self.words.counts)
        is_match_start = np.zeros(offsets[-1] + self.length - 1, bool)
        is_match_start[self.starts + self.length - 1] = np.isin(self.hashes, substrings)
        cumulative_matches = sizes_to_offsets(is_match_start)
        coverage = (
            cumulative_matches[self.length :] > cumulative_matches[: -self.length]
        ).astype(np.int64)
        coverage[offsets[:-1]] = coverage[offsets[1:] - 1] = 0
        return sum_segments(coverage, counts) >= _COVERAGE_THRESHOLD * (counts - 2)


def _find_main_article(blocks: list[Block]) -> int:
    """Return the ID of the longest article with a title and body, else the first non-teaser article, else 0."""
    sizes = Counter()
    for block in blocks:
        if block.article:
            sizes[block.article] += 0 if block.zones & HEADING else len(block.text)
    titled_articles = [
        block.article
        for block in blocks
        if block.element == "h1" and sizes[block.article]
    ]
    min_size = _TEASER_RATIO * max(sizes.values(), default=0)
    return max(
        titled_articles,
        key=sizes.get,
        default=next((article for article in sizes if sizes[article] >= min_size), 0),
    )


def _find_candidate_blocks(page: list[Block]) -> list[int]:
    """Return the indices of blocks not excluded by markup. In a header within the content, only headings are kept.

    An ancestor's class or id never excludes an article that contains the title or is the page's only content.
    """

    def is_non_content(zones: int) -> bool:
        is_title = zones & (ARTICLE | MAIN) and zones & HEADING
        return bool(
            zones & (CHROME | FORM | HIDDEN | NAMED) or zones & HEADER and not is_title
        )

    content = [i for i, block in enumerate(page) if not is_non_content(block.zones)]
    titled_articles = {page[i].article for i in content if page[i].element == "h1"}
    content = [
        i
        for i in content
        if not page[i].zones & NAMED_AROUND or page[i].article in titled_articles
    ] or content
    if main_article := _find_main_article([page[i] for i in content]):
        return [i for i in content if page[i].article == main_article]
    return [i for i in content if page[i].zones & MAIN] or content


def _select_article_blocks(
    page: list[Block], candidates: list[int], repeated: np.ndarray, template: np.ndarray
) -> list[int]:
    """Return the candidate blocks to keep. Without article markup, use the element with the most unique text.

    Unique text outside that element is also kept, unless the element contains the title and is thus the whole article.
    """

    def is_boilerplate(i: int) -> bool:
        return (
            template[i]
            or page[i].zones & DOUBTFUL
            and (repeated[i] or page[i].link_share > _MAX_LINK_DENSITY)
        )

    content = [i for i in candidates if not is_boilerplate(i)]
    if not content or page[content[0]].article:
        # Articles often share section headings, so keep any heading directly followed by retained text.
        text_blocks = {i for i in content if not page[i].zones & HEADING}
        return sorted(
            {
                *content,
                *(
                    i
                    for i in candidates
                    if page[i].zones & HEADING and i + 1 in text_blocks
                ),
            }
        )
    prose = [i for i in content if page[i].link_share <= _MAX_LINK_DENSITY]
    unique = {i for i in prose if not repeated[i] or page[i].element == "h1"}
    chars_by_parent = Counter()
    for i in [i for i in prose if not repeated[i]] or prose:
        chars_by_parent[page[i].parent] += len(page[i].text)
    container = max(chars_by_parent, key=chars_by_parent.get, default=None)
    body_tags = {page[i].element for i in unique if not page[i].zones & HEADING} or {
        page[i].element for i in prose
    }
    body = [
        i
        for i in prose
        if page[i].parent == container
        and (i in unique or page[i].element in body_tags - {"div"})
    ]
    if any(page[i].element == "h1" for i in body):
        stop = next(
            (i for i in range(body[-1] + 1, len(page)) if page[i].shared < container),
            len(page),
        )
        unique = {i for i in unique if body[0] <= i < stop}
    return [i for i in content if i in unique or body and body[0] <= i <= body[-1]]


def _hash_candidate_text(page: list[Block]) -> int:
    """Hash the candidate text for deduplication. Only the first page with a given hash is counted."""
    digest = xxhash.xxh3_64_digest(
        "\n".join(page[i].text for i in _find_candidate_blocks(page)).encode()
    )
    return int.from_bytes(digest, signed=True)


def _extract_indexed_texts(
    index: _SubstringIndex,
    repeated: np.ndarray,
    template: np.ndarray,
    are_near_duplicates: bool,
) -> list[str]:
    """Extract the main text of each indexed page, given its host's repeated and template substrings."""
    is_repeated = index.covered(repeated)
    is_template = index.covered(template)
    if are_near_duplicates:
        is_template &= index.in_article == 0
    texts = []
    for page, (start, stop) in zip(
        index.pages,
        pairwise(sizes_to_offsets(list(map(len, index.pages)))),
        strict=True,
    ):
        selected = _select_article_blocks(
            page,
            _find_candidate_blocks(page),
            is_repeated[start:stop],
            is_template[start:stop],
        )
        texts.append(" ".join(page[i].text for i in selected))
    return texts


def extract_host_texts(htmls: list[str | None], rule: BoilerplateConfig) -> list[str]:
    """Extract the main text of each page of one host. Pages with identical candidate text are counted once."""
    pages = [parse_page_blocks(html or "") for html in htmls]
    distinct_pages = {}
    for page in pages:
        distinct_pages.setdefault(_hash_candidate_text(page), page)
    index = _SubstringIndex(list(distinct_pages.values()), rule.min_tokens)
    min_repeated = max(2, rule.repeated_share * len(distinct_pages))
    min_template = max(rule.template_pages, rule.template_share * len(distinct_pages))
    substrings, page_counts = index.substrings(min(min_repeated, min_template))
    repeated = substrings[page_counts >= min_repeated]
    template = substrings[page_counts >= min_template]

    # If the template covers most of the text marked up as articles, the pages are near-duplicates of one article.
    are_near_duplicates = (
        2 * index.in_article[index.covered(template)].sum() > index.in_article.sum()
    )
    if len(distinct_pages) < len(pages):
        index = _SubstringIndex(pages, rule.min_tokens)
    return _extract_indexed_texts(index, repeated, template, are_near_duplicates)


def _extract_batches(
    rule: BoilerplateConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages, offsets in iter_group_chunks(batches, ["host"], "html"):
        for start, stop in pairwise(offsets):
            texts = pa.array(
                extract_host_texts(pages["html"][start:stop].to_pylist(), rule),
                pa.string(),
            )
            yield pa.record_batch({"page": pages["page"][start:stop], "text": texts})


def _serialize_pages(pages: pa.RecordBatch) -> pa.StructArray:
    """Parse `pages` and serialize them into one compressed blob, along with the hashes needed to deduplicate them."""
    parsed = [parse_page_blocks(html or "") for html in pages["html"].to_pylist()]
    batch = pa.record_batch(
        {
            "page": pages["page"],
            "blocks": [json.dumps(page, ensure_ascii=False) for page in parsed],
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    content_hashes = list(map(_hash_candidate_text, parsed))
    id_hashes = pages["draw"].to_pylist()
    return to_struct_array(
        pages=[sink.getvalue().to_pybytes()],
        wordings=[content_hashes],
        draws=[id_hashes],
    )


def _pack_pages(
    pack_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group consecutive pages of the same host into packs. Each pack is assigned to the part of its first page."""
    for batch in batches:
        for host_start, host_stop in pairwise(
            [*np.flatnonzero(key_change_mask(batch["host"].to_numpy())), len(batch)]
        ):
            pages = batch[host_start:host_stop]
            for start, stop in chunk_bounds(
                byte_lengths(pages["html"]) + _PAGE_BYTES, pack_bytes
            ):
                keys = {name: pages[name].slice(start, 1) for name in ("host", "part")}
                yield pa.record_batch(
                    {**keys, "pack": _serialize_pages(pages[start:stop])}
                )


def _unpack_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, pa.Array, list[list[Block]]]]:
    """Yield each part's row with the passthrough columns and deserialized blocks of its pages."""
    for batch in batches:
        for part in batch.to_struct_array():
            rows = pa.concat_batches(
                [
                    pa.ipc.open_stream(pack.as_py()).read_next_batch()
                    for pack in part["packs"]
                ]
            )
            yield part, rows["page"], [
                list(map(Block._make, json.loads(page)))
                for page in rows["blocks"].to_pylist()
            ]


def _drop_duplicate_pages(
    part: pa.StructScalar, pages: list[list[Block]]
) -> list[list[Block]]:
    duplicate_indices = set(part["copies"].as_py())
    return [page for i, page in enumerate(pages) if i not in duplicate_indices]


def _to_hash_array(hashes: pa.ListScalar) -> np.ndarray:
    return hashes.values.to_numpy() if hashes.is_valid else np.empty(0, np.int64)


def _build_count_batch(
    part: pa.StructScalar, substrings: np.ndarray, holders: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "host": pa.repeat(part["host"], len(holders)),
            "substring": substrings,
            "holders": holders,
        }
    )


def _count_frequent_substrings(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part, _, pages in _unpack_parts(batches):
        slack = part["slack"].as_py()
        substrings, page_counts = _SubstringIndex(
            _drop_duplicate_pages(part, pages), length
        ).substrings(slack + 1)
        yield _build_count_batch(part, substrings, page_counts - slack)


def _count_candidate_substrings(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part, _, pages in _unpack_parts(batches):
        substrings, page_counts = _SubstringIndex(
            _drop_duplicate_pages(part, pages), length
        ).substrings(1)
        is_candidate = np.isin(
            substrings, _to_hash_array(part["suspects"]), assume_unique=True
        )
        yield _build_count_batch(
            part, substrings[is_candidate], page_counts[is_candidate]
        )


def _measure_articles(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part, _, pages in _unpack_parts(batches):
        index = _SubstringIndex(_drop_duplicate_pages(part, pages), length)
        covered_chars = index.in_article[
            index.covered(_to_hash_array(part["template"]))
        ].sum()
        yield pa.record_batch(
            {
                "host": [part["host"].as_py()],
                "covered": [covered_chars],
                "size": [index.in_article.sum()],
            }
        )


def _extract_parts(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part, passthrough, pages in _unpack_parts(batches):
        repeated = _to_hash_array(part["repeated"])
        template = _to_hash_array(part["template"])
        texts = _extract_indexed_texts(
            _SubstringIndex(pages, length),
            repeated,
            template,
            bool(part["near_copies"].as_py()),
        )
        yield pa.record_batch(
            {"page": passthrough, "text": pa.array(texts, pa.string())}
        )


def _stage_parts(sharded_pages: DataFrame) -> DataFrame:
    """Return one row per part with its `packs`, `copies` and `n_pages`.

    `copies` holds the indices of pages that duplicate another page of the host, and `n_pages` counts the rest.
    """
    pack_pages = partial(_pack_pages, INDEX_BYTES // _PACKS_PER_INDEX + 1)
    packs = sharded_pages.sortWithinPartitions("host").mapInArrow(
        pack_pages, _PACK_SCHEMA
    )
    grouped = (
        packs.repartition("host", "part")
        .groupBy("host", "part")
        .agg(collect_list("pack").alias("pack"))
    )
    hash_cols = [flatten(f"pack.{name}").alias(name) for name in ("wordings", "draws")]
    parts = materialise(
        grouped.select("host", "part", col("pack.pages").alias("packs"), *hash_cols)
    )

    page_hashes = parts.select(
        "host",
        "part",
        posexplode(arrays_zip("wordings", "draws")).alias("at", "member"),
    )
    first_occurrences = page_hashes.groupBy("host", "member.wordings").agg(
        F.min(struct("member.draws", "part", "at")).alias("one")
    )
    distinct_indices = first_occurrences.groupBy("host", "one.part").agg(
        collect_list("one.at").alias("counted")
    )
    empty_array = array().cast("array<int>")
    duplicate_indices = array_except(
        positions(size("draws")), coalesce("counted", empty_array)
    ).alias("copies")
    duplicates = (
        parts.join(distinct_indices, ["host", "part"], "left")
        .select("host", "part", duplicate_indices)
        .filter("size(copies) > 0")
    )
    flagged = parts.join(
        broadcast_if_small(materialise(duplicates), size("copies")),
        ["host", "part"],
        "left",
    )
    flagged = flagged.withColumn("copies", coalesce("copies", empty_array))
    return flagged.select(
        "host", "packs", "copies", (size("draws") - size("copies")).alias("n_pages")
    )


def _find_host_boilerplate(parts: DataFrame, rule: BoilerplateConfig) -> DataFrame:
    """Return the `repeated` and `template` substrings and the `near_copies` flag for each host with boilerplate.

    Emitting every substring would take one row per word, so counting uses two passes. First, each part emits only the
    amount by which a substring's page count exceeds the part's slack. Adding the total slack gives an upper bound on
    the host-wide count, and the total slack alone is below both thresholds. Substrings whose bound reaches either
    threshold are then counted exactly across all parts.
    """
    slack = floor(min(rule.repeated_share, rule.template_share) / 2 * col("n_pages"))
    parts = parts.filter("n_pages > 0").withColumn("slack", slack)
    thresholds = parts.groupBy("host").agg(
        F.sum("slack").alias("slack"),
        greatest(lit(2), rule.repeated_share * F.sum("n_pages")).alias("min_repeated"),
        greatest(
            lit(rule.template_pages), rule.template_share * F.sum("n_pages")
        ).alias("min_template"),
    )
    thresholds = broadcast_if_small(materialise(thresholds))

    def aggregate_substrings(counts: DataFrame, **conditions: str) -> DataFrame:
        totals = (
            counts.groupBy("host", "substring")
            .agg(F.sum("holders").alias("holders"))
            .join(thresholds, "host")
        )
        aggs = [
            collect_list(when(expr(condition), col("substring"))).alias(name)
            for name, condition in conditions.items()
        ]
        return materialise(
            totals.filter(" OR ".join(conditions.values())).groupBy("host").agg(*aggs)
        )

    excess_counts = parts.mapInArrow(
        partial(_count_frequent_substrings, rule.min_tokens), _COUNT_SCHEMA
    )
    candidates = aggregate_substrings(
        excess_counts, suspects="holders + slack >= least(min_repeated, min_template)"
    )
    parts_with_candidates = parts.join(
        broadcast_if_small(candidates, size("suspects")), "host"
    )
    counts = parts_with_candidates.mapInArrow(
        partial(_count_candidate_substrings, rule.min_tokens), _COUNT_SCHEMA
    )
    frequent = aggregate_substrings(
        counts, repeated="holders >= min_repeated", template="holders >= min_template"
    )

    templates = broadcast_if_small(
        frequent.drop("repeated").filter("size(template) > 0"), size("template")
    )
    article_coverage = parts.join(templates, "host").mapInArrow(
        partial(_measure_articles, rule.min_tokens),
        "host bigint, covered bigint, size bigint",
    )
    near_duplicate_flags = article_coverage.groupBy("host").agg(
        (2 * F.sum("covered") > F.sum("size")).alias("near_copies")
    )
    return materialise(frequent.join(near_duplicate_flags, "host", "left"))


def extract_main_text(
    pages: DataFrame, rule: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Replace each page's `html` with its main `text` and `n_chars`. `pages` must also have `page_id` and `url`.

    Blocks are kept or removed whole and joined in page order with a single space. Pages are never truncated, and
    malformed markup is tolerated. Null or empty HTML yields empty text. Pages without a usable URL are grouped as one
    host. Duplicating a page does not make it boilerplate, duplicate rows are preserved, and empty input returns an
    empty DataFrame.

    Every page is indexed and `rule` applies to host-wide counts, so sharding a large host does not affect the output.
    """
    host = xxhash64(
        lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    ).alias("host")
    passthrough = struct(pages.drop("html", "text", "n_chars")["*"]).alias("page")
    keyed = pages.select(
        host, xxhash64("page_id", "url").alias("draw"), passthrough, "html"
    )

    n_parts_by_size = (
        F.sum(coalesce(octet_length("html"), lit(0)) + _PAGE_BYTES) / INDEX_BYTES
    )
    part_counts = keyed.groupBy("host").agg(
        ceil(least(n_parts_by_size, count("*") / _MIN_INDEX_PAGES)).alias("n_parts")
    )
    large_hosts = broadcast_if_small(materialise(part_counts.filter("n_parts > 1")))

    schema = StructType([keyed.schema["page"]]).toNullable().add("text", StringType())
    small_host_pages = (
        keyed.join(large_hosts, "host", "left_anti")
        .repartition("host")
        .sortWithinPartitions("host", "draw")
    )
    extracted = small_host_pages.select("host", "page", "html").mapInArrow(
        partial(_extract_batches, rule), schema
    )
    if not large_hosts.isEmpty():
        parts = _stage_parts(
            keyed.join(large_hosts, "host").withColumn("part", pmod("draw", "n_parts"))
        )
        boilerplate = broadcast_if_small(
            _find_host_boilerplate(parts, rule), size("repeated") + size("template")
        )
        parts_with_boilerplate = parts.select("host", "packs").join(
            boilerplate, "host", "left"
        )
        extracted = extracted.union(
            parts_with_boilerplate.mapInArrow(
                partial(_extract_parts, rule.min_tokens), schema
            )
        )
    return extracted.select(
        "page.*", "text", F.length("text").cast("long").alias("n_chars")
    )
