"""Cluster texts with similar shingle sets using fast similarity sketches, LSH banding and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    count_if,
    desc,
    isnull,
    row_number,
    xxhash64,
)

from cohortspark.llm.batches import (
    to_binary_array,
    key_change_mask,
    iter_chunks,
    flatten_bytes,
    sizes_to_offsets,
    sizes_to_segment_ids,
    sum_segments,
)
from cohortspark.llm.components import (
    LinkTest,
    connected_components,
    find_edges_within_groups,
    add_root_rows,
)
from cohortspark.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_small,
    aggregate_for_skew_join,
    stage_compacted,
)
from cohortspark.llm.spans import PendingSearch
from cohortspark.llm.words import (
    HASH_MULTIPLIER,
    splitmix64_mix,
    shingle_counts,
    shingle_hashes,
    shingle_ids,
    split_words,
)
from cohortspark.operators.staging import materialise

DIGEST_COLUMNS = ["digest_high", "digest_low"]
SET_SCHEMA = "n_shingles bigint, digest_high bigint, digest_low bigint, sketch binary"

# A candidate component more than this many times the size of its largest bucket is treated as a chain, not a cluster.
CHAIN_RATIO = 8

_COORDINATE_DTYPE = np.dtype("<u2")
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `shingle_words`-word shingle sets have at least `percent`% Jaccard similarity.

    The number of bands is chosen so that a pair exactly at the threshold shares no band with probability at most
    `miss_chance`. The false negative rate is much lower for pairs above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent < 100:
            raise ValueError("percent must lie between 0 and 100")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_chance)
            / math.log(1 - (self.percent / 100) ** self.band_rows)
        )

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """Required coordinate matches. Linked texts have fewer with probability at most `miss_chance` (Chernoff bound)."""
        size = self.coordinates
        expected = self.percent / 100
        for n_matches in range(math.floor(expected * size), 0, -1):
            fraction = n_matches / size
            divergence = fraction * math.log(fraction / expected) + (
                1 - fraction
            ) * math.log((1 - fraction) / (1 - expected))
            if math.exp(-size * divergence) <= self.miss_chance:
                return n_matches + 1
        return 0


def distinct_per_run(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate `values` within consecutive runs of the given `sizes`, returning the values and new run sizes."""
    values = values.copy()
    run_ids = sizes_to_segment_ids(sizes)
    for start, stop in pairwise(sizes_to_offsets(sizes).tolist()):
        values[start:stop].sort()
    is_first = key_change_mask(values, run_ids)
    return values[is_first], np.bincount(run_ids[is_first], minlength=len(sizes))


def fast_similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Compute a sketch of `length` coordinates for each consecutive set (Dahlgaard, Knudsen and Thorup, 2017).

    Each pass hashes every element to a bin and a value, and a bin keeps the minimum value from the earliest pass
    that reached it. A set is done once all its bins are filled, which takes a single pass for a large set. Each of the
    last `length` passes sends all elements to one bin, so every coordinate of a non-empty set is filled. Two sketches
    match in a coordinate with probability equal to their sets' Jaccard similarity, and the number of matches is as
    concentrated as for independent MinHashes.
    """
    sketches = np.full((len(sizes), length), _EMPTY_BIN, np.uint64)
    unfinished = sizes > 0
    set_ids = sizes_to_segment_ids(sizes)
    for pass_idx, seed in enumerate(
        np.arange(1, 2 * length + 1, dtype=np.uint64) * HASH_MULTIPLIER
    ):
        if not len(elements):
            break
        hashed = splitmix64_mix(elements + seed)
        bins = (
            ((hashed >> 32) * length >> 32).view(np.int64)
            if pass_idx < length
            else pass_idx - length
        )
        np.minimum.at(
            sketches.reshape(-1),
            set_ids * length + bins,
            hashed & 0xFFFFFFFF | pass_idx << 32,
        )
        unfinished[unfinished] = sketches[unfinished].max(axis=1) == _EMPTY_BIN
        is_active = unfinished[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
    return sketches


def digest_lanes(shingles: np.ndarray) -> dict[str, np.ndarray]:
    """Return the raw and remixed shingle hashes. Their sums over a set form its order-independent 128-bit digest."""
    return dict(
        zip(
            DIGEST_COLUMNS,
            (shingles.view(np.int64), splitmix64_mix(shingles).view(np.int64)),
            strict=True,
        )
    )


def compute_set_signatures(
    shingles: np.ndarray, counts: np.ndarray, similarity: SimilarityConfig
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the `SET_SCHEMA` columns for consecutive runs of shingle hashes."""
    elements, sizes = distinct_per_run(shingles, counts)
    sketches = fast_similarity_sketches(elements, sizes, similarity.coordinates).astype(
        _COORDINATE_DTYPE
    )
    return {
        "n_shingles": sizes,
        **{
            name: sum_segments(lane, sizes)
            for name, lane in digest_lanes(elements).items()
        },
        "sketch": to_binary_array(
            sketches,
            np.arange(len(sizes) + 1)
            * similarity.coordinates
            * _COORDINATE_DTYPE.itemsize,
        ),
    }


def _build_sketch_link_tests(
    similarity: SimilarityConfig, sketches: pa.Array, offsets: np.ndarray
) -> Iterator[LinkTest]:
    min_agreement = similarity.min_agreement

    def meets_min_agreement(
        block: np.ndarray, member: int, others: np.ndarray
    ) -> np.ndarray:
        return (block[others] == block[member]).sum(axis=1) >= min_agreement

    matrix = (
        flatten_bytes(sketches)[0].view(_COORDINATE_DTYPE).reshape(len(sketches), -1)
    )
    return (
        partial(meets_min_agreement, matrix[start:stop])
        for start, stop in pairwise(offsets)
    )


def _build_shared_element_bitsets(
    elements: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Build one bitset per set, with a bit for each element that occurs in at least two sets."""
    _, element_ids, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    bit_idx = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (sizes_to_segment_ids(sizes)[is_shared[element_ids]], bit_idx >> 6),
        np.uint64(1) << (bit_idx & 63).view(np.uint64),
    )
    return bitsets


def _build_jaccard_link_tests(
    similarity: SimilarityConfig, texts: pa.Array, offsets: np.ndarray
) -> Iterator[LinkTest]:
    def meets_jaccard_threshold(
        bitsets: np.ndarray, sizes: np.ndarray, member: int, others: np.ndarray
    ) -> np.ndarray:
        intersection_sizes = np.bitwise_count(bitsets[others] & bitsets[member]).sum(
            axis=1, dtype=np.int64
        )
        return 100 * intersection_sizes >= similarity.percent * (
            sizes[others] + sizes[member] - intersection_sizes
        )

    words = split_words(texts)
    width = similarity.shingle_words
    elements, set_sizes = distinct_per_run(
        shingle_ids(words, width), shingle_counts(words.counts, width)
    )
    set_offsets = sizes_to_offsets(set_sizes)
    for start, stop in pairwise(offsets):
        block_sizes = set_sizes[start:stop]
        yield partial(
            meets_jaccard_threshold,
            _build_shared_element_bitsets(
                elements[set_offsets[start] : set_offsets[stop]], block_sizes
            ),
            block_sizes,
        )


def _assign_lsh_buckets(units: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign units that share a band to LSH buckets, deduplicating buckets with identical members."""
    band_bytes = similarity.band_rows * _COORDINATE_DTYPE.itemsize
    band_hashes = [
        f"xxhash64({band}, substring(sketch, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(similarity.bands)
    ]
    banded = units.selectExpr(
        "node", f"explode(array({', '.join(band_hashes)})) AS `group`"
    )
    buckets = banded.groupBy("group").agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("members")
    )
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
    )
    collisions = banded.join(
        broadcast_if_small(stage_compacted(distinct_buckets.select("group"))), "group"
    )
    return collisions.join(units.selectExpr("node", "sketch AS content"), "node")


def _build_group_edges(members: DataFrame) -> DataFrame:
    """Connect every member of a group to its minimum node, without checking similarity."""
    return members.join(
        aggregate_for_skew_join(members, ["group"], F.min("node").alias("root")),
        "group",
    ).select("node", "root")


def _group_by_hub(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `group` and `node` rows such that `nodes` sharing a bucket share a group, and most other pairs do not.

    Buckets with the same hub (minimum-hash member) are merged, so a node is in a few groups instead of one per band.
    """
    members = buckets.select("group", "node").join(
        nodes.select("node"), "node", "left_semi"
    )
    hubs = aggregate_for_skew_join(
        members, ["group"], F.min(xxhash64("node")).alias("hub")
    )
    return members.join(hubs, "group").selectExpr("hub AS `group`", "node").distinct()


def _build_candidate_groups(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Build the groups for exact verification: one per candidate component, except that chains are split by hub.

    Successive revisions of a text can form an arbitrarily long chain, but each only needs comparing with the next few.
    """
    bucket_sizes = buckets.groupBy("group").agg(
        count("*").alias("size"), F.min("node").alias("node")
    )
    buckets_and_members = (
        bucket_sizes.drop("group")
        .join(components, "node")
        .unionByName(components, allowMissingColumns=True)
    )
    is_chain = count_if(isnull("size")) > CHAIN_RATIO * F.max("size")
    chains = materialise(
        buckets_and_members.groupBy("group")
        .agg(is_chain.alias("is_chain"))
        .filter("is_chain")
    )
    if chains.isEmpty():
        return components
    chains = broadcast_if_small(chains)
    chain_groups = _group_by_hub(buckets, components.join(chains, "group", "left_semi"))
    return components.join(chains, "group", "left_anti").unionByName(chain_groups)


def _extract_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in iter_chunks(batches, "content"):
        words = split_words(members["content"])
        shingles, sizes = distinct_per_run(
            shingle_hashes(words, width), shingle_counts(words.counts, width)
        )
        row_idx = sizes_to_segment_ids(sizes)
        keys = {name: members[name].take(row_idx) for name in ("group", "node")}
        yield pa.record_batch(
            {**keys, "size": sizes[row_idx], "shingle": shingles.view(np.int64)}
        )


def _find_links_by_prefix_filter(
    similarity: SimilarityConfig, buckets: DataFrame, members: DataFrame
) -> DataFrame:
    """Find exact links within candidate components connected mainly by a shared passage, not overall similarity.

    With each set sorted rarest shingle first, two linked sets share a shingle in a prefix of the larger set and a
    shorter prefix of the smaller (prefix filtering; Xiao, Wang, Lin and Yu, 2008). The shared passage sorts last, so
    connecting members by prefix shingles alone splits the component without losing a link. Any group that is still
    sparsely linked contains a chain, and falls back to comparison by bucket.
    """
    shingle_key = ["group", "shingle"]
    percent = similarity.percent
    schema = "group bigint, node bigint, size bigint, shingle bigint"
    shingles = materialise(
        members.mapInArrow(partial(_extract_shingles, similarity.shingle_words), schema)
    )
    with_frequency = shingles.join(
        aggregate_for_skew_join(shingles, shingle_key, count("*").alias("holders")),
        shingle_key,
    )
    suffix_length = row_number().over(
        Window.partitionBy("group", "node").orderBy(desc("holders"), "shingle")
    )
    ranked = with_frequency.withColumn("remaining", suffix_length)
    probe_prefix = materialise(
        ranked.filter(f"holders > 1 AND 100L * remaining >= {percent} * size")
    )
    index_prefix = probe_prefix.filter(
        f"{100 + percent}L * remaining >= {2 * percent} * size"
    )
    edges = probe_prefix.join(
        aggregate_for_skew_join(index_prefix, shingle_key, F.min("node").alias("root")),
        shingle_key,
    )
    components = add_root_rows(connected_components(edges)).withColumnRenamed(
        "root", "group"
    )
    build_link_tests = partial(_build_jaccard_link_tests, similarity)
    texts = members.drop("group").dropDuplicates(["node"])

    def find_links_by_bucket(sparse_members: DataFrame) -> DataFrame:
        regrouped = sparse_members.drop("group").join(
            _group_by_hub(buckets, sparse_members), "node"
        )
        return find_edges_within_groups(materialise(regrouped), build_link_tests)

    return find_edges_within_groups(
        materialise(texts.join(components, "node")),
        build_link_tests,
        find_links_by_bucket,
    )


def prepare_cluster_search(
    units: DataFrame, similarity: SimilarityConfig
) -> PendingSearch:
    """Prepare a search that returns `node` and `root` (the cluster id) for every unit linked to another.

    A unit is a byte range of a document. `units` is a materialised table with a unique `node`, the unit's location
    (`DOCUMENT_KEY`, `start`, `length`) and the `SET_SCHEMA` columns. Units without shingles are never linked.

    1. Units with the same shingle set digest are deduplicated to one representative.
    2. Units that share a band and have enough matching sketch coordinates are connected into candidate components.
    3. Texts are shuffled by component, and links are verified on the full shingle sets. In a chain, a text is sent
       only to the units it shares a band with.

    No step enumerates all pairs in a group, and bucket and component sizes are not capped.
    """
    non_empty = units.filter("n_shingles > 0")
    representatives = aggregate_for_skew_join(
        non_empty, DIGEST_COLUMNS, F.min("node").alias("root"), count("*").alias("size")
    ).filter("size > 1")
    duplicates = stage_compacted(
        non_empty.join(representatives, DIGEST_COLUMNS)
        .filter("node != root")
        .select("node", "root")
    )
    distinct_units = non_empty.join(
        broadcast_if_small(duplicates.select("node")), "node", "left_anti"
    )

    buckets = stage_compacted(_assign_lsh_buckets(distinct_units, similarity))
    candidate_edges = find_edges_within_groups(
        buckets, partial(_build_sketch_link_tests, similarity), _build_group_edges
    )
    components = add_root_rows(connected_components(candidate_edges)).withColumnRenamed(
        "root", "group"
    )
    candidate_units = units.join(_build_candidate_groups(buckets, components), "node")

    def verify_and_cluster(texts: DataFrame) -> DataFrame:
        sparse_fallback = partial(_find_links_by_prefix_filter, similarity, buckets)
        members = texts.select("group", "node", "content")
        clusters = connected_components(
            find_edges_within_groups(
                members, partial(_build_jaccard_link_tests, similarity), sparse_fallback
            )
        )
        cluster_lookup = clusters.toDF("root", "cluster")
        duplicate_clusters = duplicates.join(cluster_lookup, "root", "left").select(
            "node", coalesce("cluster", "root")
        )
        return add_root_rows(clusters.union(duplicate_clusters))

    return PendingSearch(
        candidate_units.select(*DOCUMENT_KEY, "start", "length", "group", "node"),
        verify_and_cluster,
    )
