"""Matching within groups without materializing all pairs, and connected components of the resulting edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cohortspark.llm.batches import iter_group_chunks
from cohortspark.llm.frames import (
    broadcast_if_small,
    aggregate_for_skew_join,
    stage_compacted,
)

# Target content size per block. A block also holds at most about `BLOCK_MEMBERS` members.
BLOCK_BYTES = 1024**2
BLOCK_MEMBERS = 512
_NUM_PIVOTS = 8

# The group is replicated once per block of unmatched members. Above this limit, it is treated as fragmented.
MAX_UNMATCHED_BLOCKS = 16

# Takes a member index and candidate indices within a block, and returns a mask of the candidates that match.
LinkTest = Callable[[int, np.ndarray], np.ndarray]
# Takes the contents and offsets of several blocks, and yields a `LinkTest` for each block.
Matcher = Callable[[pa.Array, np.ndarray], Iterator[LinkTest]]


def _find_roots(size: int, link_test: LinkTest) -> np.ndarray:
    """Return the lowest index in each block member's component. Connected members are not compared again."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            match_mask = link_test(frontier.pop(), unvisited)
            roots[unvisited[match_mask]] = root
            frontier.extend(unvisited[match_mask])
            unvisited = unvisited[~match_mask]
    return roots


def _link_blocks(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, offsets in iter_group_chunks(batches, ["group", "block"], "content"):
        link_tests = zip(
            pairwise(offsets), matcher(rows["content"], offsets), strict=True
        )
        roots = np.concatenate(
            [
                start + _find_roots(stop - start, link_test)
                for (start, stop), link_test in link_tests
            ]
        )
        yield rows.select(["group", "is_split", "node"]).append_column(
            "root", rows["node"].take(roots)
        )


def _find_roots_by_block(
    block_members: DataFrame, matcher: Matcher, *sort_cols: Column
) -> DataFrame:
    sorted_members = block_members.repartition("group", "block").sortWithinPartitions(
        "group", "block", *sort_cols, "node"
    )
    return sorted_members.select(
        "group", "block", "is_split", "node", "content"
    ).mapInArrow(
        partial(_link_blocks, matcher),
        "group bigint, is_split boolean, node bigint, root bigint",
    )


def _required_block_count() -> Column:
    return ceil(
        F.sum(greatest(length("content"), lit(BLOCK_BYTES // BLOCK_MEMBERS)))
        / BLOCK_BYTES
    )


def _assign_block(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(num_blocks_col) - 1)


def find_edges_within_groups(
    members: DataFrame,
    matcher: Matcher,
    fallback: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connectivity as an all-pairs comparison within each group.

    `members` is a materialized table of `group`, `node` and `content`. Large groups are split into blocks, and a few
    pivots (the `scouts` column) are replicated to every block. Duplicates match the pivots, so even a huge group of
    duplicates takes linear time. Only unmatched members, those outside their group's largest component, are then
    compared with the other blocks. If given, `fallback` computes the edges for fragmented groups instead.
    """
    pivots = array(
        *[
            F.min(when(_assign_block(lit(_NUM_PIVOTS)) == i, col("node")))
            for i in range(_NUM_PIVOTS)
        ]
    )
    split_plans = members.groupBy("group").agg(
        _required_block_count().alias("n_blocks"), pivots.alias("scouts")
    )
    split_plans = broadcast_if_small(
        stage_compacted(split_plans.filter("n_blocks > 1")), lit(_NUM_PIVOTS)
    )
    members_with_plan = members.join(split_plans, "group", "left").fillna(1, "n_blocks")
    members_with_plan = members_with_plan.withColumns(
        {
            "is_split": col("n_blocks") > 1,
            "is_scout": array_position("scouts", col("node")) > 0,
        }
    )
    block_ids = when(col("is_scout"), _all_block_ids("n_blocks")).otherwise(
        array(_assign_block("n_blocks"))
    )
    roots = stage_compacted(
        _find_roots_by_block(
            members_with_plan.withColumn("block", explode(block_ids)),
            matcher,
            desc("is_scout"),
        )
    )

    split_roots = roots.filter("is_split")
    edges = roots.select("node", "root")
    if split_roots.isEmpty():
        return edges
    component_sizes = split_roots.groupBy("group", "root").count()
    largest_components = aggregate_for_skew_join(
        component_sizes, ["group"], F.max(struct("count", "root"))["root"].alias("root")
    )
    unmatched = stage_compacted(
        members.join(
            split_roots.join(largest_components, ["group", "root"], "left_anti"),
            ["group", "node"],
            "left_semi",
        )
    )
    unmatched_block_counts = unmatched.groupBy("group").agg(
        _required_block_count().alias("n_stray_blocks")
    )
    block_counts = stage_compacted(
        unmatched_block_counts.join(split_plans, "group").drop("scouts")
    )

    is_fragmented = col("n_stray_blocks") > MAX_UNMATCHED_BLOCKS
    if fallback and not block_counts.filter(is_fragmented).isEmpty():
        edges = edges.union(
            fallback(
                members.join(block_counts.filter(is_fragmented), "group", "left_semi")
            )
        )
        block_counts = block_counts.filter(~is_fragmented)
    cross_block_roots = _find_roots_by_block(
        _build_block_pairs(unmatched, members, broadcast_if_small(block_counts)),
        matcher,
    )
    return edges.union(cross_block_roots.select("node", "root"))


def _build_block_pairs(
    unmatched: DataFrame, members: DataFrame, block_counts: DataFrame
) -> DataFrame:
    """Build one combined block for each (unmatched block, member block) pair within a group."""
    replicated_unmatched = unmatched.join(block_counts, "group").select(
        "*",
        _assign_block("n_stray_blocks").alias("stray_block"),
        explode(_all_block_ids("n_blocks")).alias("host_block"),
    )
    replicated_members = members.join(block_counts, "group").select(
        "*",
        explode(_all_block_ids("n_stray_blocks")).alias("stray_block"),
        _assign_block("n_blocks").alias("host_block"),
    )
    block_id = col("stray_block") * col("n_blocks") + col("host_block")
    return replicated_unmatched.unionByName(replicated_members).withColumns(
        {"block": block_id, "is_split": lit(True)}
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.join(
        aggregate_for_skew_join(
            edges, ["node"], F.min(least("root", "node")).alias("lowest")
        ),
        "node",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    neighbour_bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("root").alias("lowest"), F.max("root").alias("highest"))
    )
    return neighbour_bounds.filter("lowest < node AND lowest != highest").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `root`), return one row per non-root `node`, with its component's minimum as `root`.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so even long chains converge in few iterations.
    A node's neighbours are only aggregated or joined, never collected into a list.
    """
    oriented_edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = stage_compacted(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(_symmetrize_edges(edges)).filter("root > node")
        small_star = _with_min_neighbour(
            large_star.selectExpr("root AS node", "lowest AS root")
        )
        edges = stage_compacted(
            small_star.selectExpr(
                "IF(root = lowest, node, root) AS node", "lowest AS root"
            ).distinct()
        )
    return edges


def add_root_rows(components: DataFrame) -> DataFrame:
    """Add a row mapping each root to itself to the output of `connected_components`."""
    return components.union(components.select("root").distinct().select("root", "root"))
