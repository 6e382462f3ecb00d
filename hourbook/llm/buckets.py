"""Pairwise comparison within skewed hash buckets, where one bucket may hold a third of all rows.

Most large buckets consist of near-duplicates. Comparing each member with a leader detects these in linear time and
assigns them to one group. The remaining cross-group pairs are compared exhaustively, in tiles of bounded size. Bucket
sizes are not capped, and pairs are never materialised as rows.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hourbook.operators.graphs import connected_components, relabel
from hourbook.operators.joins import look_up, never_broadcast
from hourbook.operators.lineage import materialise
from hourbook.operators.ordering import top_ranked

TILE_KEYS = ["bucket", "low_block", "high_block"]


def shared_buckets(memberships: DataFrame) -> DataFrame:
    """Keep the rows (`bucket`, `node`, ...) of multi-node buckets, adding each bucket's minimum node as `leader`."""
    bucket_stats = memberships.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    leaders = bucket_stats.filter(col("members") > 1).drop("members")
    return materialise(
        look_up(never_broadcast(memberships), leaders, "bucket", "inner")
    )


def top_candidate_leaders(memberships: DataFrame, top_n: int) -> DataFrame:
    """Return each node's `top_n` most frequent leaders in the output of `shared_buckets`, excluding itself."""
    candidates = memberships.filter(col("node") != col("leader")).drop("bucket")
    leader_counts = candidates.groupBy(candidates.columns).count()
    return top_ranked(leader_counts, ["node"], [desc("count"), "leader"], top_n).select(
        candidates.columns
    )


def tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Assign rows (`bucket`, `node`, `group`, `load`) to tiles keyed by `TILE_KEYS`.

    Each bucket is split into blocks of about `block_load`, and a tile holds one or two blocks. Every cross-group pair
    in a bucket is covered by exactly one tile: a single-block tile if they share a `block`, otherwise a two-block tile.
    Single-group buckets produce no tiles, and blocks dedicated to the largest group are not paired with each other.
    """
    total_load = col("total_load")
    largest = col("largest")
    isolated_load = when(total_load > block_load, largest["load"]).otherwise(0)
    layouts = (
        members.groupBy("bucket", "group")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.sum("load").alias("total_load"),
            F.max(struct("load", "group")).alias("largest"),
        )
        .filter(total_load > largest["load"])
        .select(
            "bucket",
            when(isolated_load > 0, largest["group"]).alias("group_apart"),
            ceil((total_load - isolated_load) / block_load).alias("mixed_blocks"),
            ceil(isolated_load / block_load).alias("pure_blocks"),
        )
    )
    num_mixed = col("mixed_blocks")
    num_pure = col("pure_blocks")
    block = col("block")
    node_hash = xxhash64("node")
    assigned_block = when(
        col("group") == col("group_apart"), num_mixed + pmod(node_hash, num_pure)
    ).otherwise(pmod(node_hash, num_mixed))
    paired_blocks = sequence(
        lit(0), when(block < num_mixed, num_mixed + num_pure).otherwise(num_mixed) - 1
    )
    assigned = look_up(members, layouts, "bucket", "inner").withColumn(
        "block", assigned_block
    )
    tile_cols = [
        least(block, "other").alias("low_block"),
        greatest(block, "other").alias("high_block"),
    ]
    return assigned.withColumn("other", explode(paired_blocks)).select(
        "bucket", *tile_cols, "block", "node", "group"
    )


def tile_pair_mask(
    groups: np.ndarray, blocks: np.ndarray, low_block: int, high_block: int
) -> np.ndarray:
    """Return a boolean mask of the member pairs that this tile is responsible for comparing."""
    return (groups[:, None] != groups) & (
        (blocks[:, None] != blocks) | (low_block == high_block)
    )


def min_connected_groups(
    groups: np.ndarray, get_adjacency_row: Callable[[int], np.ndarray]
) -> np.ndarray:
    """Return the minimum group id reachable from each tile member. Adjacency rows are fetched only as needed."""
    min_groups = groups.copy()
    unvisited = np.ones(len(groups), bool)
    for root in np.argsort(groups):
        stack, unvisited[root] = [root] if unvisited[root] else [], False
        while stack and unvisited.any():
            neighbours = np.flatnonzero(get_adjacency_row(stack.pop()) & unvisited)
            min_groups[neighbours], unvisited[neighbours] = groups[root], False
            stack += neighbours.tolist()
    return min_groups


def merge_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel the nodes so that all groups connected by `edges` (`source`, `target`) share one `group`."""
    return materialise(
        relabel(nodes, "group", connected_components(edges, ordered_passes=3))
    )


def with_component_id(nodes: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's `group`."""
    return look_up(
        nodes,
        nodes.groupBy("group").agg(F.min("first_id").alias("component_id")),
        "group",
        "inner",
    )
