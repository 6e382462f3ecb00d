"""Graph algorithms built from joins and aggregations, so a node's adjacency list is never collected in one place."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise

_STEPS_BETWEEN_CHECKS = 8


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels. `labels` has the columns node and label, in that order."""
    relabelled = look_up(df, labels.toDF(column, "_label"), column)
    return relabelled.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _materialise_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]
    return materialise(
        edges.filter(col("source") != col("target")).select(*endpoints).distinct()
    )


def contract(edges: DataFrame, seed: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run one contraction pass over materialised edges, merging each node into its parent's parent.

    A node's parent is the minimum of itself and its neighbours. Nodes are ordered by a hash seeded with `seed`, or by
    id if there is no seed. Returns the mapping from `node` to `component`, and the edges between those components.
    """
    endpoints = [col("source"), col("target")]
    if seed is None:
        min_endpoint = least(*endpoints)
        parent = F.min("first")
    else:
        min_endpoint = least(
            *(
                struct(xxhash64(lit(seed), v).alias("hash"), v.alias("id"))
                for v in endpoints
            )
        )
        parent = F.min("first")["id"]
    candidates = edges.select(
        explode(array(*endpoints)).alias("node"), min_endpoint.alias("first")
    )
    parents = candidates.groupBy("node").agg(parent.alias("component"))
    mapping = materialise(relabel(parents, "component", parents))
    return mapping, relabel(relabel(edges, "source", mapping), "target", mapping)


def connected_components(edges: DataFrame, ordered_passes: int = 0) -> DataFrame:
    """Map each non-isolated `node` in the edges (`source`, `target`) to its `component`, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into whichever of itself and
    its neighbours has the lowest hash. Each pass removes a roughly constant fraction of the nodes in any graph, so
    even a long chain takes only a logarithmic number of passes. The first `ordered_passes` order by node id instead,
    which collapses a star graph in one pass if its centre has the lowest id.
    """
    edges, mappings = _materialise_edges(edges), []
    while not edges.isEmpty():
        mapping, contracted = contract(
            edges, None if len(mappings) < ordered_passes else len(mappings)
        )
        edges = _materialise_edges(contracted)
        mappings.append(mapping)

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = relabel(mapping, "component", components)
    return components


def _propagate_scores(transitions: DataFrame, state: DataFrame) -> DataFrame:
    """Run one PageRank iteration: add each node's residual (`arrived`) to its total (`earlier`) and propagate it."""
    return (
        look_up(transitions, state, "source", "inner")
        .groupBy(col("target").alias("source"))
        .agg(
            F.sum(col("arrived") * col("share")).alias("arrived"),
            F.sum(when(col("keeps"), col("earlier") + col("arrived"))).alias("earlier"),
        )
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from weighted edges (`source`, `target`, `weight`).

    A dangling node distributes its score evenly over all nodes. This is equivalent to giving each node one unit
    of mass, propagating the damped mass along the edges until no residual remains, and normalising the accumulated
    totals to sum to 1. The L1 error of the scores is at most `tolerance`.

    Nodes with no incoming edges are final after the first iteration, so later iterations skip their outgoing edges.
    """
    nodes = materialise(
        edges.select(explode(array("source", "target")).alias("source")).distinct()
    )
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    damped_edges = look_up(edges, out_weights, "source", "inner").select(
        "source",
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
        lit(False).alias("keeps"),
    )
    first_iteration = damped_edges.groupBy(col("target").alias("source")).agg(
        F.sum("share").alias("arrived")
    )
    state = materialise(first_iteration.withColumn("earlier", lit(0.0)))
    # Self-loops carry each node's total forward, so an iteration needs only one join and one aggregation.
    self_loops = state.select("source", "source", lit(0.0), lit(True))
    transitions = materialise(
        look_up(damped_edges, state, "source", "left_semi").union(self_loops)
    )

    received = col("earlier") + col("arrived")
    node_count = nodes.count()
    total_received = 0.0
    residual = math.inf
    while 2 * residual * damping / (1 - damping) > tolerance * (
        node_count + total_received
    ):
        for _ in range(_STEPS_BETWEEN_CHECKS):
            state = _propagate_scores(transitions, state)
        state = materialise(state)
        residual, total_received = (
            state.agg(F.sum("arrived"), F.sum(received)).fillna(0.0).first()
        )
    score = try_divide(
        1 + coalesce(received, lit(0.0)), lit(node_count + total_received)
    )
    return nodes.join(state, "source", "left").select(
        col("source").alias("node"), score.alias("score")
    )
