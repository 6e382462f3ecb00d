"""Near-duplicate vector detection using spherical-cap filters.

1. Deduplicate identical vectors into nodes, and list-decode each node to find all the filters it passes.
2. Join nodes on their filters. Only ids are shuffled, and most filters contain a single node.
3. Assign a node to its top candidate leader's family (coarse cluster) if it is close to that leader, and also to its
   core (tight cluster) if within half the threshold angle. By the triangle inequality all members of a core are linked,
   so their links are counted without pairwise comparison.
4. Verify each remaining pair once, in tiles: within its family, or otherwise in the first filter the two share.
5. Count the verified links per node and compute connected components.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from hourbook.llm.buckets import (
    TILE_KEYS,
    min_connected_groups,
    top_candidate_leaders,
    tile_pair_mask,
    merge_groups,
    shared_buckets,
    tiles,
    with_component_id,
)
from hourbook.llm.product_codes import ProductCode, normalize_rows
from hourbook.llm.texts import to_list_array, dense_ids
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise

_BLOCK_VECTORS = 512
_DECODE_BATCH_SIZE = 1024
_ROUNDING_MARGIN = 1e-9


def _matrices_by_dimension(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group the embeddings by dimension, yielding each group's row indices and float64 matrix."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, embeddings.take(rows).flatten().to_numpy().astype(
            np.float64
        ).reshape(len(rows), dimension)


def _hash_embedding(embedding: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it is null, empty, zero or has a null or non-finite element."""
    all_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    hashes = [xxhash64(lit(salt), embedding).alias(salt) for salt in ("high", "low")]
    return when(all_finite & exists(embedding, lambda x: x != 0), struct(*hashes))


def _assign_filters(code: ProductCode) -> Column:
    @arrow_udf("array<long>")
    def list_filters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rotations = np.empty((0, 0))
        for batch in batches:
            for embeddings in (
                batch.slice(i, _DECODE_BATCH_SIZE)
                for i in range(0, len(batch), _DECODE_BATCH_SIZE)
            ):
                matches = []
                for rows, vectors in _matrices_by_dimension(embeddings):
                    if rotations.shape[1] != vectors.shape[1]:
                        rotations = code.rotations_for(vectors.shape[1])
                    matched_rows, matched_filters = code.filters_of(vectors, rotations)
                    matches.append(np.stack([rows[matched_rows], matched_filters]))
                row_idx, filter_ids = np.hstack(matches)
                yield to_list_array(
                    filter_ids[np.argsort(row_idx)],
                    np.bincount(row_idx, minlength=len(embeddings)),
                )

    return list_filters("embedding")


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    @arrow_udf("double")
    def cosine(left_vecs: pa.Array, right_vecs: pa.Array) -> pa.Array:
        similarities = np.empty(len(left_vecs))
        for (rows, left), (_, right) in zip(
            _matrices_by_dimension(left_vecs), _matrices_by_dimension(right_vecs)
        ):
            similarities[rows] = (normalize_rows(left) * normalize_rows(right)).sum(
                axis=1
            )
        return pa.array(similarities)

    return cosine(left_col, right_col)


def _assign_clusters(
    nodes: DataFrame, memberships: DataFrame, min_cosine: float
) -> DataFrame:
    """Label each node with the centre nodes of its `family` and `core` clusters, dropping the embeddings."""
    vectors = nodes.select("node", "embedding")
    candidates = look_up(
        top_candidate_leaders(memberships, 1).join(vectors, "node"),
        vectors.toDF("leader", "centre"),
        "leader",
    )
    scored = candidates.select(
        "node", "leader", _cosine_similarity("embedding", "centre").alias("cosine")
    )

    def select_centre(max_angle: float) -> Column:
        return when(
            col("cosine") >= math.cos(max_angle) + _ROUNDING_MARGIN, col("leader")
        ).otherwise(col("node"))

    threshold_angle = math.acos(min_cosine)
    centres = [
        select_centre(2 * threshold_angle).alias("family"),
        select_centre(threshold_angle / 2).alias("core"),
    ]
    return materialise(
        nodes.join(scored, "node", "left").select(
            "digest", "first_id", "copies", "node", *centres
        )
    )


def _build_tiles(
    nodes: DataFrame, memberships: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Build tiles that compare different families within each filter, and different cores within each family.

    Each family is treated as a bucket whose id is lower than every filter id. A dense cluster that shares many filters
    is therefore compared only once, or not at all if it is a single core.
    """
    filter_members = memberships.join(clusters, "node").select(
        "bucket", "node", col("family").alias("group")
    )
    members = materialise(
        filter_members.union(clusters.select(-1 - col("family"), "node", "core"))
    )
    node_attrs = nodes.select("node", "copies", "embedding", "filters").join(
        clusters.select("node", "core"), "node"
    )
    return tiles(members.withColumn("load", lit(1)), _BLOCK_VECTORS).join(
        node_attrs, "node"
    )


def _shares_earlier_filter(filters: pa.ListArray, bucket: int) -> np.ndarray:
    """Return a boolean mask of the pairs that share a filter with an id lower than `bucket`."""
    filter_ids = filters.flatten().to_numpy()
    row_idx = pc.list_parent_indices(filters).to_numpy()
    (col_idx, _), row_idx = (
        dense_ids(filter_ids[filter_ids < bucket]),
        row_idx[filter_ids < bucket],
    )
    is_shared = np.bincount(col_idx)[col_idx] > 1
    col_idx, num_cols = dense_ids(col_idx[is_shared])
    incidence = np.zeros((len(filters), num_cols), np.float32)
    incidence[row_idx[is_shared], col_idx] = 1
    return incidence @ incidence.T > 0


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Verify a tile's candidate pairs. Return a linked-vector count and connected core for each node with new links."""
    bucket, low_block, high_block = (tile[name][0].as_py() for name in TILE_KEYS)
    cores = tile["core"].to_numpy()
    adjacency = np.zeros((len(tile), len(tile)), bool)
    for rows, vectors in _matrices_by_dimension(tile["embedding"].combine_chunks()):
        unit_vectors = normalize_rows(vectors)
        adjacency[np.ix_(rows, rows)] = unit_vectors @ unit_vectors.T >= min_cosine
    adjacency &= cores[:, None] != cores
    adjacency &= tile_pair_mask(
        tile["group"].to_numpy(), tile["block"].to_numpy(), low_block, high_block
    )
    if adjacency.any():
        adjacency &= ~_shares_earlier_filter(tile["filters"].combine_chunks(), bucket)
    degrees = adjacency @ tile["copies"].to_numpy()
    targets = min_connected_groups(cores, adjacency.__getitem__)
    return pa.table(
        {"node": tile["node"], "links": degrees, "source": cores, "target": targets}
    ).filter(degrees > 0)


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    miss: float = 1e-4,
    crowding: float = 0.005,
) -> DataFrame:
    """Find near-duplicate vectors, returning `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`. There are no false
    positives. The false-negative rate is `miss` at the threshold, lower for closer pairs and zero for identical ones.
    `crowding` is the expected number of unrelated vectors per filter: lower values mean more filters per vector and
    fewer unnecessary comparisons.

    The component id is the minimum `vec_id` in the connected component, and the vector with that id is kept. Vectors
    that are null, empty or zero, or have a null or non-finite element, are never linked; nor are pairs with different
    dimensions. Each row counts as a vector even if its id is null or duplicated. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    if not (0 < min_cosine < 1 and 0 < miss < 1 and crowding > 0):
        raise ValueError(
            "The cosine and the chance of a miss must lie between 0 and 1, and crowding be positive."
        )
    hashed = vectors.select(
        "vec_id", "embedding", _hash_embedding(col("embedding")).alias("digest")
    )
    code = ProductCode.design(vectors.count(), min_cosine, miss, crowding)
    nodes = materialise(
        hashed.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .withColumn("filters", _assign_filters(code))
        .withColumn("node", monotonically_increasing_id())
    )
    memberships = shared_buckets(
        nodes.select(explode("filters").alias("bucket"), "node")
    )
    clusters = _assign_clusters(nodes, memberships, min_cosine)
    tiled = _build_tiles(nodes, memberships, clusters).groupBy(TILE_KEYS)
    schema = "node long, links long, source long, target long"
    verified = materialise(
        tiled.applyInArrow(lambda tile: _verify_tile(tile, min_cosine), schema)
    )

    intra_core_counts = clusters.groupBy("core").agg(
        (F.sum("copies") - 1).alias("within_core")
    )
    cross_core_counts = verified.groupBy("node").agg(
        F.sum("links").alias("across_cores")
    )
    link_counts = look_up(
        look_up(clusters, intra_core_counts, "core"), cross_core_counts, "node"
    ).withColumnRenamed("core", "group")
    components = with_component_id(
        merge_groups(link_counts, verified.select("source", "target"))
    )
    component_id = coalesce("component_id", "vec_id")
    return look_up(hashed.drop("embedding"), components, "digest").select(
        "vec_id",
        (coalesce("within_core", lit(0)) + coalesce("across_cores", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
