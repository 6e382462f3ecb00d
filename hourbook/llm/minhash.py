"""Near-duplicate document detection using fast similarity sketching, LSH banding and exact verification.

1. Sketch every full text in one pass. Documents with identical shingle sets are collapsed into one node.
2. Bucket nodes whose sketches match in a band. The smallest node in each bucket is its leader.
3. Verify each node against its top two candidate leaders, which resolves large near-duplicate groups in linear time.
4. Screen by sketch, then verify, nodes that share a bucket but are still in different groups. In buckets skewed by a
   common passage, first prune nodes with too many exclusive shingles to reach the threshold.
5. Compute connected components from the verified links.

Verification compares the shingles of the full texts word by word, so there are no false positive links.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    struct,
    substring,
    xxhash64,
    zeroifnull,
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
from hourbook.llm.corpus import ROW_KEY, join_decisions, row_key
from hourbook.llm.texts import (
    Shingles,
    apply_text_udf,
    count_distinct_pairs,
    sanitize_utf8,
    splitmix64,
    split_words,
)
from hourbook.operators.graphs import contract, relabel
from hourbook.operators.joins import look_up, never_broadcast
from hourbook.operators.lineage import materialise

_EMPTY_BIN = np.uint64(2**64 - 1)
_ROUND_BITS = 16
_BAND_BITS = 8
_SCREENING_MISS_RATE = 1e-6
# A text's load is its size in 8 KB units, rounded up, so a two-block tile is capped at about 512 texts or 4 MB.
_BYTES_PER_LOAD = 8192
_BLOCK_LOAD = 256


def similarity_sketches(
    set_indices: np.ndarray, elements: np.ndarray, n_sets: int, n_bins: int
) -> np.ndarray:
    """Compute the fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) of each set of 64-bit `elements`.

    Each round uses a new hash to map every element to a bin and a value, and each bin keeps its minimum. Values from
    earlier rounds are always smaller. A set is finished once no bin is empty, which takes one round for a large set.
    Round `n_bins + b` maps every element to bin b, so all bins fill even for a singleton. Two sketches match in each
    bin with probability equal to the Jaccard similarity, and the number of matching bins obeys Chernoff bounds.
    """
    sketches = np.full((n_sets, n_bins), _EMPTY_BIN)
    seeds = splitmix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    unfinished = np.bincount(set_indices, minlength=n_sets) > 0
    for round_idx, seed in enumerate(seeds):
        if not len(elements):
            break
        hashes = splitmix64(elements ^ seed)
        bin_indices = (
            ((hashes & 0xFFFF) * n_bins >> 16).astype(np.int64)
            if round_idx < n_bins
            else round_idx - n_bins
        )
        values = np.uint64(round_idx << 64 - _ROUND_BITS) | hashes >> _ROUND_BITS
        np.minimum.at(sketches.reshape(-1), set_indices * n_bins + bin_indices, values)
        unfinished[unfinished] = sketches[unfinished].max(axis=1) == _EMPTY_BIN
        is_active = unfinished[set_indices]
        set_indices = set_indices[is_active]
        elements = elements[is_active]
    return sketches


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: Jaccard similarity of at least `percent`% over shingles of `shingle_words` words.

    A pair with similarity s matches in no band with probability about (1 - s ** band_width) ** bands. This is 5 in a
    million at the default threshold and drops quickly above it. A lower threshold needs more or narrower bands.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_width: int = 4

    def __post_init__(self):
        if not (
            min(self.shingle_words, self.band_width) >= 1
            and 1 <= self.percent <= 100
            and 1 <= self.bands <= 256
        ):
            raise ValueError(
                "Sizes must be positive, the percentage at most 100 and the bands at most 256."
            )

    @property
    def bins(self) -> int:
        """The number of bins in a sketch."""
        return self.bands * self.band_width

    def _shingles(self, texts: pa.Array) -> Shingles:
        return Shingles(split_words(pc.ascii_lower(texts)), self.shingle_words)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        shingles = self._shingles(texts)
        by_text = np.split(
            shingles.hashes(),
            np.searchsorted(shingles.owners, np.arange(1, len(texts))),
        )
        return [
            np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
            for hashes in map(np.sort, by_text)
        ]

    def sketch(self, texts: pa.Array) -> dict[str, list]:
        """Return the size, 128-bit digest and sketch (truncated to 16 bits per bin) of each text's shingle set."""
        sets = self.sets(texts)
        sizes = [len(hashes) for hashes in sets]
        set_indices = np.repeat(np.arange(len(sets)), sizes)
        sketches = similarity_sketches(
            set_indices, np.concatenate(sets), len(sets), self.bins
        ).astype(np.uint16)
        return {
            "n_shingles": sizes,
            "digest": [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ],
            "sketch": [sketch.tobytes() for sketch in sketches],
        }

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the tile members whose sketch is similar enough to another's to warrant exact verification.

        A pair counts only in its first matching band. The margin is the Hoeffding bound for `_SCREENING_MISS_RATE`.
        """
        bucket, low_block, high_block = (tile[name][0].as_py() for name in TILE_KEYS)
        sketches = np.frombuffer(
            b"".join(tile["sketch"].to_pylist()), np.uint16
        ).reshape(len(tile), self.bins)
        min_matches = self.bins * self.percent / 100 - math.sqrt(
            self.bins * math.log(1 / _SCREENING_MISS_RATE) / 2
        )
        pair_mask = np.triu(
            tile_pair_mask(
                tile["group"].to_numpy(),
                tile["block"].to_numpy(),
                low_block,
                high_block,
            )
        )
        is_candidate = np.zeros(len(tile), bool)
        for member in np.flatnonzero(pair_mask.any(axis=1)):
            others = np.flatnonzero(pair_mask[member])
            bin_matches = sketches[others] == sketches[member]
            is_similar = np.count_nonzero(bin_matches, axis=1) >= min_matches
            first_band = (
                bin_matches[is_similar]
                .reshape(-1, self.bands, self.band_width)
                .all(axis=2)
                .argmax(axis=1)
            )
            candidates = others[is_similar][first_band == bucket % 2**_BAND_BITS]
            is_candidate[candidates] = True
            is_candidate[member] |= len(candidates) > 0
        return tile.select([*TILE_KEYS, "node", "group"]).filter(is_candidate)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return a minimal set of links between groups that connects a tile's near duplicates, using exact Jaccard."""
        shingles = self._shingles(tile["text"].combine_chunks())
        shingle_ids, n_distinct = shingles.exact_ids()
        text_indices, shingle_ids, _ = count_distinct_pairs(
            shingles.owners, shingle_ids
        )
        sizes = np.bincount(text_indices, minlength=len(tile))
        starts = np.cumsum(sizes) - sizes

        def near_duplicate_mask(member: int) -> np.ndarray:
            has_shingle = np.zeros(n_distinct, np.int32)
            has_shingle[
                shingle_ids[starts[member] : starts[member] + sizes[member]]
            ] = 1
            intersection = np.add.reduceat(
                has_shingle[shingle_ids], starts, dtype=np.int32
            ).astype(np.int64)
            return 100 * intersection >= self.percent * (
                sizes + sizes[member] - intersection
            )

        groups = tile["group"].to_numpy()
        min_groups = min_connected_groups(groups, near_duplicate_mask)
        return pa.table({"source": groups, "target": min_groups}).filter(
            groups != min_groups
        )


def _band_memberships(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    band_bytes = 2 * similarity.band_width
    banded = nodes.select(
        "node",
        "load",
        "sketch",
        explode(lit(list(range(similarity.bands)))).alias("band"),
    )
    band_hash = xxhash64(substring("sketch", col("band") * band_bytes + 1, band_bytes))
    return banded.select(
        shiftleft(band_hash, _BAND_BITS).bitwiseOR(col("band")).alias("bucket"),
        "node",
        "load",
    )


def _verified_links(
    tiled: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    with_text = tiled.select(*TILE_KEYS, "node", "group").join(
        never_broadcast(texts), "node"
    )
    return with_text.groupBy(TILE_KEYS).applyInArrow(
        lambda tile: similarity.verify(tile), "source long, target long"
    )


def _build_leader_tiles(memberships: DataFrame) -> DataFrame:
    """Build tiles of one leader and one block of its followers, with every node in its own group."""
    followers = materialise(top_candidate_leaders(memberships, 2)).select(
        "leader", "node", "load", lit(1)
    )
    leaders = (
        followers.select("leader").distinct().select("leader", "leader", lit(1), lit(0))
    )
    members = followers.union(leaders).toDF("bucket", "node", "load", "group")
    return tiles(members, _BLOCK_LOAD).withColumn("group", col("node"))


def _count_exclusive_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """For each `group`, count the shingles that occur in all of its nodes and in no other group in `nodes`."""

    def hash_shingles(chunk: pa.Array) -> dict[str, list]:
        return {
            "shingles": [hashes.view(np.int64) for hashes in similarity.sets(chunk)]
        }

    shingle = explode_outer(
        apply_text_udf("text", hash_shingles, "shingles array<long>")["shingles"]
    )
    exclusive_counts = (
        nodes.join(never_broadcast(texts), "node")
        .select("group", shingle.alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("group").alias("group"),
            F.max("group").alias("last_group"),
            count("*").alias("count"),
        )
        .filter(col("group") == col("last_group"))
        .groupBy("group", "count")
        .agg(count("*").alias("unshared"))
    )
    return materialise(
        exclusive_counts.join(nodes.groupBy("group").count(), ["group", "count"]).drop(
            "count"
        )
    )


def _filter_unresolved_members(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return members of multi-group buckets, pruning nodes in oversized buckets that cannot match another group.

    A pruned node would miss the threshold even if the bucket's smallest node had all of its non-exclusive shingles.
    """
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("mixed"),
        (F.sum("load") > _BLOCK_LOAD).alias("crowded"),
        F.min("n_shingles").alias("smallest"),
    )
    members = materialise(
        look_up(members, bucket_stats.filter("mixed"), "bucket", "inner")
    )
    oversized_bucket_nodes = members.filter("crowded").select("node", "group")
    size = col("n_shingles")
    if oversized_bucket_nodes.isEmpty():
        return members
    max_overlap = size - zeroifnull("unshared")
    can_match = 100 * max_overlap >= similarity.percent * (
        size + col("smallest") - max_overlap
    )
    with_counts = look_up(
        members,
        _count_exclusive_shingles(oversized_bucket_nodes.distinct(), texts, similarity),
        "group",
    )
    return with_counts.filter(can_match | ~col("crowded"))


def _screened_tiles(
    members: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    sketched = tiles(members, _BLOCK_LOAD).join(
        never_broadcast(nodes.select("node", "sketch")), "node"
    )
    schema = sketched.select(*TILE_KEYS, "node", "group").schema
    return sketched.groupBy(TILE_KEYS).applyInArrow(
        lambda tile: similarity.screen(tile), schema
    )


def _sketch_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    sketch = apply_text_udf(
        "text", similarity.sketch, "n_shingles long, digest binary, sketch binary"
    )
    load = least(ceil(octet_length("text") / _BYTES_PER_LOAD), lit(_BLOCK_LOAD)).cast(
        "int"
    )
    sketched = docs.select(
        "doc_id", *row_key(), load.alias("load"), sketch.alias("set")
    )
    return materialise(sketched.select("*", "set.*").drop("set"))


def _build_nodes(sketched: DataFrame) -> DataFrame:
    """Deduplicate by shingle set, keeping one document each. Smaller sets get lower node ids and so lead buckets."""
    return materialise(
        sketched.filter(col("digest").isNotNull())
        .groupBy("n_shingles", "digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(struct(*ROW_KEY, "load", "sketch")).alias("first"),
        )
        .orderBy("n_shingles", "digest")
        .select(
            "digest",
            "n_shingles",
            "first_id",
            "first.*",
            monotonically_increasing_id().alias("node"),
        )
    )


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the text of each node that shares a bucket with another."""
    candidates = nodes.select("node", *ROW_KEY).join(
        memberships.select("node").distinct(), "node", "left_semi"
    )
    with_text = join_decisions(
        docs.select("doc_id", "text"), candidates, "inner"
    ).dropDuplicates(ROW_KEY)
    return materialise(
        with_text.select("node", sanitize_utf8("row.text").alias("text"))
    )


def _cluster_nodes(
    docs: DataFrame, sketched: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each distinct shingle set with the key of its first document and its connected component (`group`)."""
    nodes = _build_nodes(sketched)
    memberships = shared_buckets(_band_memberships(nodes, similarity))
    texts = _get_candidate_texts(docs, nodes, memberships)

    merged, unmerged = contract(
        materialise(
            _verified_links(_build_leader_tiles(memberships), texts, similarity)
        )
    )
    singletons = nodes.select(
        "digest", "first_id", *ROW_KEY, "n_shingles", "node", col("node").alias("group")
    )
    groups = materialise(relabel(singletons, "group", merged))
    members = memberships.drop("leader").join(
        groups.select("node", "group", "n_shingles"), "node"
    )
    candidates = _screened_tiles(
        _filter_unresolved_members(members, texts, similarity), nodes, similarity
    )
    return merge_groups(
        groups, unmerged.union(_verified_links(candidates, texts, similarity))
    )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) with its key, `n_shingles`, `component_id` and `kept` flag.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle. A null text or one without words has no shingles and is never linked. The component id is the
    minimum `doc_id` in the connected component, and the document with that id is kept. Rows with a null or duplicate id
    are linked by text as usual; a component with only null ids has a null id. Other columns are ignored. Empty input
    returns an empty result.
    """
    sketched = _sketch_documents(docs, similarity)
    groups = _cluster_nodes(docs, sketched, similarity)
    joined = look_up(
        sketched, with_component_id(groups).select("digest", "component_id"), "digest"
    )
    component_id = coalesce("component_id", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return joined.select(
        "doc_id",
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component: the one with the lowest `doc_id`, with all columns.

    Null ids sort last, and ties are broken by a hash of the text. Texts without words are never linked and are kept,
    but are still deduplicated on id and text. Empty input returns an empty result.
    """
    sketched = _sketch_documents(docs, similarity)
    min_keys = (
        _cluster_nodes(docs, sketched, similarity)
        .groupBy("group")
        .agg(F.min(struct(*ROW_KEY)).alias("first"))
    )
    keys_to_keep = min_keys.select("first.*").union(
        sketched.filter(col("digest").isNull()).select(ROW_KEY)
    )
    return (
        join_decisions(docs, keys_to_keep, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )
