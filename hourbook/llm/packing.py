"""Length-bucketed sequence batching, with bucket boundaries chosen to minimize padding."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hourbook.operators.joins import never_broadcast
from hourbook.operators.lineage import materialise
from hourbook.operators.ordering import with_rank


def word_count(text: Column | str = "text") -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the upper bounds of at most `buckets` buckets that minimize padding for `histogram` (length: count).

    Uses dynamic programming: `cost[k, j]` is the minimum padded size of the j shortest lengths in k buckets, found by
    minimizing `cost[k - 1, i]` plus one bucket for lengths i to j over all i. Ties go to the lower boundary.
    """
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    cost = np.full((buckets + 1, len(lengths) + 1), 2**62, np.int64)
    cost[0, 0] = 0
    best_start = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        best_start[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = best_start[bucket, end]
    return boundaries[::-1]


def _validate_sizes(max_length: int, buckets: int, token_budget: int) -> None:
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "There must be a bucket, and the token budget must hold a sequence of the greatest length."
        )


def _split_into_sequences(
    docs: DataFrame, length: Column, max_length: int, *passthrough_cols: str
) -> DataFrame:
    """Split each document into sequences of at most `max_length` tokens. `serial` is unique even for duplicate rows."""
    with_length = docs.select(
        "doc_id",
        *passthrough_cols,
        greatest(length.cast("long"), lit(0)).alias("length"),
    )
    last_piece = greatest(ceil(col("length") / max_length) - 1, lit(0))
    first_token = col("piece") * max_length
    return with_length.select(
        "*", explode(sequence(lit(0), last_piece)).alias("piece")
    ).select(
        "doc_id",
        *passthrough_cols,
        "piece",
        first_token.alias("first_token"),
        least(col("length") - first_token, lit(max_length)).alias("n_tokens"),
        monotonically_increasing_id().alias("serial"),
    )


def _assign_batch_slots(
    sequences: DataFrame, buckets: int, token_budget: int, seed: int
) -> DataFrame:
    """Return non-empty sequences with `bucket`, `padded_length`, `batch_id` and `slot`. Expects materialised input."""
    non_empty = sequences.filter(col("n_tokens") > 0)
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, buckets)

    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // np.array(boundaries, np.int64)
    n_batches = -(-bucket_sizes // batch_sizes)

    def bucket_value(values: np.ndarray) -> Column:
        return get(lit(values.tolist()).cast("array<long>"), "bucket")

    bucket = sum(
        ((col("n_tokens") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    sort_keys = [
        xxhash64(lit(seed), "doc_id", "piece"),
        "doc_id",
        "piece",
        "n_tokens",
        "serial",
    ]
    position = col("rank") - 1
    return with_rank(
        non_empty.withColumn("bucket", bucket), ["bucket"], sort_keys
    ).withColumns(
        {
            "padded_length": bucket_value(np.array(boundaries)),
            "batch_id": bucket_value(np.cumsum(n_batches) - n_batches)
            + floor(position / bucket_value(batch_sizes)),
            "slot": position % bucket_value(batch_sizes),
        }
    )


def plan_batches(
    docs: DataFrame,
    length: Column | None = None,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of every document to a batch whose padded size is at most `token_budget`.

    `length` is a document's token count, such as `F.size("ids")` after encoding, and defaults to its word count. A
    document longer than `max_length` is split into several sequences, so nothing is truncated and the length histogram
    has at most `max_length` rows. Each bucket is randomly ordered by `seed` and ranked across multiple tasks, and only
    its last batch may be partial.

    Returns one row per sequence: `doc_id`, `piece`, its span (`first_token`, `n_tokens`), `bucket`, the bucket's
    `padded_length`, `batch_id` and `slot` within the batch. All indices are zero-based. A document with null or empty
    text, or a null or negative length, gets one row with no tokens, bucket or batch. Duplicate rows and null ids are
    packed as usual, and other columns are ignored. Empty input returns an empty result.
    """
    _validate_sizes(max_length, buckets, token_budget)
    sequences = materialise(
        _split_into_sequences(
            docs, word_count() if length is None else length, max_length
        )
    )
    assigned = _assign_batch_slots(sequences, buckets, token_budget, seed)
    return assigned.unionByName(
        sequences.filter(col("n_tokens") == 0), allowMissingColumns=True
    ).select(
        "doc_id",
        "piece",
        "first_token",
        "n_tokens",
        "bucket",
        "padded_length",
        "batch_id",
        "slot",
    )


def pack_batches(
    docs: DataFrame,
    pad_id: int,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Build padded training batches from documents with token `ids`, using the same assignment as `plan_batches`.

    Returns one row per batch: `batch_id`, `bucket`, `padded_length`, the `input_ids` matrix (one row per slot,
    right-padded with `pad_id`), and the per-slot `doc_ids`, `first_tokens` and unpadded `lengths`. Slots are assigned
    from lengths alone, and no aggregation group exceeds `token_budget` tokens. Documents with null or empty `ids` are
    omitted; all other edge cases behave as in `plan_batches`.
    """
    _validate_sizes(max_length, buckets, token_budget)
    piece_ids = F.slice(
        "ids", col("first_token").cast("int") + 1, col("n_tokens").cast("int")
    )
    sequences = materialise(
        _split_into_sequences(docs, size("ids"), max_length, "ids").withColumn(
            "ids", piece_ids
        )
    )
    assigned = _assign_batch_slots(sequences.drop("ids"), buckets, token_budget, seed)
    padding = array_repeat(
        lit(pad_id), (col("padded_length") - col("n_tokens")).cast("int")
    )
    slot = struct(
        "slot", "doc_id", "first_token", "n_tokens", concat("ids", padding).alias("ids")
    )
    batch_keys = ["batch_id", "bucket", "padded_length"]
    return (
        assigned.join(never_broadcast(sequences.select("serial", "ids")), "serial")
        .groupBy(batch_keys)
        .agg(sort_array(collect_list(slot)).alias("slots"))
        .select(
            *batch_keys,
            col("slots.ids").alias("input_ids"),
            col("slots.doc_id").alias("doc_ids"),
            col("slots.first_token").alias("first_tokens"),
            col("slots.n_tokens").alias("lengths"),
        )
    )
