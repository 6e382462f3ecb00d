"""Check the generic operators against brute-force results on skewed random data (one key has about 1/3 of the rows)."""

from collections import defaultdict
from itertools import combinations
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, collect_list, desc, sort_array

from hourbook.operators.graphs import connected_components, page_rank
from hourbook.operators.intervals import overlapping_pairs
from hourbook.operators.joins import look_up, look_up_optional
from hourbook.operators.ordering import (
    exact_percentile,
    with_percentile_positions,
    with_prefix_sum,
)
from hourbook.operators.set_similarity import similar_sets
from hourbook.operators.spelling import find_spelling_corrections
from tests.support import assert_same_rows, settings


@pytest.fixture
def random() -> Random:
    return Random(7)


@pytest.fixture
def keyed_values(random) -> list[tuple]:
    return [
        (random.choice([0, 0, 0, 1, 2, 3, 4, None, None]), i, random.randint(-5, 30))
        for i in range(500)
    ]


@pytest.fixture
def keyed(spark, keyed_values):
    """Yield `keyed_values` as a DataFrame, with AQE coalescing disabled so that groups span multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.createDataFrame(keyed_values, "key int, at int, value int")


def test_prefix_sum(keyed, keyed_values):
    result_df = with_prefix_sum(keyed, ["key"], [desc("at")], col("value"), "before")

    expected = {
        pos: sum(
            value
            for other_key, other_pos, value in keyed_values
            if other_key == key and other_pos > pos
        )
        for key, pos, _ in keyed_values
    }
    assert dict(result_df.select("at", "before").collect()) == expected


def test_exact_percentiles(keyed, keyed_values):
    percents = (1, 50, 90, 100)
    positions_df = with_percentile_positions(
        keyed.groupBy("key", "value").count(), ["key"], ["value"], col("count")
    )
    result_df = positions_df.groupBy("key").agg(
        array(*(exact_percentile("value", percent) for percent in percents))
    )

    groups = {
        key: sorted(row[2] for row in keyed_values if row[0] == key)
        for key, _, _ in keyed_values
    }
    assert dict(result_df.collect()) == {
        key: [values[ceil(len(values) * percent / 100) - 1] for percent in percents]
        for key, values in groups.items()
    }


def test_lookups_match_plain_joins(keyed):
    counts_df = keyed.filter(~col("key").eqNullSafe(4)).groupBy("key").count()
    expected_df = keyed.join(counts_df, "key", "left")

    assert_same_rows(look_up(keyed, counts_df, "key"), expected_df)
    assert_same_rows(
        look_up(keyed, counts_df, "key", "left_anti", match_nulls=True),
        keyed.filter("key = 4"),
    )


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "-1"], ids=["broadcast", "shuffled"]
)
def test_salted_null_keys_never_match(spark, broadcast_limit):
    df = spark.createDataFrame(
        [
            (1, None),
            (1, None),
            (2, None),
            (None, None),
            (3, 1),
            (4, 2),
            (2, 9),
            (None, 2),
        ],
        "id bigint, key bigint",
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "key bigint, name string"
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_same_rows(
            look_up_optional(df, lookup_df, "key"), df.join(lookup_df, "key", "left")
        )


def test_overlapping_pairs(spark, random):
    starts = [random.randint(-3000, 3000) for _ in range(300)] + [0, 0, 8, 64]
    intervals = [
        (
            interval_id,
            random.choice([1, 1, 2, 3, 4, 5]),
            start,
            start + random.choice([1, 7, 8, 9, 64, 500, 2**40]),
        )
        for interval_id, start in enumerate(starts)
    ]
    pairs_df = overlapping_pairs(
        spark.createDataFrame(intervals, "id int, key int, start bigint, end bigint"),
        "key",
    )

    assert sorted(
        sorted(pair) for pair in pairs_df.select("earlier.id", "later.id").collect()
    ) == [
        [left[0], right[0]]
        for left, right in combinations(intervals, 2)
        if left[1] == right[1] and left[2] < right[3] and right[2] < left[3]
    ]


@pytest.mark.parametrize("percent", [30, 50, 100])
def test_similar_sets(spark, random, percent):
    sets = [{0, *random.sample(range(1, 14), random.randint(1, 9))} for _ in range(80)]
    sets += sets[:5]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    result_df = similar_sets(
        spark.createDataFrame(rows + rows[:40], "set_id int, member int"),
        percent,
        least_size=3,
    )

    assert sorted(
        (*sorted(row[:2]), row.shared, row.similarity) for row in result_df.collect()
    ) == [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 3
        and len(left & right) * 100 >= len(left | right) * percent
    ]


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_find_spelling_corrections(spark, random):
    names = [
        "".join(random.choices("ab📱1", k=random.randint(1, 5))) for _ in range(400)
    ]
    weights = {name: random.choice([1, 2, 10, 20, 200]) for name in names} | {
        "x" * 2000: 10,
        "x" * 1999 + "y": 1,
    }
    result_df = find_spelling_corrections(
        spark.createDataFrame(list(weights.items()), "name string, weight bigint"),
        dominance=10,
    )

    candidates = defaultdict(list)
    for name, other in combinations(sorted(weights, key=weights.get), 2):
        is_similar = name.count("1") == other.count("1") and is_one_edit_apart(
            name, other
        )
        if is_similar and weights[other] >= 10 * weights[name]:
            candidates[name].append((-weights[other], other))
    assert dict(result_df.select("name", "original").collect()) == {
        name: min(matches)[1] for name, matches in candidates.items()
    }


def test_connected_components(spark, random):
    chain = random.sample(range(1000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 2000) for leaf in range(2001, 2100)),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint")
    )

    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in members_df.collect()) == [
        [-2, -1],
        sorted(chain),
        list(range(2000, 2100)),
    ]


def test_page_rank_matches_exact_solution(spark, random):
    # Node 0 is a dangling hub (no outgoing edges), and nodes 30 to 32 form a closed cycle (a rank sink).
    edges = {
        (source, random.choice([0, random.randrange(31)])): random.randint(1, 9)
        for source in [*range(1, 30)] * 2
    }
    edges |= {(30, 31): 1, (31, 32): 1, (32, 30): 1}
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in edges.items()],
        ["source", "target", "weight"],
    )
    scores = dict(page_rank(edges_df, tolerance=1e-4).collect())

    adjacency = np.array(
        [
            [edges.get((source, target), 0) for source in range(33)]
            for target in range(33)
        ],
        float,
    )
    adjacency[:, 0] = 1
    expected = np.linalg.solve(
        np.eye(33) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(33, 0.15 / 33)
    )
    assert sum(abs(scores[node] - expected[node]) for node in range(33)) <= 1e-4
    assert sum(scores.values()) == pytest.approx(1)
