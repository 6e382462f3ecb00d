"""Test MinHash near-duplicate detection against brute-force comparison of full shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrame

from hourbook.llm import minhash
from hourbook.llm.buckets import TILE_KEYS, tile_pair_mask, tiles
from hourbook.llm.minhash import (
    drop_near_duplicates,
    find_near_duplicates,
    similarity_sketches,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_prose, table
from tests.llm.plainly import are_near_duplicates, brute_force_components, shingle_set

TEXT_SCHEMA = "doc_id long, text string"


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.mark.parametrize("size", [1, 4, 40, 4000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    n_pairs, n_shared = 60, 6 * size
    elements = np.random.default_rng(size).integers(
        0, 2**64, (n_pairs, n_shared + 2 * size), np.uint64
    )
    sets = np.concatenate([elements[:, size:], elements[:, :-size]])
    sketches = similarity_sketches(
        np.repeat(np.arange(len(sets)), sets.shape[1]), sets.ravel(), len(sets), 128
    )
    assert (
        max(
            sketches.max(),
            similarity_sketches(np.arange(n_pairs), elements[:, 0], n_pairs, 128).max(),
        )
        < 2**64 - 1
    )
    match_rates = (sketches[:n_pairs] == sketches[n_pairs : 2 * n_pairs]).mean(axis=1)
    assert abs(match_rates.mean() - 0.75) < 0.02 and match_rates.std() < 0.05


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_BLOCK_LOAD", 16)
    rng = random.Random(11)
    frequent_text = generate_prose(rng, 200)
    passage = generate_prose(rng, 80)
    long_text = generate_prose(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "A  b\nC d",
        "a b c",
        "é É İ ß 😀 漢字 \x00 end",
    ]
    texts += [frequent_text] * 40 + [
        edited(rng, frequent_text, rng.randint(1, 9)) for _ in range(120)
    ]
    texts += [
        f"{passage} {generate_prose(rng, rng.randint(10, 30))}" for _ in range(60)
    ]
    texts += [numbered_words("chain", 10 * n, 10 * n + 100) for n in range(20)]
    texts += [
        numbered_words(f"at{n}-", 0, stop) for n in range(20) for stop in (79, 104)
    ]
    texts += [
        numbered_words(f"below{n}-", 0, stop) for n in range(20) for stop in (78, 104)
    ]
    texts += [
        long_text,
        edited(rng, long_text, 300),
        long_text[:50_000] + generate_prose(rng, 30_000),
    ]
    rng.shuffle(texts)

    shingle_sets = list(map(shingle_set, texts))
    component_ids = brute_force_components(
        range(len(shingle_sets)),
        lambda a, b: are_near_duplicates(shingle_sets[a], shingle_sets[b]),
    )
    result = find_near_duplicates(table(spark, TEXT_SCHEMA, enumerate(texts)))
    assert sorted(
        map(
            tuple,
            result.select("doc_id", "n_shingles", "component_id", "kept").collect(),
        )
    ) == [
        (n, len(shingles), component_ids[n], component_ids[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def test_shared_passage_does_not_inflate_candidate_pairs(spark, monkeypatch):
    tile_row_counts = []

    def tiles_spy(members: DataFrame, block_load: int) -> DataFrame:
        tile_row_counts.append(tiles(members, block_load).count())
        return tiles(members, block_load)

    monkeypatch.setattr(minhash, "_BLOCK_LOAD", 16)
    monkeypatch.setattr(minhash, "tiles", tiles_spy)
    # Two texts that share 96 shingles are near duplicates if they have at most 32 unshared shingles in total.
    suffix_lengths = [10, *[16, 22, 23, 30, 40] * 80]
    texts = [
        f"{numbered_words('passage', 0, 100)} {numbered_words(f'own{n}-', 0, n_words)}"
        for n, n_words in enumerate(suffix_lengths)
    ]
    result = sorted(
        find_near_duplicates(table(spark, TEXT_SCHEMA, enumerate(texts))).collect()
    )
    assert [row.component_id for row in result] == [
        0 if n_words <= 22 else n for n, n_words in enumerate(suffix_lengths)
    ]
    assert sum(tile_row_counts) < 3 * len(texts)


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (None, "a b"),
        (None, "alone"),
        (3, None),
        (4, None),
        (2, "other"),
    ]
    docs = table(
        spark,
        f"{TEXT_SCHEMA}, row int, row_id int, kept int, digest int",
        [(*row, 5, 6, 7, 8) for row in rows],
    )
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(
        (*row, 5, 6, 7, 8)
        for row in [(1, "a b"), (None, "alone"), (3, None), (4, None), (2, "other")]
    )
    assert find_near_duplicates(docs.limit(0)).collect() == []


def test_keeps_one_row_per_component_when_ids_are_equal_or_null(spark):
    ids = {"same": 1, "none": None}
    rows = [
        (doc_id, numbered_words(prefix, 0, n_words))
        for prefix, doc_id in ids.items()
        for n_words in (100, 101, 102)
    ]
    deduplicated = drop_near_duplicates(table(spark, TEXT_SCHEMA, rows)).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(ids.values()) and set(
        map(tuple, deduplicated)
    ) <= set(rows)


def test_tiles_are_bounded_and_cover_each_cross_group_pair_once(spark):
    hot_bucket = [(1, node, 0 if node < 300 else node, 1) for node in range(325)]
    members = [
        *hot_bucket,
        *((2, node, 0, 1) for node in range(300)),
        (3, 1, 1, 1),
        (3, 2, 2, 1),
        (4, 1, 1, 1),
    ]
    tile_rows = tiles(
        table(spark, "bucket long, node long, group long, load int", members), 10
    ).toPandas()
    pair_counts = Counter()
    for (bucket, low, high), tile in tile_rows.groupby(TILE_KEYS):
        nodes, groups, blocks = tile[["node", "group", "block"]].to_numpy().T
        pair_mask = tile_pair_mask(groups, blocks, low, high)
        pair_counts.update(
            (bucket, nodes[a], nodes[b])
            for a, b in zip(*np.nonzero(pair_mask))
            if nodes[a] < nodes[b]
        )
        assert len(tile) <= 40
    assert pair_counts == Counter(
        (a[0], a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and a[2] != b[2]
    )
    assert len(tile_rows) < 6 * len(hot_bucket)
