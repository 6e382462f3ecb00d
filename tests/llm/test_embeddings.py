"""Tests that vector similarity search matches a brute-force comparison of all pairs."""

import math
from functools import reduce

import numpy as np
import pytest

from hourbook.llm import embeddings
from hourbook.llm.embeddings import find_similar_vectors
from hourbook.llm.product_codes import ProductCode, normalize_rows
from tests.llm.made_up import table
from tests.llm.plainly import brute_force_components
from tests.support import lines


def vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float | np.ndarray
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_exactly_the_matching_filters():
    code = ProductCode.design(1500, 0.95, miss=1e-4, crowding=0.005)
    unit_vectors = normalize_rows(
        np.random.default_rng(1).normal(size=(300, code.width))
    )
    dot_products = np.einsum(
        "nbw,bcw->nbc", unit_vectors.reshape(300, 3, -1), code.codewords
    )
    expected = {
        (row, filter_id)
        for row, block_products in enumerate(dot_products)
        for filter_id in np.flatnonzero(
            reduce(np.add.outer, block_products) >= code.height
        )
    }
    assert (
        set(zip(*code.list_decode(unit_vectors))) == expected
        and 150 < len(expected) < 600
    )


@pytest.mark.parametrize(
    ("corpus", "dimension"), [(10**4, 64), (5 * 10**6, 64), (10**5, 384), (10**4, 16)]
)
def test_recall_at_threshold_across_corpus_sizes_and_dimensions(corpus, dimension):
    code = ProductCode.design(corpus, 0.95, miss=1e-4, crowding=0.005)
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(1000, dimension)))
    vector_sets = (base_vectors, vectors_at_cosine(rng, base_vectors, 0.95))
    filter_matches = [
        set(zip(*code.filters_of(vectors, code.rotations_for(dimension))))
        for vectors in vector_sets
    ]
    assert len({row for row, _ in filter_matches[0] & filter_matches[1]}) >= 998
    assert len(filter_matches[0]) < 200 * len(base_vectors)


def test_matches_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_BLOCK_VECTORS", 32)
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(200, 64)))
    angles = np.arange(15)[:, None] * 0.25
    vector_sets = [
        base_vectors * rng.uniform(0.1, 10, (200, 1)),
        vectors_at_cosine(rng, base_vectors[:40], 0.9501),
        vectors_at_cosine(rng, base_vectors[40:80], 0.9499),
        vectors_at_cosine(rng, base_vectors[[80] * 200], 0.998),
        vectors_at_cosine(
            rng, base_vectors[[80] * 40], rng.uniform(0.93, 0.99, (40, 1))
        ),
        vectors_at_cosine(rng, base_vectors[[81] * 60], 0.975),
        base_vectors[[0] * 30],
        np.cos(angles) * base_vectors[82]
        + np.sin(angles) * vectors_at_cosine(rng, base_vectors[[82]], 0.0),
    ]
    vectors = rng.permutation(np.concatenate(vector_sets)).astype(np.float32)
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = brute_force_components(
        range(len(unit_vectors)), lambda a, b: adjacency[a, b]
    )
    result = find_similar_vectors(
        table(spark, "vec_id long, embedding array<float>", enumerate(vectors.tolist()))
    )
    assert sorted(map(tuple, result.collect())) == [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(len(unit_vectors))
    ]


def test_handles_edge_case_vectors_ids_and_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2, 10), (1, [1.0, 2.0]), (1, [1.0, 2.0])]
    rows += [(2, [1e200, 2e200]), (None, [1e-200, 2e-200])]
    rows += [
        (3, [1.0, 2.0, 0.0]),
        (4, [-1.0, -2.0]),
        (5, [1.0] * 1500),
        (6, [2.0] * 1500),
        (7, [3.0]),
        (8, [4.0]),
    ]
    vectors = table(
        spark,
        "vec_id long, embedding array<double>, digest int, kept int, node int",
        rows,
    )
    assert lines(find_similar_vectors(vectors)) == sorted(
        [
            *(f"{n} | 0 | {n} | True" for n in (3, 4, *range(10, 22))),
            *["1 | 3 | 1 | True"] * 2,
            "2 | 3 | 1 | False",
            "- | 3 | 1 | False",
            "5 | 1 | 5 | True",
            "6 | 1 | 5 | False",
            "7 | 1 | 7 | True",
            "8 | 1 | 7 | False",
        ]
    )
    assert find_similar_vectors(vectors.limit(0)).collect() == []
