"""Test that text statistics are exact and outlier detection is robust to masking."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hourbook.llm.mcd import with_robust_distance
from hourbook.llm.quality_rules import evaluate_document_quality, filter_by_quality
from hourbook.llm.text_statistics import byte_counts, text_statistics
from hourbook.llm.texts import split_words
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_prose,
    table,
)
from tests.llm.plainly import COUNT_COLUMNS, plain_counts

REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a b ", "a ", "é#", "\n", "\r", "\u00a0"]), max_size=40
).map("".join)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(REPETITIVE_TEXTS, min_size=2))
def test_statistics_match_reference_counts(texts):
    sliced = pa.array(texts)[1:]
    actual = text_statistics(sliced, split_words(sliced), byte_counts(sliced))
    assert list(zip(*(actual[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts[1:])
    )


def test_robust_distance_resists_masking_by_large_outlier_cluster(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[2500.0, 2200.0], [2200.0, 2500.0]])
    inliers = rng.multivariate_normal([0, 0], covariance, 2100)
    outliers = rng.normal([120, -120], 5, (900, 2))
    points = np.concatenate([inliers, outliers])
    shifts = {"x": 0, None: 5000}
    rows = [
        (n, "a", source, *(point + shift))
        for source, shift in shifts.items()
        for n, point in enumerate(points)
    ]
    vectors = table(
        spark,
        "n int, lang string, source string, u double, v double, x int, distance int",
        rows,
    )
    result = with_robust_distance(
        vectors, ["lang", "source"], [col("u"), col("v")], min_size=20
    )

    def mahalanobis_distances(centre: np.ndarray, cov: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.einsum(
                "ni,ij,nj->n", points - centre, np.linalg.inv(cov), points - centre
            )
        )

    assert (
        mahalanobis_distances(points.mean(axis=0), np.cov(points.T))[
            len(inliers) :
        ].max()
        < 3
    )
    for actual in np.reshape(
        [row.distance for row in result.orderBy("source", "n").collect()], (2, -1)
    ):
        assert np.allclose(
            actual, mahalanobis_distances(np.zeros(2), covariance), rtol=0.12, atol=0.1
        )


def test_rejects_low_quality_text_and_keeps_text_typical_of_its_source(spark):
    rng = random.Random(2)

    def make_text(language: str = "en") -> str:
        return generate_prose(
            rng, 40 + int(rng.lognormvariate(4.5, 1)), SYLLABLES[language]
        )

    # The low-quality texts are synthetic. Pipe-separated words are valid only in the source that always uses them.
    valid_docs = [
        (make_text(lang), lang, source)
        for lang in ("en", "ru")
        for source in ("web", None)
        for _ in range(40)
    ]
    valid_docs += [(make_text().replace(" ", " | "), "en", "tables") for _ in range(30)]
    valid_docs += [
        (make_text(), "en", "tiny"),
        (generate_prose(rng, 12), "en", "web"),
        (generate_prose(rng, 30_000), "en", "web"),
    ]
    valid_docs += [(make_text().upper(), None, None)]
    invalid_docs = [
        (make_text().replace(" ", " | "), "en", "web"),
        (make_text().upper(), "en", None),
        (make_text().upper(), "en", "tiny"),
    ]
    invalid_docs += [(make_text().replace(" ", "$$$ "), "ru", "web")] * 200 + [
        (text, "en", "web") for text in EDGE_CASE_TEXTS
    ]
    invalid_docs += [("again and " * 20 + make_text()[:200], "en", "web")]
    invalid_docs += [
        (" ".join(f"{word} {word}" for word in make_text().split()), "en", "web")
    ]
    rows = [(n, *row) for n, row in enumerate(valid_docs + invalid_docs)]

    result = sorted(
        evaluate_document_quality(table(spark, DOCUMENT_SCHEMA, rows)).collect()
    )
    assert [row.kept for row in result] == [True] * len(valid_docs) + [False] * len(
        invalid_docs
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in result] == [
        plain_counts(row[1]) for row in rows
    ]
    assert sum(row.base_failed for row in result) == len(EDGE_CASE_TEXTS) + 1
    assert [row.doc_id for row in result if row.distance is None] == [
        len(valid_docs) - 1
    ]


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    valid_text = generate_prose(random.Random(3), 50)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (1, "short"),
        (None, valid_text),
        (None, None),
    ]
    schema = f"{DOCUMENT_SCHEMA}, kept int, n_words int, row int"
    docs = table(spark, schema, [(*row, "en", "web", 0, 1, 2, 3) for row in rows])
    assert Counter(map(tuple, filter_by_quality(docs).collect())) == Counter(
        (doc_id, valid_text, "en", "web", 0, 1, 2, 3) for doc_id in (1, 1, None)
    )
    assert evaluate_document_quality(docs.limit(0)).collect() == []
