"""Test pairwise preference ranking on held-out documents and quantile thresholding."""

import random

import numpy as np
import pytest

from hourbook.llm.ranking import (
    best_drop_share,
    apply_quantile_threshold,
    fit_ranker,
    preference_pairs,
    with_strength,
)
from hourbook.operators.lineage import materialise
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_prose, table
from tests.support import lines

TEXTS = "doc_id long, text string"
LABELS = "doc_id long, quality int"

# Synthetic text corruptions. The last one changes only the vocabulary and preserves the formatting.
SPAM_WORDS = ["win", "cash", "now"]
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:2] * 40),
    lambda text: " ".join(
        SPAM_WORDS[n % 3] if n % 4 == 1 else word
        for n, word in enumerate(text.split(" "))
    ),
]


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    quality = [int(rng.random() < 0.7) for _ in range(600)]
    texts = [
        (str if label else rng.choice(TEXT_CORRUPTIONS))(
            generate_prose(rng, rng.randint(40, 300))
        )
        for label in quality
    ]
    docs = table(spark, TEXTS, enumerate(texts))
    mislabelled_ids = set(range(0, 400, 50))
    labels = table(
        spark,
        LABELS,
        [(n, label ^ (n in mislabelled_ids)) for n, label in enumerate(quality[:400])],
    )
    scored = materialise(
        with_strength(docs, fit_ranker(preference_pairs(docs, labels)))
    )
    held_out = (
        apply_quantile_threshold(scored, best_drop_share(scored, labels))
        .filter("doc_id >= 400")
        .collect()
    )
    assert np.mean([row.kept == quality[row.doc_id] for row in held_out]) >= 0.97


def test_strength_difference_equals_preference_log_odds(spark):
    first = "plain and simple words."
    second = "$$$ 1234 $$$ 1234"
    pairs = table(
        spark,
        "better string, worse string",
        [(first, second)] * 3 + [(second, first), (None, "")],
    )
    docs = table(spark, TEXTS, enumerate([first, second]))
    first_strength, second_strength = (
        row.strength for row in sorted(with_strength(docs, fit_ranker(pairs)).collect())
    )
    assert first_strength - second_strength == pytest.approx(np.log(3), abs=0.02)


def test_pairs_are_bounded_and_exclude_conflicting_or_invalid_labels(spark):
    docs = table(
        spark,
        f"{TEXTS}, quality int, rank int",
        [(n, f"{n % 2}-{n}") for n in [*range(100), 1, 1]],
    )
    labels = table(spark, LABELS, [(n, n % 2) for n in range(300)])
    pairs = preference_pairs(docs, labels, examples_per_label=10, partners=3).collect()
    assert len(set(pairs)) == len(pairs) == 30 and all(
        (pair.better[0], pair.worse[0]) == ("1", "0") for pair in pairs
    )
    noisy_labels = table(
        spark,
        LABELS,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (3, 1),
            (3, 0),
            (4, None),
            (None, 0),
            (5, 7),
            (999, 0),
        ],
    )
    assert lines(preference_pairs(docs, noisy_labels, partners=1)) == ["1-1 | 0-2"]


def test_quantile_threshold_covers_all_rows_and_does_not_split_ties(spark):
    strengths = [-1e6, -2.0, -1.0, 0.5, 0.5, 0.5, 1.0, 2.0, 3.0, 1e6]
    scored = table(
        spark,
        "doc_id long, strength double, score string, step int",
        enumerate(strengths),
    )
    for drop_fraction, n_dropped in [(0.2, 2), (0.3, 3), (0.5, 3), (0.6, 6), (0.9, 9)]:
        rows = sorted(
            apply_quantile_threshold(scored, drop_fraction, score_at_cut=0.3).collect()
        )
        assert (
            [row.kept for row in rows]
            == [n >= n_dropped for n in range(10)]
            == [row.score >= 0.3 for row in rows]
        )
        assert [row.score for row in rows] == sorted(row.score for row in rows)
        assert 0 <= rows[0].score < rows[-1].score <= 1
    assert all(row.kept for row in apply_quantile_threshold(scored, 0.0).collect())
    assert not any(row.kept for row in apply_quantile_threshold(scored, 1.0).collect())
    assert best_drop_share(scored, table(spark, LABELS, [(2, 0), (3, 1)])) == 0.3


def test_handles_edge_case_texts_missing_labels_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "one", generate_prose(random.Random(2), 200_000)]
    docs = table(spark, f"{TEXTS}, strength string", enumerate(texts))
    empty_labels = table(spark, LABELS, [])
    weights = fit_ranker(preference_pairs(docs, empty_labels))
    assert not weights.any()
    scored = materialise(with_strength(docs, weights + 0.1))
    rows = sorted(
        apply_quantile_threshold(
            scored, best_drop_share(scored, empty_labels)
        ).collect()
    )
    assert len(rows) == len(texts) and all(
        row.kept and 0.5 <= row.score <= 1 for row in rows
    )
    assert rows[0].score == rows[1].score
    assert (
        apply_quantile_threshold(
            scored.limit(0), best_drop_share(scored.limit(0), empty_labels)
        ).collect()
        == []
    )
