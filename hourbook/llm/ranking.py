"""Document quality ranking learned from pairwise preferences with the Bradley-Terry model.

A document's strength is linear in its features, and the probability that one document is preferred to another is the
logistic function of the difference of their strengths. Fitting is therefore logistic regression on feature
differences, without an intercept. Strengths have no natural zero, so documents are filtered by corpus quantile.
"""

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    transform,
    zip_with,
)

from hourbook.llm.sampling import sample_per_label
from hourbook.llm.text_statistics import byte_counts, text_statistics
from hourbook.llm.texts import (
    apply_text_udf,
    sanitize_utf8,
    with_text_udf_columns,
    split_words,
)
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise

_WORD_BUCKETS = 512
# Smoothing term added to the character count, so that one symbol in a very short text does not produce a large ratio.
_PRIOR_CHARS = 30
_EXAMPLES_PER_TASK = 20_000
# Quantiles are exact over strength bins of width 0.01 from -100 to 100, which bounds the histogram at 20,001 rows.
_STEPS_PER_UNIT = 100
_MAX_STRENGTH = 100.0


def features(texts: pa.Array) -> np.ndarray:
    """Return length, repetition, character and hashed word features, one row per text, scaled to roughly [0, 1]."""
    words = split_words(pc.ascii_lower(texts))
    byte_histogram = byte_counts(texts)
    stats = text_statistics(texts, words, byte_histogram)
    n_words = np.maximum(stats["n_words"], 1)
    n_chars = stats["word_chars"] + _PRIOR_CHARS
    text_indices, word_ids, term_counts = words.distinct()
    buckets = (
        text_indices * _WORD_BUCKETS
        + (words.hashes() % _WORD_BUCKETS).astype(np.int64)[word_ids]
    )
    bucket_counts = np.bincount(
        buckets, term_counts, _WORD_BUCKETS * len(texts)
    ).reshape(-1, _WORD_BUCKETS)
    ratios = [
        words.per_text(text_indices, term_counts * (term_counts - 1.0)) / n_words**2,
        stats["n_repeat_words"] / n_words,
        stats["n_stutters"] / n_words,
        stats["n_dup_lines"] / np.maximum(stats["n_lines"], 1),
        *(
            stats[name] / n_chars
            for name in (
                "n_lines",
                "n_symbols",
                "n_capitals",
                "n_digits",
                "n_punctuation",
            )
        ),
        byte_histogram[:, list(string.punctuation.encode())] / n_chars[:, None],
        bucket_counts / n_words[:, None] / 4,
    ]
    length_features = [
        stats["n_words"] == 0,
        np.log(n_words) / 10,
        np.log1p(stats["word_chars"] / n_words) / 2,
    ]
    return np.column_stack([*length_features, *map(np.sqrt, ratios)])


def _feature_array(text_col: str) -> Column:
    return apply_text_udf(
        text_col,
        lambda texts: {"values": list(features(texts))},
        "values array<double>",
    )["values"]


def _clean_labels(labels: DataFrame) -> DataFrame:
    """Return one `quality` per `doc_id`, dropping null ids, non-binary labels and ids with conflicting labels."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    return mean_labels.filter(col("quality").isin(0, 1)).withColumn(
        "quality", col("quality").cast("int")
    )


def preference_pairs(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 2000,
    partners: int = 2,
) -> DataFrame:
    """Build text pairs (`better`, `worse`) from binary labels (`doc_id`, `quality`), preferring 1 to 0.

    Samples at most `examples_per_label` documents per label. Each majority-class document is paired round-robin with
    `partners` documents of the other class, giving at most `examples_per_label * partners` pairs. Duplicate ids count
    once, using the text that sorts last. The result is empty unless both classes are present.
    """
    matched_labels = look_up(
        _clean_labels(labels), docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = sample_per_label(
        matched_labels, "quality", "doc_id", examples_per_label, max_labels=2
    )
    with_text = docs.select("doc_id", sanitize_utf8("text").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    examples = materialise(
        with_text.groupBy("quality", "rank").agg(F.max("text").alias("text"))
    )
    class_counts = {0: 1, 1: 1} | dict(sampled.groupBy("quality").count().collect())

    example_index = floor(col("id") / partners)
    partner_offset = col("id") % partners
    pairs = docs.sparkSession.range(max(class_counts.values()) * partners)
    for side, quality, index in (
        ("better", 1, example_index),
        ("worse", 0, example_index + partner_offset),
    ):
        texts = examples.filter(col("quality") == quality).select(
            "rank", col("text").alias(side)
        )
        pairs = pairs.withColumn("rank", index % class_counts[quality] + 1).join(
            texts, "rank"
        )
    return pairs.select("better", "worse")


def fit_ranker(
    pairs: DataFrame, reg_param: float = 1e-4, max_iter: int = 40
) -> np.ndarray:
    """Fit feature weights to preference pairs (`better`, `worse`). Return all zeros if there are no pairs."""
    difference = zip_with(
        _feature_array("better"),
        _feature_array("worse"),
        lambda better, worse: better - worse,
    )
    differences = materialise(pairs.select(difference.alias("difference")))
    n_pairs = differences.count()
    if not n_pairs:
        return np.zeros(features(pa.array([""])).shape[1])
    # Emit each pair in both orders because the solver needs both classes. This does not change the loss.
    symmetric_pairs = differences.select(
        "difference", explode(lit([1.0, 0.0])).alias("label")
    )
    signed_difference = transform(
        "difference", lambda value: value * (2 * col("label") - 1)
    )
    examples = symmetric_pairs.select(
        "label", array_to_vector(signed_difference).alias("features")
    )
    regression = LogisticRegression(
        fitIntercept=False,
        standardization=False,
        regParam=reg_param,
        maxIter=max_iter,
        tol=1e-4,
    )
    return regression.fit(
        examples.coalesce(math.ceil(n_pairs / _EXAMPLES_PER_TASK))
    ).coefficients.toArray()


def with_strength(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace `strength`, computed only from `text`, without truncation.

    Null text is treated as empty, and identical texts get the same strength. No rows are shuffled or dropped.
    """
    return with_text_udf_columns(
        docs, lambda texts: {"strength": features(texts) @ weights}, "strength double"
    )


def _bounded_strength() -> Column:
    return greatest(least("strength", lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))


def _histogram(scored: DataFrame, *count_exprs: Column) -> np.ndarray:
    """Return the sorted non-empty strength bins, followed by the per-bin values of each of `count_exprs`."""
    strength_bin = floor(_bounded_strength() * _STEPS_PER_UNIT)
    rows = scored.groupBy(strength_bin.alias("step")).agg(*count_exprs).collect()
    return (
        np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 1 + len(count_exprs)).T
    )


def _candidate_thresholds(bins: np.ndarray) -> np.ndarray:
    """Return strength thresholds below the first bin, midway between consecutive bins, and above the last bin."""
    bins_or_zero = bins if len(bins) else [0]
    padded = np.concatenate(
        [
            [bins_or_zero[0] - 2 * _STEPS_PER_UNIT],
            bins,
            [bins_or_zero[-1] + 2 * _STEPS_PER_UNIT],
        ]
    )
    return (padded[:-1] + 1 + padded[1:]) / 2 / _STEPS_PER_UNIT


def _counts_below_thresholds(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts))


def best_drop_share(scored: DataFrame, labels: DataFrame) -> float:
    """Return the quantile of `strength`, over all documents, whose threshold misclassifies the fewest labelled ones.

    Ties go to the threshold nearest the midpoint of the tied range. Returns 0 if no document is labelled 0.
    """
    labelled = look_up(
        scored.select("doc_id", "strength"), _clean_labels(labels), "doc_id"
    )
    quality = col("quality")
    bins, n_docs, n_pos, n_neg = _histogram(
        labelled, count("*"), count_if(quality == 1), count_if(quality == 0)
    )
    if not n_neg.any():
        return 0.0
    thresholds = _candidate_thresholds(bins)
    errors = _counts_below_thresholds(n_pos) - _counts_below_thresholds(n_neg)
    minima = np.flatnonzero(errors == errors.min())
    best_index = minima[
        np.abs(thresholds[minima] - thresholds[minima[[0, -1]]].mean()).argmin()
    ]
    return float(_counts_below_thresholds(n_docs)[best_index] / n_docs.sum())


def apply_quantile_threshold(
    scored: DataFrame, drop_fraction: float, score_at_cut: float = 0.5
) -> DataFrame:
    """Add `kept`, which is false for the bottom `drop_fraction` of rows by strength, and a `score` in [0, 1].

    The score is the probability of being preferred to a fixed reference, calibrated so that a document at the threshold
    scores `score_at_cut`. Rows tied at the threshold, at a resolution of 0.01, are all kept. `scored` is read twice, so
    persist it first. The new columns replace any with the same names. Empty input gives an empty result.
    """
    if not (0 <= drop_fraction <= 1 and 0 < score_at_cut < 1):
        raise ValueError(
            "The share to drop must be from 0 to 1, and the score at the cut strictly between them."
        )
    bins, n_docs = _histogram(scored, count("*"))
    cdf = _counts_below_thresholds(n_docs) / max(n_docs.sum(), 1)
    threshold = _candidate_thresholds(bins)[
        np.searchsorted(cdf, drop_fraction, side="right") - 1
    ]
    reference_strength = float(threshold) - math.log(score_at_cut / (1 - score_at_cut))
    score = 1 / (1 + exp(reference_strength - _bounded_strength()))
    return scored.withColumns({"score": score, "kept": score >= score_at_cut})
