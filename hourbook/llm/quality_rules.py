"""Filter out documents whose text statistics are outliers for their language and source."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asin, coalesce, col, lit, log, sqrt

from hourbook.llm.corpus import ROW_KEY, join_decisions, row_key
from hourbook.llm.mcd import chi_square_quantile, with_robust_distance
from hourbook.llm.text_statistics import STATISTICS, byte_counts, text_statistics
from hourbook.llm.texts import apply_text_udf, split_words
from hourbook.operators.lineage import materialise

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Smoothing pseudocounts, so that an address or a heading does not dominate the ratios of a short text.
_PRIOR_WORDS = 20
_PRIOR_CHARS = 100
_PRIOR_LINES = 5


def _compute_statistics(texts: pa.Array) -> dict:
    return text_statistics(texts, split_words(texts), byte_counts(texts))


def _features() -> list[Column]:
    """Build approximately normal features, with a log transform for sizes and an arcsine square root for ratios.

    Each feature is scaled by the minimum spread assumed for clean prose, regardless of how uniform its group is.
    """
    words = col("n_words") + _PRIOR_WORDS
    chars = col("word_chars") + _PRIOR_CHARS

    def arcsine_ratio(count_col: str, total: Column) -> Column:
        return asin(sqrt(col(count_col) / total))

    return [
        log(words) / 1.5,
        log(chars / words) / 0.15,
        arcsine_ratio("n_symbols", chars) / 0.04,
        arcsine_ratio("n_capitals", chars) / 0.08,
        arcsine_ratio("n_digits", chars) / 0.12,
        arcsine_ratio("n_punctuation", chars) / 0.07,
        arcsine_ratio("n_dup_lines", col("n_lines") + _PRIOR_LINES) / 0.15,
        arcsine_ratio("n_repeat_words", words) / 0.15,
        arcsine_ratio("n_stutters", words) / 0.06,
    ]


def evaluate_document_quality(
    docs: DataFrame, tail: float = 1e-5, min_group_size: int = 20
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`, `lang`, `source`) with its key, statistics and `kept` flag.

    A document is `base_failed` if it has fewer than `MIN_WORDS` words (including null or empty text), or more than
    `MAX_REPEAT_PERCENT` of its words are in repeated windows. Otherwise it is kept unless its robust `distance` within
    its language and source exceeds the cutoff for tail probability `tail` under a multivariate normal distribution.

    A null language or source forms its own group. A source with fewer than `min_group_size` distinct documents in a
    language falls back to the whole language; if that is also too small, the distance is null and only the base rules
    apply. Duplicates count once towards an estimate and all get the same result. Full texts are read in a single pass,
    and other columns are ignored. Empty input returns an empty result.
    """
    counts = apply_text_udf(
        "text", _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    with_counts = docs.select(
        "doc_id", *row_key(), "lang", "source", counts.alias("counts")
    )
    statistics = materialise(with_counts.select("*", "counts.*").drop("counts"))
    features = _features()
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    is_inlier = coalesce("distance", lit(0.0)) <= math.sqrt(
        chi_square_quantile(1 - tail, len(features))
    )
    with_distance = with_robust_distance(
        statistics, ["lang", "source"], features, min_group_size
    )
    return with_distance.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & is_inlier}
    )


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that pass `evaluate_document_quality`, with their columns unchanged."""
    rejected_keys = (
        evaluate_document_quality(docs, **options).filter(~col("kept")).select(ROW_KEY)
    )
    return join_decisions(docs, rejected_keys, "left_anti").select("row.*")
