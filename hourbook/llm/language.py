"""Language identification with error-correcting output codes.

Each language has a codeword. Each bit splits the languages into two classes, which a binary naive Bayes classifier over
hashed byte n-grams separates. Codewords differ in about half their bits, so a few bit errors are tolerated.
Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the codeword with minimum loss over the classifiers'
margins, weighting each bit by its accuracy for that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, posexplode

from hourbook.llm.sampling import sample_per_label
from hourbook.llm.texts import (
    iter_chunks,
    apply_text_udf,
    sanitize_utf8,
    utf8_bytes,
    with_text_udf_columns,
    split_words,
)

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, ambiguous boolean, accepted boolean"
)
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
# Sentinel bucket, just past the hash range, for positions where no n-gram starts. Its weight is zero.
_NO_NGRAM = 2**_BUCKET_BITS
_PRIOR_NGRAMS = 1000
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_INFORMATIVE_BYTE_MASK = np.array(
    [byte >= 0x80 or chr(byte).isalpha() or chr(byte) == " " for byte in range(256)]
)


def codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of +1 and -1 values per language.

    Small language sets use an exhaustive code. Larger sets use about 10 log2(n) balanced random splits, selecting the
    code with the largest minimum Hamming distance from 200 candidates.
    """
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T.astype(float))[
            np.triu_indices(num_languages, 1)
        ].max(),
    )


def _ngram_buckets(words: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each byte's word index and, per n-gram length, the hash bucket of the n-gram starting at that byte.

    Words are lowercased, stripped of ASCII digits and symbols, and padded with a space on each side.
    """
    word_idx, data = utf8_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(words).cast(pa.string()), " ", ""
        )
    )
    is_informative = _INFORMATIVE_BYTE_MASK[data]
    word_idx = word_idx[is_informative]
    data = data[is_informative]
    packed = np.zeros(len(data), np.uint32)
    buckets = []
    for offset in range(_MAX_NGRAM_LENGTH):
        packed = packed << 8 | np.roll(data, -offset)
        hashed = packed * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
        hashed[
            (word_idx != np.roll(word_idx, -offset))
            | (packed == 0x20)
            | (packed == 0x2020)
        ] = _NO_NGRAM
        hashed[max(len(data) - offset, 0) :] = _NO_NGRAM
        buckets.append(hashed)
    return word_idx, buckets


def bit_margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Compute each binary classifier's margin for each full text.

    Words are deduplicated within a text, and the sum over n words is divided by sqrt(n), since words in the same text
    are not independent.
    """
    words = split_words(texts)
    word_margins = np.zeros((len(words.vocabulary), weights.shape[1]), np.float32)
    for chunk in iter_chunks(words.vocabulary):
        word_idx, buckets = _ngram_buckets(words.vocabulary[chunk])
        position_margins = sum(
            weights.take(bucket_ids, axis=0) for bucket_ids in buckets
        )
        word_margins[chunk] = np.add.reduceat(
            position_margins, np.flatnonzero(np.diff(word_idx, prepend=-1))
        )
    text_idx, word_ids, _ = words.distinct()
    margins = np.zeros((len(texts), weights.shape[1]))
    for bit, margin_by_word in enumerate(word_margins.T):
        margins[:, bit] = words.per_text(text_idx, margin_by_word[word_ids])
    return (
        margins
        / (_MAX_NGRAM_LENGTH * np.sqrt(np.maximum(words.per_text(text_idx), 1)))[
            :, None
        ]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `code` and `reliability` have a row per language and `weights` a row per n-gram bucket. All have a column per bit.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the reliability-weighted logistic loss of each text's margins against each codeword."""
        pos_loss = np.logaddexp(0, -margins)
        neg_loss = np.logaddexp(0, margins)
        return (
            pos_loss @ (self.reliability * (self.code > 0)).T
            + neg_loss @ (self.reliability * (self.code < 0)).T
        )

    def predict(self, texts: pa.Array, min_odds: float) -> dict[str, np.ndarray]:
        """Predict each text's language, returning the columns described in `identify_languages`."""
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        # The last column represents an undetermined language. Codewords differ in half their bits, hence the factor 2.
        probabilities = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            losses = self.losses(bit_margins(self.weights, texts))
            odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
            probabilities[has_letter, :-1] = (odds / odds.sum(axis=1, keepdims=True))[
                has_letter
            ]
        score = probabilities.max(axis=1)
        ambiguous = (probabilities * min_odds > score[:, None]).sum(axis=1) > 1
        return {
            "lang_pred": np.array([*self.languages, UNDETERMINED])[
                np.where(score > 0, probabilities.argmax(axis=1), -1)
            ],
            "score": score,
            "ambiguous": ambiguous,
            "accepted": has_letter & ~ambiguous,
        }


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts, counts = batch["text"].filter(
                pc.equal(batch["language"], language)
            ), np.zeros(_NO_NGRAM + 1)
            for words in (split_words(texts[chunk]) for chunk in iter_chunks(texts)):
                doc_frequencies = np.bincount(words.distinct()[1])
                word_idx, buckets = _ngram_buckets(words.vocabulary)
                counts += sum(
                    np.bincount(bucket_ids, doc_frequencies[word_idx], len(counts))
                    for bucket_ids in buckets
                )
            seen = np.flatnonzero(counts[:_NO_NGRAM])
            yield pa.record_batch(
                {
                    "language": np.full(len(seen), language),
                    "bucket": seen,
                    "ngrams": counts[seen],
                }
            )


def _bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log frequency ratio between the two classes of each bit, weighting languages equally.

    A bias is subtracted so that zero lies midway between the two closest languages on opposite sides of the split.
    """
    totals = counts.sum(axis=1, keepdims=True)
    prior = (counts / totals).mean(axis=0)
    seen = prior > 0
    frequencies = ((counts + _PRIOR_NGRAMS * prior) / (totals + _PRIOR_NGRAMS))[:, seen]
    weights = np.zeros((counts.shape[1], code.shape[1]), np.float32)
    for bit, is_set in enumerate(code.T > 0):
        log_ratio = np.log(
            frequencies[is_set].mean(axis=0) / frequencies[~is_set].mean(axis=0)
        )
        expected_margins = frequencies @ log_ratio
        weights[seen, bit] = (
            log_ratio
            - (expected_margins[is_set].min() + expected_margins[~is_set].max()) / 2
        )
    return weights


def _bit_reliability(
    examples: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each bit's accuracy on each language's examples, normalized to sum to 1 per language."""

    def predict_bits(texts: pa.Array) -> dict[str, list]:
        return {"bits": np.sign(bit_margins(weights, texts)).astype(int).tolist()}

    bits = apply_text_udf("text", predict_bits, "bits array<int>")["bits"]
    predictions = examples.select(
        "language", posexplode(bits).alias("bit", "sign")
    ).groupBy("language", "bit", "sign")
    correct_counts = np.ones(code.shape)
    for language, bit, sign, count in predictions.count().collect():
        correct_counts[language, bit] += count * (sign == code[language, bit])
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 2000, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using at most `examples_per_language` distinct full texts per language.

    Rows with a null language or no letters are ignored. `max_languages` bounds the counts collected to the driver and
    the model shipped to the executors (at most 42 MB for 256 languages); exceeding it raises an error.
    """
    labelled = docs.select("lang", sanitize_utf8("text").alias("text")).filter(
        col("text").rlike(r"\p{L}")
    )
    sample = sample_per_label(
        labelled, "lang", "text", examples_per_language, max_languages
    )
    languages = sorted(
        row["lang"] for row in sample.filter(col("rank") == 1).select("lang").collect()
    )
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            code,
            np.zeros((_NO_NGRAM + 1, 0), np.float32),
            np.zeros(code.shape),
        )

    examples = sample.select(
        (array_position(lit(languages), col("lang")) - 1).alias("language"), "text"
    )
    partial_counts = examples.mapInArrow(
        _count_ngrams, "language long, bucket long, ngrams double"
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NO_NGRAM + 1))
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "ngrams"
    ].to_numpy()
    weights = _bit_weights(counts, code)
    return LanguageModel(
        languages, code, weights, _bit_reliability(examples, code, weights)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_odds: float = 1.5
) -> DataFrame:
    """Add language predictions based only on each row's full `text`. No rows are shuffled or dropped.

    `lang_pred` is the language with the nearest codeword and `score` is its confidence, from 0 to 1. A text is
    `ambiguous` if that language is less than `min_odds` times as likely as the runner-up. This includes ties, which are
    broken alphabetically. A text is `accepted` if it contains a letter and is not ambiguous. Null texts and texts with
    no letters get `und` with score 0, as do all texts if the model has no languages. Existing columns with the same
    names are replaced. Empty input returns an empty DataFrame.
    """
    return with_text_udf_columns(
        docs, partial(model.predict, min_odds=min_odds), _PREDICTION_SCHEMA
    )


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_odds: float = 1.5
) -> DataFrame:
    """Return the documents that `identify_languages` accepts, with their columns unchanged."""
    return docs.filter(
        apply_text_udf(
            "text", partial(model.predict, min_odds=min_odds), _PREDICTION_SCHEMA
        )["accepted"]
    )
