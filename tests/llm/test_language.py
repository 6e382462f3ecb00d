"""Tests that languages are identified in held-out texts and that ambiguous texts are flagged."""

import random
import string

import numpy as np
import pytest

from hourbook.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from hourbook.llm.sampling import sample_per_label
from tests.llm.made_up import DOCUMENT_SCHEMA, SYLLABLES, generate_prose, table
from tests.support import lines, get_physical_plan


def generate_language_samples(
    syllables: dict[str, list[str]], n_per_lang: int, n_words: int, seed: int
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, generate_prose(rng, n_words, vocab), lang)
        for lang, vocab in syllables.items()
        for n in range(n_per_lang)
    ]


def accuracy(spark, model: LanguageModel, rows: list[tuple]) -> float:
    predictions = identify_languages(table(spark, DOCUMENT_SCHEMA, rows), model)
    return np.mean([row.lang == row.lang_pred for row in predictions.collect()])


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    imbalanced_rows = generate_language_samples(
        SYLLABLES, 10, 80, seed=1
    ) + generate_language_samples({"en": SYLLABLES["en"]}, 200, 80, seed=2)
    invalid_rows = [(None, None, "xx"), (1, "123", "yy"), (2, "no label", None)]
    return fit_language_model(
        table(
            spark,
            DOCUMENT_SCHEMA,
            imbalanced_rows + invalid_rows + imbalanced_rows[:1] * 100,
        )
    )


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40, 256])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    code = codewords(languages)
    distances = (code.shape[1] - code @ code.T)[np.triu_indices(languages, 1)] / 2
    assert (
        distances.min() >= code.shape[1] / 4
        and (np.abs(code.sum(axis=0)) < languages).all()
    )


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    code = codewords(5)
    uniform_model = LanguageModel(
        list("abcde"), code, np.empty(0), np.full(code.shape, 1 / code.shape[1])
    )
    differing_bits = np.flatnonzero(code[0] != code[1])

    def flip_bits(count: int) -> np.ndarray:
        return (
            np.where(
                np.isin(np.arange(code.shape[1]), differing_bits[:count]),
                code[1],
                code[0],
            )[None]
            * 3.0
        )

    assert uniform_model.losses(flip_bits(3)).argmin() == 0
    assert uniform_model.losses(flip_bits(5)).argmin() == 1
    uniform_model.reliability[0, differing_bits[:5]] = 0
    assert uniform_model.losses(flip_bits(5)).argmin() == 0


def test_held_out_accuracy(spark, model):
    assert model.languages == sorted(SYLLABLES)
    assert (
        accuracy(spark, model, generate_language_samples(SYLLABLES, 50, 20, seed=3))
        == 1
    )
    assert (
        accuracy(spark, model, generate_language_samples(SYLLABLES, 50, 2, seed=4))
        > 0.95
    )


def test_distinguishes_many_languages_with_shared_syllables(spark):
    rng = random.Random(5)
    shared_syllables = [
        "".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(70)
    ]
    syllables = {f"l{n}": rng.sample(shared_syllables, 20) for n in range(20)}
    fitted_model = fit_language_model(
        table(
            spark,
            DOCUMENT_SCHEMA,
            generate_language_samples(syllables, 15, 100, seed=6),
        )
    )
    assert (
        accuracy(
            spark, fitted_model, generate_language_samples(syllables, 15, 30, seed=7)
        )
        > 0.98
    )


def test_handles_edge_case_texts_and_columns(spark, model):
    rng = random.Random(8)
    mostly_french = (
        generate_prose(rng, 300) + " " + generate_prose(rng, 200_000, SYLLABLES["fr"])
    )
    texts = [None, "", "12 #$ 😀", "漢字", mostly_french, "KEITUNG!!", "KEITUNG!!"]
    docs = table(
        spark,
        "doc_id long, text string, score string, accepted string",
        enumerate(texts),
    )
    result = identify_languages(docs, model)
    rows = sorted(result.collect())
    assert [(row.lang_pred, row.ambiguous, row.accepted) for row in rows] == [
        *[("und", False, False)] * 3,
        ("de", True, False),
        ("fr", False, True),
        *[("de", False, True)] * 2,
    ]
    assert [round(row.score, 2) for row in rows] == [
        0,
        0,
        0,
        pytest.approx(0.375, abs=0.125),
        1,
        1,
        1,
    ]
    assert "Exchange" not in get_physical_plan(result)
    assert lines(filter_identified_documents(docs, model), "doc_id", "accepted") == [
        "4 | -",
        "5 | -",
        "6 | -",
    ]
    assert identify_languages(docs.limit(0), model).collect() == []


def test_handles_single_language_and_empty_training_data(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [(1, "some words", "en"), (2, "", "en")])
    columns = ("lang_pred", "score", "accepted")
    english_model = fit_language_model(docs)
    empty_model = fit_language_model(docs.limit(0))
    assert lines(identify_languages(docs, english_model), *columns) == [
        "en | 1.0 | True",
        "und | 0.0 | False",
    ]
    assert lines(identify_languages(docs, empty_model), *columns) == [
        "und | 0.0 | False",
        "und | 0.0 | True",
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    labelled_rows = [("many", n) for n in range(5000)] + [("copied", 1)] * 3000
    df = table(spark, "label string, n int", [*labelled_rows, (None, 1)])
    sample = lines(sample_per_label(df, "label", "n", 30, max_labels=2))
    assert len(sample) == 31 and sample == lines(
        sample_per_label(df.repartition(5), "label", "n", 30, max_labels=2)
    )
    with pytest.raises(ValueError, match="more than 1 values"):
        sample_per_label(df, "label", "n", 30, max_labels=1)
