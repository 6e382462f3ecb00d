"""Tests that BPE encoding and decoding match the `tokenizers` library."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hourbook.llm.bpe import DEFAULT_VOCABULARY, Tokenizer, decode_ids, encode_texts
from hourbook.llm.merges import MergeTable
from tests.llm.made_up import EDGE_CASE_TEXTS, SYLLABLES, generate_prose, table
from tests.support import get_physical_plan

FRAGMENTS = [
    *" \t\n\r\x1c\x85\u00a0\u2003\u3000'sTé漢😀1²<|",
    "'ll",
    "'re",
    "the",
    "  ",
    "<|endoftext|>",
    "aaa",
    "===",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_matches_reference_on_whitespace_contractions_and_special_tokens(
    tokenizer, library, texts
):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_matches_reference_across_unicode_scripts(tokenizer, library):
    code_points = [cp for cp in range(0x20, 0x33500, 3) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[i : i + 50])
        for i in range(0, len(code_points), 50)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_both_queues_skip_stale_entries_and_merge_leftmost_first():
    merges = MergeTable(
        list(range(256)),
        {(1, 1): 10, (2, 1): 11, (1, 2): 12, (10, 10): 13, (10, 1): 14, (12, 11): 15},
    )
    assert merges.merge_one([1, 1, 1]) == [14, -1, -1]
    assert merges.merge_one([2, 1, 1, 2]) == [2, 10, -1, 2]
    pieces = np.random.default_rng(0).integers(1, 3, (500, 62))
    assert merges.merge_in_step(pieces).tolist() == [
        merges.merge_one(piece) for piece in pieces.tolist()
    ]


def test_round_trips_edge_case_long_and_duplicate_texts(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        generate_prose(random.Random(1), 60_000, SYLLABLES["fr"]),
        "ab" * 30_000,
        " " * 5000 + "x",
    ]
    docs = table(spark, "n int, text string, ids string, decoded int", enumerate(texts))
    result = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    assert [tuple(row) for row in sorted(result.collect())] == [
        (n, text, library.encode(text or "").ids, text or "")
        for n, text in enumerate(texts)
    ]
    assert "Exchange" not in get_physical_plan(result)
    assert encode_texts(docs.filter(col("n") < 0), tokenizer).collect() == []


def test_decode_handles_missing_ids_invalid_ids_and_partial_characters(
    spark, tokenizer, library
):
    partial_char_ids = library.encode("😀").ids[:1]
    df = table(
        spark,
        "n int, ids array<long>",
        enumerate([None, [], [None, -1, 10**12, 64], partial_char_ids]),
    )
    decoded = [row["decoded"] for row in sorted(decode_ids(df, tokenizer).collect())]
    assert decoded == ["", "", "a", library.decode(partial_char_ids)]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
