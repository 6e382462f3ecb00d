"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Texts are independent, so encoding and decoding each take one pass over the partitions, with no shuffle. Within a chunk
of texts, each distinct word is pre-tokenized once and BPE merges are applied once per distinct pre-token.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hourbook.llm.merges import MergeTable
from hourbook.llm.texts import to_list_array, utf8_buffers, with_text_udf_columns

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Letters and digits added after Unicode 16. The tokenizers library uses that version, so it treats them as symbols.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF
    18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-3FC3F
"""
_NEWER_UNICODE_CHARS = "".join(
    "-".join(chr(int(end, 16)) for end in span.split("-"))
    for span in _NEWER_UNICODE_RANGES.split()
)
# Byte-level pre-tokenization pattern, applied before merging: contractions, letters, digits, symbols, whitespace.
_PRETOKENIZE_TEMPLATE = r"'s|'t|'re|'ve|'m|'ll|'d| ?{}+| ?{}+| ?{}+|\s+(?!\S)|\s+"
_UNICODE_PRETOKENIZE_PATTERN = regex.compile(
    _PRETOKENIZE_TEMPLATE.format(
        rf"[^\P{{L}}{_NEWER_UNICODE_CHARS}]",
        rf"[^\P{{N}}{_NEWER_UNICODE_CHARS}]",
        rf"(?:[^\s\p{{L}}\p{{N}}]|[{_NEWER_UNICODE_CHARS}])",
    )
)
_ASCII_PRETOKENIZE_PATTERN = re.compile(
    _PRETOKENIZE_TEMPLATE.format("[A-Za-z]", "[0-9]", r"[^\sA-Za-z0-9]"), re.ASCII
)
# The UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_CHUNK_BYTES = 2**23
_DECODE_BATCH_SIZE = 256


def _byte_alphabet() -> dict[str, int]:
    """Map each vocabulary character to the byte it represents. Non-printable bytes use code points from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in added_tokens),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")


def _pretokenize(text: str) -> list[str]:
    return (
        _ASCII_PRETOKENIZE_PATTERN if text.isascii() else _UNICODE_PRETOKENIZE_PATTERN
    ).findall(text)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the `lists` between each pair of consecutive `offsets` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class Tokenizer:
    """A BPE vocabulary and its merge rules. Its size depends on the tokenizer file, not on the corpus."""

    def __init__(self, definition: dict):
        _validate_tokenizer_definition(definition)
        alphabet = _byte_alphabet()
        vocab = definition["model"]["vocab"]
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        )
        merged_ids = {
            (vocab[left], vocab[right]): vocab[left + right]
            for left, right in merge_pairs
        }
        self._merges = MergeTable(
            [vocab[char] for char in sorted(alphabet, key=alphabet.get)], merged_ids
        )

        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        )
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)]
        ] = False

        bytes_by_id = {
            i: bytes(map(alphabet.get, token))
            for token, i in vocab.items()
            if token not in self._added
        }
        bytes_by_id |= {i: token.encode() for token, i in self._added.items()}
        self._spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)], pa.binary()
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load a `tokenizer.json` file. Defaults to `DEFAULT_VOCABULARY` in the `$TOKENIZER_DIR` directory."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(json.loads(file.read_text(encoding="utf-8")))

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split the texts before each space that precedes a word. Return the words and each text's offset into them.

        Such a space always starts a pre-token, and splitting there does not change the pre-tokens before it.
        """
        offsets, data = utf8_buffers(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        boundaries[space_positions] = self._starts_word[data[space_positions + 1]]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words.dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _pieces(self, words: pa.Array) -> pa.ListArray:
        """Pre-tokenize each word. Added tokens stay intact, and the text around them is split separately."""

        def pretokenize_with_added(word: str) -> list[str]:
            parts = self._added_pattern.split(word)
            return [
                pretoken
                for part in parts
                for pretoken in ([part] if part in self._added else _pretokenize(part))
            ]

        has_added = any(
            pc.any(pc.match_substring(words, token)).as_py() for token in self._added
        )
        pretokens = map(
            pretokenize_with_added if has_added else _pretokenize,
            words.to_numpy(zero_copy_only=False),
        )
        return pa.array(pretokens, pa.list_(pa.string()), size=len(words))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens are not inserted, but any in the text map to their own ids."""
        words, word_offsets = self._words(texts)
        word_pretokens = self._pieces(words.dictionary)
        # Prepend the added tokens so that they get the first dictionary indices.
        num_added = len(self._added)
        pretokens = pa.concat_arrays(
            [pa.array(self._added, pa.string()), word_pretokens.values]
        ).dictionary_encode()
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        pretoken_ids = pa.concat_arrays(
            [added_ids, self._merges.encode(pretokens.dictionary[num_added:])]
        )
        word_ids = _concat_lists(
            pretoken_ids.take(pretokens.indices[num_added:]), word_pretokens.offsets
        )
        return _concat_lists(word_ids.take(words.indices), word_offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string. Invalid UTF-8 is replaced with U+FFFD."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        joined = pc.binary_join(
            to_list_array(token_bytes, pc.list_value_length(id_lists).fill_null(0)), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `ids`, the token ids of `text`, without truncation. Null or empty text yields an empty array.

    All rows are preserved, including duplicates, and any existing `ids` column is replaced. Empty input returns an
    empty DataFrame.
    """
    return with_text_udf_columns(
        docs,
        lambda texts: {"ids": tokenizer.encode(texts)},
        "ids array<int>",
        _CHUNK_BYTES,
    )


def decode_ids(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace `decoded`, the text for `ids`. Null arrays, null ids and unknown ids decode to empty strings."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                yield tokenizer.decode(id_lists.slice(start, _DECODE_BATCH_SIZE))

    return df.withColumn("decoded", decode("ids"))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine `encode_texts` and `decode_ids` in one UDF to avoid passing the ids through the JVM between steps."""

    def round_trip(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer.encode(texts)
        return {"ids": ids, "decoded": tokenizer.decode(ids)}

    return with_text_udf_columns(
        docs, round_trip, "ids array<int>, decoded string", _CHUNK_BYTES
    )
