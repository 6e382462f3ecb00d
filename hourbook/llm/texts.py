"""Array work on whole texts inside a task, about a megabyte of text at a time."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

TextBatchFn = Callable[[pa.Array], Mapping[str, ArrayLike]]

_CHUNK_BYTES = 2**20
_BYTES_PER_ROW = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch between texts into slices of about `chunk_bytes`, which bounds the arrays made from each."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    cuts = [0, *(np.flatnonzero(np.diff(ends // chunk_bytes)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(cuts) if end > start)


def sanitize_utf8(text: Column | str) -> Column:
    """A text as tasks get it: empty if null, and with U+FFFD for bytes that are not UTF-8."""
    return coalesce(make_valid_utf8(text), lit(""))


def apply_text_udf(
    text: Column | str,
    describe: TextBatchFn,
    schema: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """A struct of `schema` for each text. `describe` turns a chunk of texts into one array per field."""
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    @arrow_udf(struct)
    def describe_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(texts, chunk_bytes):
                found = describe(texts[chunk])
                yield pa.StructArray.from_arrays(
                    [pa.array(found[f.name], f.type) for f in fields], fields=fields
                )

    return describe_texts(sanitize_utf8(text))


def with_text_udf_columns(
    docs: DataFrame, describe: TextBatchFn, schema: str, chunk_bytes: int = _CHUNK_BYTES
) -> DataFrame:
    """Add the fields of `described` for the column `text`, in place of any columns of the same names."""
    description = apply_text_udf("text", describe, schema, chunk_bytes)
    return docs.withColumns(
        {name: description[name] for name in StructType.fromDDL(schema).names}
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit integers whose results look random."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(values: ArrayLike, lengths: ArrayLike) -> pa.ListArray:
    """`values` cut into lists of the given `lengths`."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts and the last one ends, in the bytes of all of them, and those bytes without a copy."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of some texts, in order: which text it lies in, and its value."""
    offsets, content = utf8_buffers(texts)
    return np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets)), content


def count_distinct_pairs(
    owners: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of an owner and an id, in order, and how often each occurs."""
    pairs, occurrences = np.unique(owners << 32 | ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, occurrences


def dense_ids(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Number the distinct values from 0. Returns each value's number and how many there are."""
    distinct, ids = np.unique(values, return_inverse=True)
    return ids, len(distinct)


class TextSegments:
    """The words or lines of some texts in reading order: piece `ids[i]` of `vocabulary` lies in text `owners[i]`."""

    def __init__(self, split: pa.ListArray):
        pieces = split.flatten()
        filled = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(pieces)), 0)
        coded = pieces.filter(filled).dictionary_encode()
        self.vocabulary = coded.dictionary
        self.ids = coded.indices.to_numpy().astype(np.int64)
        self.owners = pc.list_parent_indices(split).filter(filled).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(split))

    def per_text(
        self, owners: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """For each text, the sum of the `weights` that it owns, or their number."""
        return np.bincount(owners, weights, minlength=len(self.counts))

    def total(self, values: ArrayLike) -> np.ndarray:
        """For each text, the sum over its pieces of whole `values`, given for each entry of the vocabulary."""
        return self.per_text(
            self.owners, np.asarray(values, dtype=np.float64)[self.ids]
        ).astype(np.int64)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The owner, id and number of occurrences of the distinct pieces of each text."""
        return count_distinct_pairs(self.owners, self.ids)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each entry of the vocabulary, which is the same in every task."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def split_words(texts: pa.Array) -> TextSegments:
    """The runs of characters between ASCII white space."""
    return TextSegments(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextSegments:
    """The lines, split at line feeds, that hold a word."""
    return TextSegments(pc.split_pattern(texts, "\n"))


class Shingles:
    """Every run of `size` words within a text. A text with fewer words, but at least one, is a single run."""

    def __init__(self, words: TextSegments, size: int):
        self.words, self.size = words, size
        words_left = np.repeat(np.cumsum(words.counts), words.counts) - np.arange(
            len(words.ids)
        )
        self.starts = np.flatnonzero(
            words_left >= np.repeat(np.minimum(words.counts, size), words.counts)
        )
        self.owners = words.owners[self.starts]
        self._words_left = words_left[self.starts]

    def _word_ids(self) -> Iterator[np.ndarray]:
        """The first word of every run, then the second, and so on. A missing word has an id past the vocabulary."""
        for offset in range(self.size):
            ids = self.words.ids.take(self.starts + offset, mode="clip")
            ids[self._words_left <= offset] = len(self.words.vocabulary)
            yield ids

    def exact_ids(self) -> tuple[np.ndarray, int]:
        """`dense_ids` of the runs, found without hashing. They mean nothing outside these texts."""
        base = len(self.words.vocabulary) + 1
        packed = np.zeros(len(self.starts), np.int64)
        limit = 1
        for ids in self._word_ids():
            if limit * base >= 2**63:
                packed, limit = dense_ids(packed)
            packed, limit = packed * base + ids, limit * base
        return dense_ids(packed)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each run, which is the same in every task."""
        word_hashes = np.append(self.words.hashes(), np.uint64(0))
        hashes = np.zeros(len(self.starts), np.uint64)
        for ids in self._word_ids():
            hashes = hashes * _ODD_MULTIPLIER + word_hashes[ids]
        return splitmix64(hashes)

    def repeated_starts(self) -> np.ndarray:
        """Where the runs start that their text holds twice or more. A hash brings them together to be compared."""
        parts = [self.owners, *self._word_ids()]
        rough = np.zeros(len(self.starts), np.uint64)
        for part in parts:
            rough = (rough ^ rough >> 32) * _ODD_MULTIPLIER + part.view(np.uint64)
        order = np.argsort(rough)
        alike = np.flatnonzero(np.diff(rough[order]) == 0)
        neighbours = order[np.stack([alike, alike + 1])]
        equal = np.all([np.equal(*part[neighbours]) for part in parts], axis=0)
        return self.starts[neighbours[:, equal].ravel()]
