"""Word, line and character statistics per text. Words are delimited by ASCII whitespace."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourbook.llm.texts import TextSegments, Shingles, split_lines, utf8_bytes

REPEAT_WINDOW = 5

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
STATISTICS = [
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    *_CHARACTER_CLASSES,
]


def byte_counts(texts: pa.Array) -> np.ndarray:
    """Count the occurrences of each of the 256 byte values in each text."""
    text_indices, byte_values = utf8_bytes(texts)
    return np.bincount(
        text_indices * 256 + byte_values, minlength=256 * len(texts)
    ).reshape(-1, 256)


def _count_repeated_words(words: TextSegments) -> np.ndarray:
    repeated_starts = Shingles(words, REPEAT_WINDOW).repeated_starts()
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return words.per_text(words.owners[is_repeated])


def text_statistics(
    texts: pa.Array, words: TextSegments, byte_histogram: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` of each text, given the results of `split_words` and `byte_counts`.

    `word_chars` counts the code points in words, `n_lines` the non-blank lines, `n_dup_lines` those that duplicate an
    earlier line, `n_repeat_words` the words in any five-word shingle that occurs more than once in the text, and
    `n_stutters` the words equal to the preceding word.
    """
    lines = split_lines(texts)
    repeats_previous = (np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts - lines.per_text(lines.distinct()[0]),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": words.per_text(words.owners[1:][repeats_previous]),
        **{
            name: byte_histogram[:, list(chars.encode())].sum(axis=1)
            for name, chars in _CHARACTER_CLASSES.items()
        },
    }
