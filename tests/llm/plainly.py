"""Naive reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Callable, Hashable, Sequence

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def words_in(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {}
    for root in sorted(nodes):
        stack = [] if root in components else [root]
        components.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbours = [
                other
                for other in nodes
                if other not in components and has_edge(node, other)
            ]
            components |= dict.fromkeys(neighbours, root)
            stack += neighbours
    return components


def shingle_set(text: str | None) -> set:
    """Return the distinct five-word shingles, lowercasing only ASCII letters."""
    words = [word.encode().lower() for word in words_in(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def are_near_duplicates(first: set, second: set) -> bool:
    """Return whether two sets have a Jaccard similarity of at least 0.75."""
    if 4 * min(len(first), len(second)) < 3 * max(len(first), len(second)):
        return False
    intersection_size = len(first & second)
    return (
        100 * intersection_size
        >= 75 * (len(first) + len(second) - intersection_size)
        > 0
    )


def plain_counts(text: str | None) -> tuple[int, ...]:
    """Compute the `COUNT_COLUMNS` values for a text."""
    words = words_in(text)
    non_blank_lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(non_blank_lines) - len(set(non_blank_lines)),
        len(repeated),
    )
