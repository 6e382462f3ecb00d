"""Line-level corpus deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run of consecutive lines qualifies if it has at least `min_lines` lines or `min_words` words. A window is the shortest
qualifying run that starts or ends at a given line, so every longer run is covered by the windows it contains.

1. Select each window's minimum line hash as a fingerprint. Equal windows select the same line, so no repeat is missed.
2. Join positions on their fingerprint and drop those whose fingerprint is unique.
3. Extend each remaining match in both directions, to the boundaries of the windows that selected it.
4. Compare matching windows with their earliest occurrence rather than pairwise, so the cost is linear in the number of
   copies even for a passage in a third of all documents. Merge the later windows into runs and remove them.

Only hashes and positions are shuffled until the runs to remove are joined back to the texts.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hourbook.llm.corpus import ROW_KEY, join_decisions, row_key
from hourbook.llm.texts import apply_text_udf
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise

_HASH_BYTES = 16
_LINES_SCHEMA = "hashes binary, words array<int>, line_nos array<int>, selected array<struct<at: int, fingerprint: long>>"
_SPANS_SCHEMA = "array<struct<content: binary, first_line: int, last_line: int>>"


@dataclass(frozen=True)
class Winnowing:
    """Winnowing with minimum run length thresholds. Shorter repeats, such as headings or greetings, are kept."""

    min_lines: int = 3
    min_words: int = 25

    def __post_init__(self):
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError("A run needs at least one line and one word.")

    def _window_from(
        self, words: list[int], anchor: int, step: int
    ) -> tuple[int, int] | None:
        pos, word_count = anchor, 0
        while 0 <= pos < len(words):
            word_count += words[pos]
            if word_count >= self.min_words or abs(pos - anchor) + 1 >= self.min_lines:
                return min(pos, anchor), max(pos, anchor)
            pos += step
        return None

    def select(
        self, hashes: list[bytes], words: list[int]
    ) -> dict[int, set[tuple[int, int]]]:
        """Map the position of each window's minimum hash (rightmost on ties) to the windows that selected it."""
        selected = {}
        windows = {
            self._window_from(words, anchor, step)
            for anchor in range(len(words))
            for step in (1, -1)
        }
        for first, last in windows - {None}:
            selected.setdefault(
                min(range(last, first - 1, -1), key=hashes.__getitem__), set()
            ).add((first, last))
        return selected

    def fingerprint(self, texts: pa.Array) -> dict[str, list]:
        """Return each text's fingerprints and the hashes, word counts and line numbers of its non-blank lines."""
        result = {"hashes": [], "words": [], "line_nos": [], "selected": []}
        for text in texts.cast(pa.large_binary()).to_pylist():
            lines = {
                line_no: line
                for line_no, line in enumerate(map(bytes.strip, text.split(b"\n")))
                if line
            }
            hashes = [xxhash.xxh3_128_digest(line) for line in lines.values()]
            words = [
                len(line.split(maxsplit=self.min_words)) for line in lines.values()
            ]
            positions = sorted(self.select(hashes, words))
            result["hashes"].append(b"".join(hashes))
            result["words"].append(words)
            result["line_nos"].append(list(lines))
            result["selected"].append(
                [
                    (pos, int.from_bytes(hashes[pos][-8:], signed=True))
                    for pos in positions
                ]
            )
        return result

    def extend(
        self, hashes: bytes, words: list[int], line_nos: list[int], matched: list[int]
    ) -> list[tuple]:
        """Extend matched fingerprints to their windows and return each window's hash, first line and last line."""
        line_hashes = [
            hashes[start : start + _HASH_BYTES]
            for start in range(0, len(hashes), _HASH_BYTES)
        ]
        windows = self.select(line_hashes, words)
        return [
            (
                xxhash.xxh3_128_digest(b"".join(line_hashes[first : last + 1])),
                line_nos[first],
                line_nos[last],
            )
            for pos in matched
            for first, last in windows[pos]
        ]


def _matched_positions(lines: DataFrame) -> DataFrame:
    """Return the positions in each document whose fingerprint occurs more than once in the corpus."""
    positions = lines.select(*ROW_KEY, inline("selected"))
    duplicate_fingerprints = (
        positions.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    matched = look_up(positions, duplicate_fingerprints, "fingerprint", "left_semi")
    return matched.groupBy(ROW_KEY).agg(collect_set("at").alias("matched"))


def _extend_matches(lines: DataFrame, winnowing: Winnowing) -> DataFrame:
    arrow_type = pa.list_(
        pa.struct(
            [
                ("content", pa.binary()),
                ("first_line", pa.int32()),
                ("last_line", pa.int32()),
            ]
        )
    )

    @arrow_udf(_SPANS_SCHEMA)
    def extend(documents: pa.Array) -> pa.Array:
        return pa.array(
            [winnowing.extend(**document.as_py()) for document in documents], arrow_type
        )

    matched = look_up(lines, _matched_positions(lines), ROW_KEY, "inner")
    return matched.select(
        *ROW_KEY, inline(extend(struct("hashes", "words", "line_nos", "matched")))
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into runs."""

    @arrow_udf("array<struct<first_line: int, last_line: int>>")
    def merge_intervals(documents: pa.Array) -> pa.Array:
        merged = []
        for document in documents:
            runs = []
            for window in document.as_py():
                if runs and window["first_line"] <= runs[-1]["last_line"] + 1:
                    runs[-1]["last_line"] = max(
                        runs[-1]["last_line"], window["last_line"]
                    )
                else:
                    runs.append(window)
            merged.append(runs)
        return pa.array(merged, documents.type)

    return merge_intervals(sort_array(windows))


def find_repeated_runs(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return the `ROW_KEY` and sorted `removed_runs` of each document that repeats an earlier run."""
    fingerprinted = docs.select(
        *row_key(),
        apply_text_udf("text", winnowing.fingerprint, _LINES_SCHEMA).alias("lines")
    )
    lines = materialise(fingerprinted.select(*ROW_KEY, "lines.*"))
    spans = materialise(_extend_matches(lines, winnowing))
    position = struct(*ROW_KEY, "first_line")
    earliest = spans.groupBy("content").agg(F.min(position).alias("earliest"))
    duplicates = look_up(spans, earliest, "content", "inner").filter(
        position > col("earliest")
    )
    windows = duplicates.groupBy(ROW_KEY).agg(
        collect_set(struct("first_line", "last_line")).alias("windows")
    )
    return windows.select(
        *ROW_KEY, _merge_windows(col("windows")).alias("removed_runs")
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def get_lines_outside_runs(lines: Column) -> Column:
        starts = array_prepend(
            transform(runs["last_line"], lambda line_no: line_no + 1), 0
        )
        ends = array_append(runs["first_line"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Passing the lines as the argument of a lambda splits the text once instead of once per run.
    retained_lines = transform(array(split(text, "\n")), get_lines_outside_runs)[0]
    return when(size(runs) == 0, text).otherwise(array_join(retained_lines, "\n"))


def _with_deduplicated_text(docs: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return each document as a `row` struct with deduplicated text, along with its `removed_runs`."""
    joined = join_decisions(docs, find_repeated_runs(docs, winnowing), "left")
    runs = coalesce("removed_runs", array())
    deduplicated_row = col("row").withField("text", _remove_runs(col("row.text"), runs))
    return joined.select(deduplicated_row.alias("row"), runs.alias("removed_runs"))


def remove_repeated_lines(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Remove from `text` every qualifying run of lines that also starts at an earlier position.

    Positions are ordered by `doc_id` (nulls last; ties broken by text hash) and then by line, so repeats within a
    document are removed too, and the first occurrence of every line is kept. Comparison ignores leading and trailing
    ASCII whitespace. Blank lines do not interrupt a run, and are removed if they fall inside one of its windows.

    Adds or overwrites `removed_runs` (the zero-based first and last line of each run) and `n_removed_lines`.
    No rows are dropped: null and empty texts are unchanged, and a fully duplicated text is left with no words. Rows
    with the same id and text count as one document and get the same result. Long texts are processed in full. Empty
    input produces an empty result.
    """
    runs = col("removed_runs")
    n_removed = aggregate(
        runs,
        lit(0).cast("long"),
        lambda n, run: n + run["last_line"] - run["first_line"] + 1,
    )
    deduplicated = _with_deduplicated_text(
        docs.drop("removed_runs", "n_removed_lines"), winnowing
    )
    return deduplicated.select("row.*", runs, n_removed.alias("n_removed_lines"))


def deduplicate_lines(docs: DataFrame, winnowing: Winnowing = Winnowing()) -> DataFrame:
    """Deduplicate like `remove_repeated_lines`, but add no columns and drop documents that become blank."""
    deduplicated = _with_deduplicated_text(docs, winnowing)
    return deduplicated.filter(
        (size("removed_runs") == 0) | col("row.text").rlike(r"\S")
    ).select("row.*")
