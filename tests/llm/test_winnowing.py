"""Test winnowing line deduplication against a brute-force search over all runs of consecutive lines."""

import random

import pytest

from hourbook.llm.winnowing import Winnowing, deduplicate_lines, remove_repeated_lines
from tests.llm.made_up import generate_prose, table

TEXT_SCHEMA = "doc_id long, text string"


def reference_remove_repeats(texts: list[str], winnowing: Winnowing) -> list[str]:
    """Remove duplicate runs that meet the line or word threshold by checking each run against all earlier ones."""
    seen, results = set(), []
    for lines in (text.split("\n") for text in texts):
        removed_indices = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                meets_threshold = (
                    len(run) >= winnowing.min_lines
                    or len(" ".join(run).split()) >= winnowing.min_words
                )
                if meets_threshold and run in seen:
                    removed_indices.update(range(start, end))
                seen.add(run)
        results.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed_indices)
        )
    return results


@pytest.mark.parametrize("winnowing", [Winnowing(), Winnowing(5, 12)], ids=str)
def test_line_deduplication_matches_brute_force(spark, winnowing):
    rng = random.Random(7)
    common_lines = [
        generate_prose(rng, n_words) for n_words in (1, 1, 2, 2, 3, 3, 5, 8, 11, 14, 30)
    ]
    texts = [
        "\n".join(
            rng.choice([*common_lines, generate_prose(rng, 6), generate_prose(rng, 6)])
            for _ in range(rng.randint(1, 25))
        )
        for _ in range(150)
    ]
    rows = sorted(
        remove_repeated_lines(
            table(spark, TEXT_SCHEMA, enumerate(texts)), winnowing
        ).collect()
    )
    assert [row.text for row in rows] == reference_remove_repeats(texts, winnowing)
    assert [row.n_removed_lines for row in rows] == [
        len(text.splitlines()) - len(row.text.splitlines())
        for text, row in zip(texts, rows)
    ]


def test_keeps_only_first_occurrence_of_common_passage(spark):
    rng = random.Random(8)
    passage = generate_prose(rng, 55, per_line=60)
    unique_texts = [generate_prose(rng, 30) for _ in range(400)]
    docs = table(
        spark,
        TEXT_SCHEMA,
        [(n, f"{text}\n{passage}\nThanks.") for n, text in enumerate(unique_texts)],
    )
    rows = sorted(remove_repeated_lines(docs).collect())
    assert [row.text for row in rows] == [
        f"{unique_texts[0]}\n{passage}\nThanks.",
        *unique_texts[1:],
    ]
    assert [tuple(run) for run in rows[1].removed_runs] == [(1, 2)]


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = generate_prose(random.Random(9), 100_000, per_line=10)
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "new\n a\r\n\nb \nc\n\nend"),
        (None, "a\nb\nc\nlast"),
        (3, None),
        (4, ""),
        (5, "\n\n\n\n\n\n\n"),
        (6, "x\nx\nx\nx\nx"),
        (7, long_text),
        (8, long_text),
        (9, "a\nb"),
    ]
    docs = table(
        spark,
        f"{TEXT_SCHEMA}, row int, row_id int, removed_runs int",
        [(*row, 1, 2, 3) for row in rows],
    )
    expected = dict(rows) | {2: "new\n\nend", None: "last", 6: "x", 8: ""}
    result = remove_repeated_lines(docs).collect()
    assert len(result) == len(rows) and all(
        (row.text, row.row_id) == (expected[row.doc_id], 2) for row in result
    )
    deduplicated = deduplicate_lines(docs).collect()
    assert len(deduplicated) == len(rows) - 1 and all(
        row[1:] == (expected[row.doc_id], 1, 2, 3) for row in deduplicated
    )
    assert remove_repeated_lines(docs.limit(0)).collect() == []
