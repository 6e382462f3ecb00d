"""Test that bucket boundaries minimise padding and batches contain every token once within the token budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from hourbook.llm.packing import optimal_boundaries, pack_batches, plan_batches
from tests.llm.made_up import EDGE_CASE_TEXTS, table
from tests.llm.plainly import words_in


def padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimise_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_batches_are_full_and_contain_every_token_once(spark):
    rng = random.Random(5)
    lengths = [(n, int(rng.lognormvariate(3, 1)) + 1) for n in range(400)]
    lengths += [(400, 64), (401, 128), (402, 10_000), (None, 70), *[(403, 20)] * 200]
    docs = table(spark, "doc_id long, n_tokens int, bucket string, rank int", lengths)
    rows = plan_batches(
        docs, col("n_tokens"), max_length=64, buckets=4, token_budget=256
    ).collect()

    expected_spans = Counter(
        (n, start, min(64, length - start))
        for n, length in lengths
        for start in range(0, length, 64)
    )
    assert (
        Counter((row.doc_id, row.first_token, row.n_tokens) for row in rows)
        == expected_spans
    )
    boundaries = optimal_boundaries(Counter(row.n_tokens for row in rows), 4)
    batches = defaultdict(list)
    for row in rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) * length <= 256 for (_, length), slots in batches.items())
    partial_batch_lengths = [
        length for (_, length), slots in batches.items() if len(slots) < 256 // length
    ]
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


def test_packed_batches_match_plan_and_preserve_all_tokens(spark):
    rng = random.Random(6)
    batch_options = {"max_length": 32, "buckets": 3, "token_budget": 128}
    rows = [
        (n, rng.choices(range(500), k=rng.randint(1, 90)))
        for n in [*range(60), 7, None]
    ]
    rows += [rows[0], (60, None), (61, []), (62, list(range(5000)))]
    docs = table(spark, "doc_id long, ids array<int>, serial int, slot string", rows)
    batches = pack_batches(docs, pad_id=-1, **batch_options).collect()

    chunks, assignments = Counter(), Counter()
    for batch in batches:
        assert len(batch.input_ids) * batch.padded_length <= 128
        slots = zip(
            batch.doc_ids,
            batch.first_tokens,
            batch.lengths,
            batch.input_ids,
            strict=True,
        )
        for slot, (doc_id, first_token, length, ids) in enumerate(slots):
            assert ids[length:] == [-1] * (batch.padded_length - length)
            chunks[doc_id, first_token, *ids[:length]] += 1
            assignments[doc_id, first_token, batch.batch_id, slot] += 1
    assert chunks == Counter(
        (n, start, *ids[start : start + 32])
        for n, ids in rows
        for start in range(0, len(ids or []), 32)
    )
    plan = plan_batches(docs, size("ids"), **batch_options).filter("n_tokens > 0")
    assert assignments == Counter(
        map(tuple, plan.select("doc_id", "first_token", "batch_id", "slot").collect())
    )
    assert pack_batches(docs.limit(0), pad_id=-1).collect() == []


def test_token_count_defaults_to_word_count_and_empty_texts_are_not_batched(spark):
    docs = table(spark, "doc_id long, text string", enumerate(EDGE_CASE_TEXTS))
    rows = sorted(plan_batches(docs).collect())
    assert [(row.n_tokens, row.batch_id is None) for row in rows] == [
        (len(words), not words) for words in map(words_in, EDGE_CASE_TEXTS)
    ]
    assert [
        row.batch_id for row in plan_batches(docs.filter("doc_id < 2")).collect()
    ] == [None, None]
    assert plan_batches(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="budget"):
        plan_batches(docs, max_length=100, token_budget=99)
