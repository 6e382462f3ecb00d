"""Test the LLM jobs on sample tables against reference implementations and held-out labels."""

import base64
import hashlib
import os
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
import tokenizers

from hourbook.jobs import all_jobs
from hourbook.llm import queries
from hourbook.llm.bpe import DEFAULT_VOCABULARY
from tests.llm.plainly import (
    COUNT_COLUMNS,
    are_near_duplicates,
    brute_force_components,
    plain_counts,
    shingle_set,
    words_in,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return samples["medium"]


@pytest.fixture(scope="module")
def docs(folder) -> pd.DataFrame:
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    return (
        pd.read_parquet(f"{folder}/documents.parquet")
        .merge(labels, how="left")
        .set_index("doc_id")
        .sort_index()
    )


def collect_by_doc_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("doc_id").sort_index()


def test_registers_ten_llm_jobs_separately_from_billing_jobs():
    llm_jobs = all_jobs(["hourbook.llm"])
    assert len(llm_jobs) == 10 and not llm_jobs.keys() & all_jobs().keys()


def test_document_languages(spark, folder, docs):
    result = collect_by_doc_id(queries.document_languages(spark, folder))
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in docs.index
    ]
    assert (result.lang_pred == docs.lang)[result.held_out].mean() > 0.98
    assert result.accepted.mean() > 0.99 and result.score.between(0, 1).all()


def test_quality_scores(spark, folder, docs):
    result = collect_by_doc_id(queries.quality_scores(spark, folder))
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in docs.index
    ]
    assert (result.predicted == docs.quality)[
        result.held_out & docs.quality.notna()
    ].mean() > 0.97
    assert (result.predicted == (result.score >= 0.3)).all() and result.score.between(
        0, 1
    ).all()


def test_quality_verdicts(spark, folder, docs):
    result = collect_by_doc_id(queries.quality_verdicts(spark, folder))
    assert list(result[COUNT_COLUMNS].itertuples(index=False, name=None)) == list(
        map(plain_counts, docs.text)
    )
    assert result.kept[(docs.quality == 1) & ~result.base_failed].mean() > 0.99
    assert result.kept[docs.quality == 0].mean() < 0.05


def test_near_duplicate_documents(spark, folder, docs):
    shingle_sets = docs.text.map(shingle_set).to_dict()
    result = collect_by_doc_id(queries.near_duplicate_documents(spark, folder))
    component_ids = brute_force_components(
        list(shingle_sets),
        lambda a, b: are_near_duplicates(shingle_sets[a], shingle_sets[b]),
    )
    assert result.component_id.to_dict() == component_ids
    assert (
        result.n_shingles.tolist() == list(map(len, shingle_sets.values()))
        and not result.kept.all()
    )


def test_deduplicated_lines_and_batches(spark, folder, docs):
    def get_long_lines(texts: pd.Series) -> list[str]:
        return [
            line.strip()
            for text in texts
            for line in text.split("\n")
            if len(words_in(line)) >= 25
        ]

    result = collect_by_doc_id(queries.deduplicated_lines(spark, folder))
    assert (
        get_long_lines(result.text)
        == list(dict.fromkeys(get_long_lines(docs.text)))
        != get_long_lines(docs.text)
    )
    batches = collect_by_doc_id(queries.length_bucket_batches(spark, folder))
    assert (
        batches.n_tokens.sum()
        == docs.text.map(words_in).map(len).sum()
        > 0.85 * batches.padded_length.sum()
    )


def test_token_round_trip(spark, folder, docs):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )

    def build_expected_row(text: str) -> tuple:
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    result = collect_by_doc_id(queries.token_round_trip(spark, folder))
    assert list(result.itertuples(index=False, name=None)) == list(
        map(build_expected_row, docs.text)
    )


def test_archive_pages(spark, folder):
    pages = pd.read_parquet(f"{folder}/pages.parquet")
    assert sorted(map(tuple, queries.archive_pages(spark, folder).collect())) == sorted(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response",
            None,
        )
        for page_id, payload in zip(pages.page_id, pages.html.str.encode("utf-8"))
    )


def test_url_verdicts(spark, folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/pages.parquet").create_view("pages")
        assert_same_rows(
            queries.url_verdicts(spark, folder),
            pa.table(conn.sql(queries.URL_VERDICTS_SQL)),
        )
