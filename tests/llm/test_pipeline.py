"""Test that each corpus pipeline stage removes only the expected content."""

import random

import corpus_pipeline
from hourbook.operators.lineage import materialise
from tests.llm.made_up import DOCUMENT_SCHEMA, SYLLABLES, generate_prose, table


def test_each_stage_filters_previous_stage_output(spark):
    rng = random.Random(1)
    languages = {n: ("en", "de")[n % 2] for n in range(60)}
    texts = {
        n: generate_prose(rng, 160, SYLLABLES[language])
        for n, language in languages.items()
    }
    passage = generate_prose(rng, 60, per_line=60)
    unique_text = generate_prose(rng, 90)
    texts[0] += f"\n{passage}"
    # Add synthetic defects. The near duplicate differs in every line, so line deduplication leaves it unchanged.
    texts |= {
        100: None,
        101: "1234 " * 50,
        102: "too short",
        103: generate_prose(rng, 100).replace(" ", "### "),
    }
    texts |= {
        104: texts[2],
        105: f"{passage}\n{unique_text}",
        106: texts[4].lower(),
        None: generate_prose(rng, 5000),
    }
    rows = [
        (n, text, languages.get(n, "en"), "web", len(text or ""), n)
        for n, text in texts.items()
    ]
    docs = table(spark, f"{DOCUMENT_SCHEMA}, kept long", rows + rows[6:7])

    removed_ids, expected_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_docs, docs = docs, materialise(stage(spark, docs, "unused"))
        removed_ids[name] = sorted(
            row.doc_id
            for row in input_docs.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        )
        assert docs.dtypes == expected_dtypes
    assert removed_ids == {
        "language_id": [100, 101],
        "quality_rules": [102, 103],
        "line_dedup": [104],
        "near_dedup": [6, 106],
    }
    output_rows = docs.collect()
    texts[105] = unique_text
    assert all(
        (row.text, row.n_chars, row.kept)
        == (texts[row.doc_id], len(row.text), row.doc_id)
        for row in output_rows
    )
    token_counts = (
        corpus_pipeline.packing(spark, docs, "unused").groupBy("doc_id").sum("n_tokens")
    )
    assert dict(token_counts.collect()) == {
        row.doc_id: len(row.text.split()) for row in output_rows
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
