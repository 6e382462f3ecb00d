"""Build training batches from raw documents: language ID, quality filtering, line and near deduplication, packing.

Each stage consumes the output of the previous stage. All but the last preserve the input columns, including any extra
ones. Handling of nulls, ties and duplicate rows is documented on the operator that each stage calls. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hourbook.jobs import with_job_settings
from hourbook.llm.corpus import read_corpus_table
from hourbook.llm.language import fit_language_model, filter_identified_documents
from hourbook.llm.minhash import drop_near_duplicates
from hourbook.llm.packing import plan_batches
from hourbook.llm.quality_rules import filter_by_quality
from hourbook.llm.winnowing import deduplicate_lines
from hourbook.operators.lineage import create_scratch_folder, short_lived_tables


@with_job_settings
def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the `lang` labels, and drop documents that are ambiguous or contain no letters."""
    return filter_identified_documents(docs, fit_language_model(docs))


@with_job_settings
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return filter_by_quality(docs)


@with_job_settings
def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences, drop documents with no remaining lines, and recompute `n_chars`."""
    return deduplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


@with_job_settings
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


@with_job_settings
def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to each sequence of each document."""
    return plan_batches(docs)


PIPELINE_STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table, writing each stage's output as Parquet for the next to read.

    Outputs are written to the new directory `stages_dir`, one subdirectory per stage. If it is omitted, they are kept
    only for the lifetime of the application. A stage's intermediate tables are removed once its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    stages_dir = stages_dir or create_scratch_folder(spark)
    for name, stage in PIPELINE_STAGES:
        with short_lived_tables():
            stage(spark, docs, sf_dir).write.parquet(f"{stages_dir}/{name}")
        docs = spark.read.parquet(f"{stages_dir}/{name}")
    return docs
