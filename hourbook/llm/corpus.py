"""Helpers for reading corpus tables and joining decisions computed on narrow projections back to the documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from hourbook.operators.joins import never_broadcast

ROW_KEY = ["row_id", "row_hash"]

_MAX_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory `<table_name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, which identify documents even when `doc_id` is null or duplicated.

    The columns are never null and sort by `doc_id` with nulls last. Rows with the same id and text share a key.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("row_id"),
        xxhash64("doc_id", "text").alias("row_hash"),
    ]


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join the documents to `decisions` on `ROW_KEY`. That table grows with the corpus, so it is never broadcast.

    Document columns are nested in a `row` struct to avoid name collisions with the columns of `decisions`.
    """
    return docs.select(*row_key(), struct("*").alias("row")).join(
        never_broadcast(decisions), ROW_KEY, how
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))
