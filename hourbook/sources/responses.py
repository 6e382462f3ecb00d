"""Ingestion of spreadsheet API responses: JSON Lines files where each record holds a tab's variable-length rows.

A record for a range that does not start at cell A1 includes a 1-based `first_row` and `first_col`.
"""

import logging
import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode

from hourbook.jobs import job
from hourbook.operators.lineage import materialise
from hourbook.sources.schemas import CELLS
from hourbook.sources.warehouse import Warehouse

RESPONSE_SCHEMA = "workbook_id bigint, tab string, first_row int, first_col int, values array<array<string>>"

# Delay in seconds before each retry of a failed read.
RETRY_DELAYS = (1, 2)

logger = logging.getLogger(__name__)


def read_response_cells(spark: SparkSession, responses_dir: str) -> DataFrame:
    """Read responses as one row per non-empty cell, with 1-based positions. A malformed record fails the read."""
    return (
        spark.read.json(responses_dir, schema=RESPONSE_SCHEMA, mode="FAILFAST")
        .select(
            "workbook_id",
            "tab",
            "first_row",
            "first_col",
            posexplode("values").alias("row_offset", "row"),
        )
        .withColumn("row_no", coalesce("first_row", lit(1)) + col("row_offset"))
        .select(
            "workbook_id",
            "tab",
            "row_no",
            "first_col",
            posexplode("row").alias("col_offset", "value"),
        )
        .filter(col("value") != "")
        .withColumn("col_no", coalesce("first_col", lit(1)) + col("col_offset"))
        .select("workbook_id", "tab", "row_no", "col_no", "value")
    )


def _with_retries(
    read_fn: Callable[[], DataFrame], sleep: Callable[[float], None]
) -> DataFrame:
    for delay in RETRY_DELAYS:
        try:
            return read_fn()
        except (PySparkException, Py4JJavaError):
            logger.warning(
                "Could not read the responses; trying again in %s s.",
                delay,
                exc_info=True,
            )
            sleep(delay)
    return read_fn()


def load_responses(
    responses_dir: str,
    warehouse: Warehouse,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Save the responses as the cell table, named so that the warehouse can serve as the loader's data directory.

    Failed reads are retried because files may still be arriving. The existing cell table is overwritten only
    after all files have been read.
    """
    cells = _with_retries(
        lambda: materialise(read_response_cells(warehouse.spark, responses_dir)), sleep
    )
    return warehouse.save(f"{CELLS}.parquet", cells)


@job
def load_fetched_responses(
    spark: SparkSession, responses_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Convert JSON responses from a spreadsheet API into the cell table that the loader reads.

    Each non-empty string becomes a cell with its workbook, tab, row, column and unmodified text. A failed read is
    retried up to twice. Pass the warehouse to `load_workbooks` as its data directory.
    """
    return load_responses(responses_dir, Warehouse.open(spark, warehouse_dir))
