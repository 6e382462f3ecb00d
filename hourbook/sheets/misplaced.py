"""Detect headers that the loader misses by matching declared column names instead of the first header cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    lower,
    size,
    trim,
    when,
)

from hourbook.functions.text import column_name_for
from hourbook.jobs import job
from hourbook.operators.ordering import top_ranked
from hourbook.sheets.headers import LOADED, find_headers, header_status
from hourbook.sheets.layout import (
    TAB_KEYS,
    TABS,
    Tab,
    declared_names,
    first_header,
    per_tab,
)
from hourbook.sources.schemas import CELLS
from hourbook.sources.tables import read_table


def recognise_headers(
    cells: DataFrame, tabs: Sequence[Tab] = TABS, match_threshold: float = 0.5
) -> DataFrame:
    """Return the row in each configured tab that matches the most declared column names.

    The fraction of columns matched must exceed `match_threshold`. The search covers the entire tab and includes tabs
    whose actual name (`found_tab`) differs in case or surrounding spaces. Matching cells span `first_col` to
    `last_col`, and `key_col` is the position of the expected first header cell.
    """
    canonical_tab = coalesce(
        *(when(lower(trim("tab")) == tab.name.lower(), tab.name) for tab in tabs)
    )
    name = col("column_name")
    candidates_df = (
        cells.withColumns({"found_tab": col("tab"), "tab": canonical_tab})
        .withColumn("column_name", column_name_for(col("value")))
        .filter(array_contains(declared_names(tabs), name))
        .groupBy(*TAB_KEYS, "found_tab", "row_no")
        .agg(
            size(collect_set(name)).alias("columns_named"),
            F.min("col_no").alias("first_col"),
            F.max("col_no").alias("last_col"),
            F.min(
                when(name == column_name_for(first_header(tabs)), col("col_no"))
            ).alias("key_col"),
        )
        .filter(col("columns_named") > match_threshold * size(declared_names(tabs)))
    )
    rank_order = [
        col("found_tab") != col("tab"),
        desc("columns_named"),
        "found_tab",
        "row_no",
    ]
    return top_ranked(candidates_df, TAB_KEYS, rank_order, 1).drop("rank")


def explain_missed_headers(cells: DataFrame, tabs: Sequence[Tab] = TABS) -> DataFrame:
    """Return rejected tabs whose header the loader missed, with its position and the first applicable `cause`."""
    cause = (
        when(col("found_tab") != col("tab"), "tab_misnamed")
        .when(
            col("row_no") > per_tab(tabs, lambda tab: lit(tab.header_rows)),
            "too_far_down",
        )
        .when(
            col("last_col") > per_tab(tabs, lambda tab: lit(tab.header_columns)),
            "too_far_right",
        )
        .when(col("header_row").isNull(), "first_header_respelt")
        .when(col("header_row") != col("row_no"), "other_row_taken")
        .when(col("first_col") < col("start_col"), "columns_before_first_header")
        .when(col("last_col") > col("end_col"), "gap")
    )
    return (
        recognise_headers(cells, tabs)
        .join(find_headers(cells, tabs), TAB_KEYS, "left")
        .filter((header_status(tabs) != LOADED) & cause.isNotNull())
        .select(
            *TAB_KEYS,
            cause.alias("cause"),
            "found_tab",
            "row_no",
            "first_col",
            "last_col",
            "columns_named"
        )
    )


@job
def misplaced_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the actual header position in rejected tabs and why the loader missed it, for sheet owners to fix.

    The loader searches A1:Z100 for an exact match on the first header cell. This job searches the entire tab for a
    row matching most of the declared columns. Returns one row per rejected tab whose header was missed because the
    tab is misnamed, the row is outside the search range, the first header cell is spelt differently or not leftmost,
    a note was mistaken for the header, or the header has a gap.
    """
    return explain_missed_headers(read_table(spark, data_dir, CELLS))
