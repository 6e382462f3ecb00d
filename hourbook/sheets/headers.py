"""Header detection, column name normalisation and header validation."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_list,
    exists,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hourbook.functions.text import column_name_for, is_not_blank
from hourbook.jobs import job
from hourbook.sheets.layout import ROW_KEYS, TAB_KEYS, TABS, Tab, declared_names
from hourbook.sources.schemas import CELLS
from hourbook.sources.tables import read_table

LOADED = "loaded"
NO_HEADER = "no_header"
EMPTY_NAME = "empty_name"
REPEATED_NAME = "repeated_name"
MISSING_COLUMN = "missing_column"


def _matches_any_tab(tabs: Sequence[Tab], predicate: Callable[[Tab], Column]) -> Column:
    """Match cells in `tabs` that satisfy their tab's predicate. This form allows Parquet predicate pushdown."""
    return reduce(or_, ((col("tab") == tab.name) & predicate(tab) for tab in tabs))


def cells_in_column_range(cells: DataFrame, tabs: Sequence[Tab]) -> DataFrame:
    """Return the cells in the first `header_columns` columns of each configured tab."""
    return cells.filter(
        _matches_any_tab(tabs, lambda tab: col("col_no").between(1, tab.header_columns))
    )


def non_blank_cells(cells: DataFrame, tabs: Sequence[Tab]) -> DataFrame:
    """Return the non-blank cells from `cells_in_column_range`."""
    return cells_in_column_range(cells, tabs).filter(is_not_blank(col("value")))


def header_search_cells(cells: DataFrame, tabs: Sequence[Tab]) -> DataFrame:
    """Return the cells within each tab's header search range."""
    return cells_in_column_range(cells, tabs).filter(
        _matches_any_tab(tabs, lambda tab: col("row_no").between(1, tab.header_rows))
    )


def read_headers(
    cells: DataFrame, start_positions_df: DataFrame, tabs: Sequence[Tab] = TABS
) -> DataFrame:
    """Read each tab's header from its `row_no` and `start_col` in `start_positions_df` up to the first blank cell.

    Returns the header position, the raw `headers` and their normalised `column_names`. Only cells in the header
    row are aggregated, regardless of the tab's size.
    """
    sorted_cells = sort_array(
        collect_list(when(is_not_blank(col("value")), struct("col_no", "value")))
    )
    contiguous_cells = F.filter(
        sorted_cells, lambda cell, index: cell["col_no"] == col("start_col") + index
    )
    return (
        header_search_cells(cells, tabs)
        .join(start_positions_df, ROW_KEYS)
        .filter(col("col_no") >= col("start_col"))
        .groupBy(*TAB_KEYS, col("row_no").alias("header_row"), "start_col")
        .agg(contiguous_cells["value"].alias("headers"))
        .withColumn("end_col", col("start_col") + size("headers") - 1)
        .withColumn("column_names", transform("headers", column_name_for))
    )


def find_headers(cells: DataFrame, tabs: Sequence[Tab] = TABS) -> DataFrame:
    """Find each tab's header, starting at the first cell equal to its `first_header`. Omit tabs with no match."""
    start_positions_df = (
        header_search_cells(cells, tabs)
        .filter(_matches_any_tab(tabs, lambda tab: col("value") == tab.first_header))
        .groupBy(*TAB_KEYS)
        .agg(F.min(struct("row_no", col("col_no").alias("start_col"))).alias("first"))
        .select(*TAB_KEYS, "first.*")
    )
    return read_headers(cells, start_positions_df, tabs)


def with_missing_tabs(
    headers: DataFrame, cells: DataFrame, tabs: Sequence[Tab] = TABS
) -> DataFrame:
    """Add a row with null header fields for each workbook and configured tab missing from `headers`."""
    workbooks_df = cells.select("workbook_id").distinct()
    expected_tabs_df = workbooks_df.withColumn(
        "tab", explode(lit([tab.name for tab in tabs]))
    )
    return expected_tabs_df.join(headers, TAB_KEYS, "left")


def header_status(tabs: Sequence[Tab]) -> Column:
    """Return 'loaded' if the header passes schema validation, otherwise the first rejection reason."""
    names = col("column_names")
    return (
        when(names.isNull(), NO_HEADER)
        .when(exists(names, isnull), EMPTY_NAME)
        .when(size(array_distinct(names)) < size(names), REPEATED_NAME)
        .when(size(array_except(declared_names(tabs), names)) > 0, MISSING_COLUMN)
        .otherwise(LOADED)
    )


def is_repeated(name: Column) -> Column:
    """Check whether `name` appears more than once in the row's `column_names`."""
    return size(F.filter("column_names", lambda x: x == name)) > 1


def explode_header_cells(headers: DataFrame) -> DataFrame:
    """Explode headers into one row per cell, adding `col_no`, `header`, `column_name` and `problem`."""
    name = col("column_name")
    return (
        headers.select("*", posexplode("column_names").alias("offset", "column_name"))
        .withColumn("col_no", col("start_col") + col("offset"))
        .withColumn("header", get("headers", "offset"))
        .withColumn(
            "problem",
            when(name.isNull(), EMPTY_NAME).when(is_repeated(name), REPEATED_NAME),
        )
    )


@job
def sheet_header_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detected header position in each workbook's Users and Order Form tabs.

    A header starts at the first cell in A1:Z100, in row-major order, that exactly matches 'ID' or 'Account ID', and
    extends right up to the first blank cell. The position is null if the tab is missing or has no matching cell.
    """
    cells = read_table(spark, data_dir, CELLS)
    return with_missing_tabs(find_headers(cells), cells).select(
        *TAB_KEYS, "header_row", "start_col", "end_col"
    )


@job
def sheet_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the warehouse column name derived from each header cell.

    Names are normalised to snake_case. `problem` flags empty and duplicate names, either of which causes the whole
    tab to be rejected.
    """
    headers = find_headers(read_table(spark, data_dir, CELLS))
    return explode_header_cells(headers).select(
        *TAB_KEYS, "col_no", "header", "column_name", "problem"
    )
