"""Map the cells below a header to column names, validate them and aggregate them into rows."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    get,
    length,
    map_from_entries,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from hourbook.functions.text import is_date, is_decimal, is_integer
from hourbook.jobs import job
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.sheets.headers import (
    LOADED,
    MISSING_COLUMN,
    non_blank_cells,
    find_headers,
    header_status,
)
from hourbook.sheets.layout import (
    ROW_KEYS,
    TAB_KEYS,
    TABS,
    Tab,
    declared_names,
    per_tab,
)
from hourbook.sources.schemas import CELLS
from hourbook.sources.tables import read_table


def body_cells(
    cells: DataFrame, headers: DataFrame, tabs: Sequence[Tab] = TABS
) -> DataFrame:
    """Return the non-blank cells below the given headers, each with its `column_name`."""
    regions_df = headers.select(
        *TAB_KEYS, "header_row", "start_col", "end_col", "column_names"
    )
    return (
        look_up(non_blank_cells(cells, tabs), regions_df, TAB_KEYS, "inner")
        .filter(col("row_no") > col("header_row"))
        .filter(col("col_no").between(col("start_col"), col("end_col")))
        .withColumn(
            "column_name", get("column_names", col("col_no") - col("start_col"))
        )
        .select(*ROW_KEYS, "col_no", "column_name", "value")
    )


def _validation_error_for_type(
    value: Column, data_type: DataType, max_length: int | None
) -> Column:
    overflows = trim(value).try_cast(data_type).isNull()
    match data_type:
        case StringType():
            return when(length(value) > max_length, "too_long")
        case DateType():
            return when(~is_date(value), "not_date")
        case IntegralType():
            return when(~is_integer(value), "not_integer").when(
                overflows, "out_of_range"
            )
        case DecimalType():
            return when(~is_decimal(value), "not_decimal").when(
                overflows, "out_of_range"
            )
    raise ValueError(f"Cells cannot be loaded as {data_type.simpleString()}.")


def _validation_error(tab: Tab) -> Column:
    """Return the validation error for `value` in the tab's `column_name` column, or null if it is valid."""
    names_by_rule = defaultdict(list)
    for column in tab.schema:
        names_by_rule[column.dataType, tab.text_limits.get(column.name)].append(
            column.name
        )
    errors = [
        when(
            col("column_name").isin(names),
            _validation_error_for_type(col("value"), *rule),
        )
        for rule, names in names_by_rule.items()
    ]
    return coalesce(*errors)


def validate_cells(
    cells: DataFrame, headers: DataFrame, tabs: Sequence[Tab] = TABS
) -> DataFrame:
    """Return the body cells in declared columns with a rejection `reason`, which is null for valid cells."""
    return (
        body_cells(cells, headers, tabs)
        .filter(array_contains(declared_names(tabs), col("column_name")))
        .withColumn("reason", per_tab(tabs, _validation_error))
    )


def values_by_name() -> Column:
    """Aggregate the body cells of one sheet row into a map from column name to raw value."""
    return map_from_entries(collect_list(struct("column_name", "value")))


def typed_columns(values: Column, tab: Tab) -> list[Column]:
    """Extract and cast the tab's declared columns from a map of validated strings. Text columns are not trimmed."""
    return [
        (
            values[column.name].alias(column.name)
            if isinstance(column.dataType, StringType)
            else trim(values[column.name]).try_cast(column.dataType).alias(column.name)
        )
        for column in tab.schema
    ]


def headers_with_valid_names(cells: DataFrame, tabs: Sequence[Tab] = TABS) -> DataFrame:
    """Return the headers whose column names are all non-empty and unique, even if declared columns are missing."""
    return materialise(find_headers(cells, tabs)).filter(
        header_status(tabs).isin(LOADED, MISSING_COLUMN)
    )


def untyped_records(cells: DataFrame, tabs: Sequence[Tab] = TABS) -> DataFrame:
    """Return one row per non-blank sheet row, with parallel `column_names` and `cell_values` arrays."""
    headers = headers_with_valid_names(cells, tabs)
    rows_df = (
        body_cells(cells, headers, tabs)
        .groupBy(*ROW_KEYS)
        .agg(values_by_name().alias("values"))
    )
    values = transform("column_names", lambda name: col("values")[name])
    return look_up(rows_df, headers, TAB_KEYS, "inner").select(
        *ROW_KEYS, "column_names", values.alias("cell_values")
    )


@job
def sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every sheet row as raw text, including columns that are not in the declared schema.

    Returns one row per non-blank sheet row below a usable header, with parallel arrays of column names and cell
    values (null for blank cells). Values are not validated, so total rows and pasted headers are included.
    """
    return untyped_records(read_table(spark, data_dir, CELLS))
