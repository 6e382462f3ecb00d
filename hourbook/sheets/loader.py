"""Load the tabs of all workbooks into typed tables.

An invalid header rejects the whole tab, while an invalid cell quarantines only its row. Tables are overwritten
rather than appended to, so loads are idempotent and can be rerun after an interruption.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    collect_list,
    count_if,
    lit,
    size,
    struct,
    when,
)

from hourbook.functions.amounts import zero_if_null
from hourbook.jobs import job
from hourbook.operators.lineage import materialise
from hourbook.sheets.headers import (
    LOADED,
    find_headers,
    header_status,
    with_missing_tabs,
)
from hourbook.sheets.layout import (
    ORDER_FORM_TAB,
    ROW_KEYS,
    TAB_KEYS,
    TABS,
    USERS_TAB,
    Tab,
    per_tab,
)
from hourbook.sheets.records import validate_cells, typed_columns, values_by_name
from hourbook.sources.schemas import CELLS
from hourbook.sources.tables import read_table
from hourbook.sources.warehouse import Warehouse

SKIPPED = "skipped"

# Log and quarantine table names are prefixed so that loads of different tabs can share a warehouse.
ALL_TABS_PREFIX = "sheet"
LOG_TABLE = "{}_load_log"
QUARANTINE_TABLE = "{}_rejected_rows"

REJECTED_CELLS_TABLE = "sheet_rejected_cells"


class RejectedTabsError(ValueError):
    """Raised when one or more tabs are rejected during a strict load."""


@dataclass(frozen=True)
class LoadResult:
    """The saved output of a load: records by table name, quarantined rows and one log row per tab.

    Quarantined rows keep the raw text of all declared columns in `values` and their validation errors in `faults`.
    """

    tables: Mapping[str, DataFrame]
    rejected_rows: DataFrame
    log: DataFrame


def _is_valid() -> Column:
    return size("faults") == 0


def _parse_sheet_rows(
    cells: DataFrame, headers: DataFrame, tabs: Sequence[Tab]
) -> DataFrame:
    """Parse the cells below the accepted `headers` into sheet rows, collecting validation errors in `faults`.

    Valid rows are cast and nested in the `records` struct under their table name. Only invalid rows keep their raw
    text in `values`.
    """
    error = when(col("reason").isNotNull(), struct("column_name", "value", "reason"))
    values = col("values")
    record_structs = [
        when(
            (col("tab") == tab.name) & _is_valid(), struct(*typed_columns(values, tab))
        ).alias(tab.table)
        for tab in tabs
    ]
    return (
        validate_cells(cells, headers, tabs)
        .groupBy(*ROW_KEYS)
        .agg(values_by_name().alias("values"), collect_list(error).alias("faults"))
        .withColumns(
            {"records": struct(*record_structs), "values": when(~_is_valid(), values)}
        )
    )


def _valid_records(parsed_df: DataFrame, tab: Tab) -> DataFrame:
    valid_df = parsed_df.filter((col("tab") == tab.name) & _is_valid())
    return valid_df.withColumn("record", col("records")[tab.table]).select(
        "workbook_id", "row_no", "record.*"
    )


def _with_status(headers: DataFrame, tabs: Sequence[Tab]) -> DataFrame:
    """Add each tab's `status`, marking all tabs after a workbook's first rejected tab as skipped."""
    load_order = array_position(lit([tab.name for tab in tabs]), col("tab"))
    preceding_window = (
        Window.partitionBy("workbook_id")
        .orderBy(load_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_prior_rejection = bool_or(col("status") != LOADED).over(preceding_window)
    status_df = headers.withColumn("status", header_status(tabs))
    return status_df.withColumn(
        "status", when(has_prior_rejection, SKIPPED).otherwise(col("status"))
    )


def _build_load_log(
    status_df: DataFrame, parsed_df: DataFrame, tabs: Sequence[Tab]
) -> DataFrame:
    counts_df = parsed_df.groupBy(*TAB_KEYS).agg(
        count_if(_is_valid()).alias("sound"), count_if(~_is_valid()).alias("faulty")
    )
    return status_df.join(counts_df, TAB_KEYS, "left").select(
        *TAB_KEYS,
        per_tab(tabs, lambda tab: lit(tab.table)).alias("target_table"),
        "status",
        zero_if_null("sound").alias("rows_loaded"),
        zero_if_null("faulty").alias("rows_rejected"),
    )


def _require_all_loaded(status_df: DataFrame) -> None:
    rejected_df = status_df.filter(~col("status").isin(LOADED, SKIPPED)).select(
        *TAB_KEYS, "status"
    )
    if sample_rows := rejected_df.orderBy(TAB_KEYS).take(5):
        examples = "; ".join(
            f"{tab} of workbook {workbook_id}: {status}"
            for workbook_id, tab, status in sample_rows
        )
        raise RejectedTabsError(
            f"{rejected_df.count()} tabs were refused, so nothing was loaded. {examples}"
        )


def accepted_headers(cells: DataFrame, tabs: Sequence[Tab] = TABS) -> DataFrame:
    """Return the headers that pass schema validation, checking each tab independently."""
    return materialise(find_headers(cells, tabs)).filter(header_status(tabs) == LOADED)


def typed_records(cells: DataFrame, tab: Tab) -> DataFrame:
    """Return one tab's valid, typed records with their `workbook_id` and `row_no`, without overwriting any table."""
    return _valid_records(
        _parse_sheet_rows(cells, accepted_headers(cells, [tab]), [tab]), tab
    )


def load_tabs(
    cells: DataFrame,
    warehouse: Warehouse,
    tabs: Sequence[Tab] = TABS,
    prefix: str = ALL_TABS_PREFIX,
    headers: DataFrame | None = None,
    strict: bool = False,
) -> LoadResult:
    """Load `tabs` in order from every workbook. Pass `headers` to override detection by `find_headers`.

    With `strict`, a rejected tab raises `RejectedTabsError` before any table is overwritten.
    """
    if headers is None:
        headers = find_headers(cells, tabs)
    status_df = materialise(_with_status(with_missing_tabs(headers, cells, tabs), tabs))
    if strict:
        _require_all_loaded(status_df)
    parsed_df = materialise(
        _parse_sheet_rows(cells, status_df.filter(col("status") == LOADED), tabs)
    )
    valid_dfs = {tab.table: _valid_records(parsed_df, tab) for tab in tabs}
    quarantine_table = QUARANTINE_TABLE.format(prefix)
    saved_dfs = warehouse.save_all(
        valid_dfs | {quarantine_table: parsed_df.filter(~_is_valid()).drop("records")}
    )
    # Write the log last so that it never reports rows as loaded when their write failed.
    log_df = warehouse.save(
        LOG_TABLE.format(prefix), _build_load_log(status_df, parsed_df, tabs)
    )
    return LoadResult(
        {name: saved_dfs[name] for name in valid_dfs},
        saved_dfs[quarantine_table],
        log_df,
    )


def _load_one_tab(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    tab: Tab,
    strict: bool,
) -> DataFrame:
    cells = read_table(spark, data_dir, CELLS)
    warehouse = Warehouse.open(spark, warehouse_dir)
    return load_tabs(cells, warehouse, [tab], tab.table, strict=strict).tables[
        tab.table
    ]


@job
def load_users_sheet(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the typed table `sheets_users` with the Users tab of every workbook.

    A tab is rejected if it has no header, has an empty or duplicate column name, or lacks a declared column. The
    reason is logged in `sheets_users_load_log`. Rows with a non-integer id or text over the length limit are
    quarantined in `sheets_users_rejected_rows`. Returns the loaded rows with their source workbook and row number.
    With `strict`, a rejected tab fails the job and leaves the table unchanged.
    """
    return _load_one_tab(spark, data_dir, warehouse_dir, USERS_TAB, strict)


@job
def load_order_forms_sheet(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the typed table `sheets_order_forms` with the Order Form tab of every workbook.

    Dates must be valid and formatted as yyyy-MM-dd. Amounts must be plain numbers and are rounded to two decimal
    places. Rejected tabs are logged in `sheets_order_forms_load_log`, and rows with an invalid cell are quarantined
    in `sheets_order_forms_rejected_rows`. Returns the loaded rows with their source workbook and row number.
    With `strict`, a rejected tab fails the job and leaves the table unchanged.
    """
    return _load_one_tab(spark, data_dir, warehouse_dir, ORDER_FORM_TAB, strict)


@job
def load_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    tabs: Sequence[Tab] = TABS,
    strict: bool = False,
) -> DataFrame:
    """Load all configured tabs of every workbook into their target tables and return the load log.

    Tabs are processed in order. Once a tab is rejected, the workbook's remaining tabs are 'skipped'; other workbooks
    are unaffected. The log has one row per workbook and tab with its status and its loaded and rejected row counts.
    It is written to `sheet_load_log`, and quarantined rows to `sheet_rejected_rows`. With `strict`, a rejected tab
    fails the job and leaves all tables unchanged.
    """
    return load_tabs(
        read_table(spark, data_dir, CELLS),
        Warehouse.open(spark, warehouse_dir),
        tabs,
        strict=strict,
    ).log


@job
def sheet_rejected_cells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save every cell that fails validation, with its rejection reason, for the sheet's owner to fix.

    Covers every tab with a valid header, even if another tab in its workbook is rejected. The reasons are
    'not_integer', 'not_date', 'not_decimal', 'out_of_range' and 'too_long'. Blank cells are always valid.
    """
    cells = read_table(spark, data_dir, CELLS)
    invalid_df = (
        validate_cells(cells, accepted_headers(cells))
        .filter(col("reason").isNotNull())
        .drop("col_no")
    )
    return Warehouse.open(spark, warehouse_dir).save(REJECTED_CELLS_TABLE, invalid_df)
