"""Incremental maintenance of a typed table from a stream of spreadsheet cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourbook.jobs import job
from hourbook.sheets.headers import non_blank_cells
from hourbook.sheets.layout import ORDER_FORM_TAB, Tab
from hourbook.sheets.loader import typed_records
from hourbook.sources.layered import LayeredTable
from hourbook.sources.schemas import CELLS
from hourbook.sources.tables import stream_table
from hourbook.sources.warehouse import Warehouse
from hourbook.streaming.live import LiveTable, maintain_derived_table


def live_sheet_table(cells: DataFrame, tab: Tab, warehouse: Warehouse) -> LiveTable:
    """Maintain the records of one tab across all workbooks in the table `live_<table>`.

    A new cell can complete a row, invalidate it, or move the header, so its whole tab is reloaded.
    """
    schema = StructType(
        [cells.schema["workbook_id"], cells.schema["row_no"], *tab.schema]
    )
    table = LayeredTable(
        warehouse, f"live_{tab.table}", schema, ["workbook_id"], replacing=True
    )
    return maintain_derived_table(
        cells,
        table,
        lambda batch: non_blank_cells(batch, [tab]),
        lambda seen, _new: typed_records(seen, tab),
    )


@job
def stream_order_form_sheets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the typed order forms in `live_sheets_order_forms` with newly arrived cells.

    Cells may arrive in any order, even a tab's body before its header. Records invalidated by a later cell are removed,
    so the table always matches `load_order_forms_sheet` over the cells received so far.
    """
    cells = stream_table(spark, data_dir, CELLS)
    return live_sheet_table(
        cells, ORDER_FORM_TAB, Warehouse.open(spark, warehouse_dir)
    ).catch_up()
