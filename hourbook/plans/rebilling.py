"""Apply order form edits to the stored billing report incrementally, without a full recompute."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim

from hourbook.billing.orders import MAX_MONTHS, with_order_month
from hourbook.billing.report import price, reconcile
from hourbook.billing.tasks import ALL_ACCOUNTS, Scope
from hourbook.billing.work import monthly_work
from hourbook.functions.dates import month_start
from hourbook.functions.text import is_integer
from hourbook.jobs import job
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.plans.refresh import StoredReport, approved_in
from hourbook.sheets.headers import LOADED
from hourbook.sheets.layout import ORDER_FORM_TAB, ROW_KEYS
from hourbook.sheets.loader import load_tabs
from hourbook.sources.layered import LayeredTable
from hourbook.sources.partitioned import PartitionedTable
from hourbook.sources.schemas import CELLS
from hourbook.sources.tables import Sources, read_table
from hourbook.sources.warehouse import Warehouse

EDITED_FORMS_TAB = replace(ORDER_FORM_TAB, table="edited_order_forms")
PENDING_MONTHS_TABLE = "months_being_rebilled"

_FORM_KEYS = ["account_id", "order_form_id"]

logger = logging.getLogger(__name__)


def find_edited_months(
    old_forms: DataFrame, new_forms: DataFrame, max_months: int = MAX_MONTHS
) -> DataFrame:
    """Return each `account_id` and `month` on a form row whose count differs between the old and new forms."""
    columns = ORDER_FORM_TAB.schema.names
    edited = (
        old_forms.select(*columns, lit(-1).alias("sign"))
        .union(new_forms.select(*columns, lit(1)))
        .groupBy(*columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter(col("surplus") != 0)
    )
    return (
        with_order_month(edited, max_months)
        .select("account_id", col("order_month").alias("month"))
        .distinct()
    )


def get_forms_of_rejected_tabs(
    billed: DataFrame, loaded: DataFrame, rejected: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the `billed` forms of the `rejected` workbooks, except those whose ids were `loaded` from another one.

    A form that did not come from a sheet is assigned to the first rejected workbook that has both its ids in one row.
    """
    missing = look_up(
        billed, loaded.select(_FORM_KEYS).distinct(), _FORM_KEYS, "left_anti"
    )
    integer_cells = cells.join(rejected, "workbook_id", "left_semi").filter(
        is_integer(col("value"))
    )
    integer_cells = integer_cells.select(
        *ROW_KEYS, trim("value").try_cast("long")
    ).distinct()
    missing_keys = missing.select(_FORM_KEYS).distinct()
    matches = (
        look_up(
            integer_cells.toDF(*ROW_KEYS, "order_form_id"),
            missing_keys,
            "order_form_id",
            "inner",
        )
        .join(integer_cells.toDF(*ROW_KEYS, "account_id"), [*ROW_KEYS, "account_id"])
        .groupBy(_FORM_KEYS)
        .agg(F.min("workbook_id").alias("seen_in"))
    )
    assigned = look_up(missing, matches, _FORM_KEYS).withColumn(
        "workbook_id", coalesce("workbook_id", "seen_in")
    )
    return assigned.join(rejected, "workbook_id", "left_semi").select(billed.columns)


def rebill(
    table: PartitionedTable,
    sources: Sources,
    account_months: DataFrame,
    scope: Scope = ALL_ACCOUNTS,
) -> None:
    """Recompute `account_months` from `sources` and replace their rows in the stored report."""
    tasks = sources.tasks.filter(approved_in(table.partitions_of(account_months)))
    tasks = tasks.withColumn("month", month_start("approved_at"))
    tasks = look_up(tasks, account_months, ["account_id", "month"], "left_semi")
    rebill_keys = account_months.withColumnRenamed("month", "order_month")
    form_months = with_order_month(sources.order_forms, scope.max_months)
    form_months = look_up(
        form_months, rebill_keys, rebill_keys.columns, "left_semi", match_nulls=True
    )
    work = monthly_work(sources.using(tasks=tasks.drop("month")), scope)
    table.merge(price(reconcile(form_months, work)), replacing=account_months)


@job
def rebill_edited_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    scope: Scope = ALL_ACCOUNTS,
) -> DataFrame:
    """Update the stored billing report with the edits made in the Order Form tabs.

    Only the account months on forms added, removed or changed since the last billing run are rebilled. A rejected tab
    provides no reliable data, so its forms keep their last billed values; the rejection reason is logged in
    `edited_order_forms_load_log`. A row with an invalid cell is treated as removed and written to
    `edited_order_forms_rejected_rows`. Returns the full stored report.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    report = StoredReport.open(sources, warehouse, scope)
    cells = read_table(spark, data_dir, CELLS)
    load_result = load_tabs(
        cells, warehouse, [EDITED_FORMS_TAB], EDITED_FORMS_TAB.table
    )
    billed = report.forms.read()
    rejected = load_result.log.filter(col("status") != LOADED).select("workbook_id")
    forms = load_result.tables[EDITED_FORMS_TAB.table].select(billed.columns)
    if rejected_count := rejected.count():
        logger.warning(
            "%d Order Form tabs were refused. Their forms stay as they were last billed.",
            rejected_count,
        )
        forms = materialise(
            forms.union(get_forms_of_rejected_tabs(billed, forms, rejected, cells))
        )

    # Record the pending months first, so that a retry after a failure rebills them even if the sheets have changed.
    edited_months = find_edited_months(billed, forms, scope.max_months)
    pending_months = LayeredTable(warehouse, PENDING_MONTHS_TABLE, edited_months.schema)
    pending_months.overwrite(edited_months.union(pending_months.read()).distinct())
    rebill(report.rows, sources.using(order_forms=forms), pending_months.read(), scope)
    report.forms.overwrite(forms)
    pending_months.overwrite(edited_months.limit(0))
    return report.rows.read()
