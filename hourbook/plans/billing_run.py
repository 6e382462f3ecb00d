"""The billing pipeline: write the granular work, then build the report from the stored data.

Each stage overwrites its table, so an interrupted run can be retried without creating duplicates.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hourbook.billing.orders import write_skipped_months
from hourbook.billing.report import REPORT_TABLE, build_billing_report
from hourbook.billing.tasks import ALL_ACCOUNTS, Scope
from hourbook.billing.work import (
    largest_inputs,
    write_granular_work,
    aggregate_granular_work,
)
from hourbook.jobs import job
from hourbook.operators.shuffles import shuffles_sized_for
from hourbook.operators.together import run_concurrently
from hourbook.sheets.catalog import SheetTables
from hourbook.sheets.layout import ORDER_FORM_TAB, USERS_TAB
from hourbook.sheets.loader import load_tabs
from hourbook.sources.schemas import CELLS
from hourbook.sources.tables import Sources, read_table
from hourbook.sources.warehouse import Warehouse

# Default account for the single-account report.
DEFAULT_ACCOUNT = 1078


def run_billing(
    sources: Sources, warehouse: Warehouse, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Write the granular work for analysis, and return the report built from that same snapshot."""
    return build_billing_report(
        sources.order_forms,
        aggregate_granular_work(write_granular_work(sources, warehouse, scope)),
        scope.max_months,
    )


@job
def billing_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    scope: Scope = ALL_ACCOUNTS,
) -> DataFrame:
    """Report ordered against delivered hours per account, month and type, with the resulting revenue.

    The granular work is written to `delivered_work` first, so that every figure can be traced to its tasks. The
    report has a row for each monthly order, whether or not work was delivered on it, and for work with no matching
    order. Hours up to the ordered amount are billed at the order's rate. Excess hours are billed at the overage fee,
    but only on orders whose hours are monthly. Missing values default to 0 and revenue is not rounded.
    """
    return run_billing(
        Sources(spark, data_dir), Warehouse.open(spark, warehouse_dir), scope
    )


@job
def account_billing_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    account_id: int = DEFAULT_ACCOUNT,
    scope: Scope = ALL_ACCOUNTS,
) -> DataFrame:
    """Run the billing report on the work of one account.

    Only that account's tasks are read and written to `delivered_work`. Orders are not filtered: those of all
    other accounts remain in the report, with no delivered hours.
    """
    return billing_report(
        spark, data_dir, warehouse_dir, replace(scope, account_id=account_id)
    )


@job
def sheets_to_billing_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
    scope: Scope = ALL_ACCOUNTS,
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline end to end: create the tables, load the sheets, write the work and publish the report.

    Users and order forms come from the spreadsheet cells, not from the tables of an earlier load, so work whose
    order form failed to load is reported as not ordered. Writes both sheet tables, the load log, the rejected cells,
    the skipped months, `delivered_work` and `billing_report` to the warehouse. Safe to rerun after a failure.
    With `strict`, a rejected tab fails the run before any table is overwritten.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    tables = SheetTables.of(warehouse, database)
    tables.create()
    cells = read_table(spark, data_dir, CELLS)
    base_sources = Sources(spark, data_dir)
    with shuffles_sized_for(cells, *largest_inputs(base_sources, scope)):
        load_tabs(cells, warehouse, strict=strict)
        tables.refresh()
        sources = base_sources.using(
            users=tables.read(USERS_TAB), order_forms=tables.read(ORDER_FORM_TAB)
        )
        report, _ = run_concurrently(
            spark,
            lambda: run_billing(sources, warehouse, scope),
            lambda: write_skipped_months(
                sources.order_forms, warehouse, scope.max_months
            ),
        )
        return warehouse.save(REPORT_TABLE, report)
