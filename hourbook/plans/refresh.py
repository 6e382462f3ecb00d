"""A stored billing report, partitioned by month, in which new approvals overwrite only the affected partitions."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count, lit

from hourbook.billing.orders import with_order_month
from hourbook.billing.report import monthly_report, price, reconcile
from hourbook.billing.tasks import ALL_ACCOUNTS, Scope, billed_tasks
from hourbook.billing.work import monthly_work
from hourbook.functions.amounts import sum_hours, sum_revenue
from hourbook.functions.dates import date_literal, month_start, day_start_literal
from hourbook.jobs import job
from hourbook.sources.layered import LayeredTable
from hourbook.sources.partitioned import PartitionedTable
from hourbook.sources.tables import Sources
from hourbook.sources.warehouse import Warehouse

REPORT_BY_MONTH_TABLE = "billing_report_by_month"
BILLED_FORMS_TABLE = "billed_order_forms"


def _is_in_months(month_col: Column, months: Collection[date]) -> Column:
    return month_col.isin([date_literal(month) for month in months])


def approved_in(months: Collection[date]) -> Column:
    """True for a task approved in one of `months`. The explicit timestamp bounds enable Parquet predicate pushdown."""
    if not months:
        return lit(False)
    approved_at = col("approved_at")
    end = add_months(date_literal(max(months)), 1).cast("timestamp_ntz")
    return (
        (approved_at >= day_start_literal(min(months)))
        & (approved_at < end)
        & _is_in_months(month_start("approved_at"), months)
    )


@dataclass(frozen=True)
class StoredReport:
    """The report's `rows` and the order `forms` they were billed from, with each form's source workbook if known."""

    rows: PartitionedTable
    forms: LayeredTable

    @classmethod
    def open(
        cls, sources: Sources, warehouse: Warehouse, scope: Scope = ALL_ACCOUNTS
    ) -> Self:
        """Open the stored report and recover any interrupted update. If none exists, build it from `sources`."""
        initial_forms = sources.order_forms.withColumn(
            "workbook_id", lit(None).cast("long")
        )
        forms = LayeredTable.first_holding(initial_forms, warehouse, BILLED_FORMS_TABLE)
        report = monthly_report(sources.using(order_forms=forms.read()), scope)
        report_table = PartitionedTable(
            warehouse, REPORT_BY_MONTH_TABLE, report.schema, "month"
        )
        report_table.fill_once(report)
        report_table.recover()
        return cls(report_table, forms)


def refresh_months(
    report: StoredReport,
    sources: Sources,
    new_tasks: DataFrame,
    scope: Scope = ALL_ACCOUNTS,
) -> list[date]:
    """Recompute the months in which any of `new_tasks` is billed, and return those months.

    `sources` must hold all tasks, including the new ones. Months are computed from those tasks and the report's stored
    order forms, never from its existing rows, so a refresh is idempotent, safe to retry and preserves form edits.
    """
    months = sorted(
        report.rows.partitions_of(billed_tasks(sources.using(tasks=new_tasks), scope))
    )
    if months:
        work = monthly_work(
            sources.using(tasks=sources.tasks.filter(approved_in(months))), scope
        )
        form_months = with_order_month(report.forms.read(), scope.max_months)
        form_months = form_months.filter(_is_in_months(col("order_month"), months))
        report.rows.overwrite_partitions(price(reconcile(form_months, work)))
    return months


def summarise_months(report: DataFrame, refreshed_months: list[date]) -> DataFrame:
    """Return control totals for each month of a report, with a flag for whether the month was `refreshed`."""
    return (
        report.groupBy("month")
        .agg(
            count("*").alias("report_rows"),
            sum_hours("hours_delivered").alias("hours_delivered"),
            sum_revenue("included_revenue").alias("included_revenue"),
            sum_revenue("overage_revenue").alias("overage_revenue"),
        )
        .withColumn("refreshed", _is_in_months(col("month"), refreshed_months))
    )


@job
def refresh_billing_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    approved_from: date,
    scope: Scope = ALL_ACCOUNTS,
) -> DataFrame:
    """Update the stored billing report with the tasks approved on or after a given date.

    Only the months in which those tasks are billed are recomputed and overwritten; all other partitions are left
    untouched. The first run writes the full report using the data folder's order forms, which afterwards
    change only through `rebill_edited_orders`. Returns control totals per month.
    """
    sources = Sources(spark, data_dir)
    report = StoredReport.open(sources, Warehouse.open(spark, warehouse_dir), scope)
    new_tasks = sources.tasks.filter(
        col("approved_at") >= day_start_literal(approved_from)
    )
    refreshed_months = refresh_months(report, sources, new_tasks, scope)
    return summarise_months(report.rows.read(), refreshed_months)
