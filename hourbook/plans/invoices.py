"""Numbered invoices, exported as CSV files for finance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hourbook.billing.report import monthly_revenue_rows, row_revenue
from hourbook.jobs import job
from hourbook.operators.ordering import with_rank
from hourbook.sources.tables import Sources
from hourbook.sources.warehouse import Warehouse

INVOICES_FOLDER = "invoices"
INVOICE_SCHEMA = "month date, account_id bigint, invoice_no bigint, line_count bigint, total decimal(28,2)"


def build_invoices(report: DataFrame) -> DataFrame:
    """Build one invoice per account and month from report rows rounded to cents, numbered within the month."""
    invoices = (
        report.withColumn("amount", F.round(row_revenue(), 2))
        .filter(col("account_id").isNotNull() & (col("amount") != 0))
        .groupBy("month", "account_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("amount").cast("decimal(28,2)").alias("total"),
        )
    )
    numbered = with_rank(invoices, ["month"], ["account_id"], "invoice_no")
    return numbered.select("month", "account_id", "invoice_no", "line_count", "total")


def export_invoices(invoices: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the invoices as CSV partitioned by month, overwriting the previous export, and read them back."""
    folder = warehouse.path(INVOICES_FOLDER)
    writer = (
        invoices.hint("rebalance", "month")
        .sortWithinPartitions("month", "invoice_no")
        .write
    )
    writer.option("partitionOverwriteMode", "static").partitionBy("month").csv(
        folder, mode="overwrite", header=True
    )
    exported = warehouse.spark.read.csv(
        folder, schema=INVOICE_SCHEMA, header=True, mode="FAILFAST"
    )
    return exported.select(*invoices.columns)


@job
def export_monthly_invoices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build invoices from the billing report and export them for finance as CSV files partitioned by month.

    Each report row that rounds to at least a cent is a line item on its account's invoice for that month. Invoices are
    numbered consecutively from 1 within each month, ordered by account. Each export overwrites the previous one. The
    returned rows are read back from the exported files.
    """
    invoices = build_invoices(monthly_revenue_rows(Sources(spark, data_dir)))
    return export_invoices(invoices, Warehouse.open(spark, warehouse_dir))
