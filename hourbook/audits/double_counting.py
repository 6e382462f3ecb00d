"""Breakdown of double-counted hours in the billing report by cause."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hourbook.billing.orders import with_order_month
from hourbook.billing.tasks import ALL_ACCOUNTS, Scope, billed_tasks
from hourbook.billing.work import with_join_multiplicity
from hourbook.functions.amounts import HOURS_TOTAL_TYPE, zero_if_null, sum_hours
from hourbook.jobs import job
from hourbook.operators.joins import never_broadcast
from hourbook.sources.tables import Sources


def bridge_reported_hours(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> DataFrame:
    """Return worked hours, excess hours by cause and reported hours per account and month with chargeable work."""
    keys = ["account_id", "month"]
    tasks = with_join_multiplicity(billed_tasks(sources, scope), sources)
    hours_with_duplicates = (col("hours") * col("times_sent")).cast(HOURS_TOTAL_TYPE)
    hours_after_joins = (col("hours") * col("copies")).cast(HOURS_TOTAL_TYPE)
    monthly_totals = tasks.groupBy(*keys).agg(
        sum_hours().alias("worked_hours"),
        sum_hours(hours_with_duplicates - col("hours")).alias("from_resent_tasks"),
        sum_hours(hours_after_joins - hours_with_duplicates).alias(
            "from_repeated_lookups"
        ),
        sum_hours(when(col("order_type").isNotNull(), hours_after_joins)).alias(
            "orderable_hours"
        ),
    )
    form_months = with_order_month(sources.order_forms, scope.max_months)
    entry_counts = (
        form_months.withColumnRenamed("order_month", "month").groupBy(*keys).count()
    )
    component_cols = [
        "worked_hours",
        "from_resent_tasks",
        "from_repeated_lookups",
        "from_overlapping_orders",
    ]
    overlap_hours = zero_if_null(col("count") - 1) * col("orderable_hours")
    return (
        monthly_totals.join(never_broadcast(entry_counts), keys, "left")
        .withColumn("from_overlapping_orders", overlap_hours.cast(HOURS_TOTAL_TYPE))
        .select(
            *keys,
            *component_cols,
            sum(map(col, component_cols)).cast(HOURS_TOTAL_TYPE).alias("reported_hours")
        )
    )


@job
def double_counted_hours(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Reconcile worked hours with the hours in the billing report, per account and month.

    The report double-counts hours when a task row is duplicated, when duplicate user or team rows cause join
    fan-out, and when multiple order forms cover the same month. Each cause has its own column, so finance can see
    what to credit and which table to fix. These columns and the worked hours sum to `reported_hours`.
    """
    return bridge_reported_hours(Sources(spark, data_dir), scope)
