"""Reconcile ordered and delivered hours, and calculate revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, least, lit, when

from hourbook.billing.orders import (
    MAX_MONTHS,
    MONTHLY,
    monthly_orders,
    parse_order_type,
    orders_per_type,
    with_order_month,
)
from hourbook.billing.tasks import ALL_ACCOUNTS, Scope
from hourbook.billing.work import monthly_hours, monthly_work
from hourbook.functions.amounts import (
    AMOUNT_TYPE,
    HOURS_TOTAL_TYPE,
    REVENUE_TYPE,
    zero_if_null,
)
from hourbook.jobs import job
from hourbook.operators.joins import look_up, never_broadcast
from hourbook.sources.tables import Sources

REPORT_TABLE = "billing_report"


def _with_order_join_keys(delivered: DataFrame) -> DataFrame:
    work = delivered.withColumnRenamed("delivered_month", "order_month")
    return work.withColumn("order_type", parse_order_type("task_type_category"))


def _join_orders_to_work(orders: DataFrame, delivered: DataFrame) -> DataFrame:
    # Work always has an account and a month, and orders always have a type, so null keys never match. The null-safe
    # join only stops Spark from adding null filters to this branch, which would make it compute `delivered` twice.
    join_keys = ["account_id", "order_month", "order_type"]
    return look_up(
        orders, _with_order_join_keys(delivered), join_keys, match_nulls=True
    )


def _find_unmatched_work(form_months: DataFrame, delivered: DataFrame) -> DataFrame:
    # Each order form month has a row for every order type, so the join key does not need the type.
    join_keys = ["account_id", "order_month"]
    return (
        _with_order_join_keys(delivered)
        .join(
            never_broadcast(form_months.groupBy(*join_keys).count()), join_keys, "left"
        )
        .filter(col("count").isNull() | col("order_type").isNull())
        .drop("count", "order_type")
    )


def _select_reconciled_columns(joined: DataFrame) -> DataFrame:
    """Select the reconciliation columns, filling the measures of an unmatched side with zeros."""
    side = (
        when(col("order_type").isNull(), "delivered")
        .when(col("task_type_category").isNull(), "ordered")
        .otherwise("both")
    )
    return joined.select(
        "account_id",
        col("order_month").alias("month"),
        coalesce("order_type", "task_type_category").alias("task_type"),
        side.alias("side"),
        coalesce("hours_usage", lit("")).alias("hours_usage"),
        *(
            zero_if_null(name).cast(AMOUNT_TYPE).alias(name)
            for name in ("hours_included_monthly", "rate", "overage_fee")
        ),
        zero_if_null("hours_delivered").cast(HOURS_TOTAL_TYPE).alias("hours_delivered"),
        *(
            [zero_if_null("tasks_delivered").alias("tasks_delivered")]
            if "tasks_delivered" in joined.columns
            else []
        ),
    )


def reconcile(form_months: DataFrame, delivered: DataFrame) -> DataFrame:
    """Join the orders from `with_order_month` rows to monthly work. `side` indicates which sides are present.

    The join keys are account, month and type (case-insensitive). Each order row gets all of its matching work, so
    overlapping forms duplicate delivered hours. Task counts are included only if `delivered` has them.

    This is a full outer join, implemented as a left join unioned with the unmatched work: Spark can neither
    broadcast a full outer join nor split its skewed partitions when one account has a large share of the order forms.
    """
    orders_with_work = _join_orders_to_work(orders_per_type(form_months), delivered)
    return _select_reconciled_columns(
        orders_with_work.unionByName(
            _find_unmatched_work(form_months, delivered), allowMissingColumns=True
        )
    )


def included_hours() -> Column:
    """Return a reconciled row's delivered hours, capped at the order's included hours."""
    return least("hours_delivered", "hours_included_monthly").cast(HOURS_TOTAL_TYPE)


def overage_hours() -> Column:
    """Return a reconciled row's delivered hours in excess of the order's included hours."""
    return (col("hours_delivered") - included_hours()).cast(HOURS_TOTAL_TYPE)


def price(reconciled: DataFrame) -> DataFrame:
    """Calculate billed hours and revenue for reconciled rows. Only orders with monthly usage charge for overage."""
    charged_fee = when(col("hours_usage") == MONTHLY, col("overage_fee")).otherwise(0)
    return reconciled.withColumns(
        {
            "included_hours_billed": included_hours(),
            "overage_hours_billed": overage_hours(),
            "included_revenue": (included_hours() * col("rate")).cast(REVENUE_TYPE),
            "overage_revenue": (overage_hours() * charged_fee).cast(REVENUE_TYPE),
        }
    ).drop("side", "hours_usage")


def row_revenue() -> Column:
    """Return the total revenue of a report row."""
    return col("included_revenue") + col("overage_revenue")


def build_billing_report(
    forms: DataFrame, delivered: DataFrame, max_months: int = MAX_MONTHS
) -> DataFrame:
    """Build the billing report from order forms and monthly work totals."""
    return price(reconcile(with_order_month(forms, max_months), delivered))


def build_revenue_rows(
    forms: DataFrame, delivered: DataFrame, max_months: int = MAX_MONTHS
) -> DataFrame:
    """Build only the `build_billing_report` rows whose order has a non-zero rate or overage fee.

    These rows contain all revenue and are cheaper to compute than the full report.
    """
    priced_orders = monthly_orders(forms, max_months).filter(
        (col("rate") != 0) | (col("overage_fee") != 0)
    )
    return price(
        _select_reconciled_columns(_join_orders_to_work(priced_orders, delivered))
    )


def monthly_revenue_rows(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> DataFrame:
    """Compute `build_revenue_rows` directly from the source tables."""
    return build_revenue_rows(
        sources.order_forms, monthly_hours(sources, scope), scope.max_months
    )


def monthly_report(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> DataFrame:
    """Build the billing report directly from the source tables, without writing intermediate tables."""
    return build_billing_report(
        sources.order_forms, monthly_work(sources, scope), scope.max_months
    )


@job
def ordered_and_delivered(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Reconcile monthly orders with monthly work, before pricing.

    Returns the same rows as the billing report. `side` is 'both' for an order with matching work, 'ordered' for an
    order without work, and 'delivered' for work without an order.
    """
    sources = Sources(spark, data_dir)
    return reconcile(
        with_order_month(sources.order_forms, scope.max_months),
        monthly_work(sources, scope),
    )
