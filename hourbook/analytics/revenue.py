"""Views of the billing report for finance and sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    coalesce,
    col,
    count_distinct,
    grouping_id,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    trunc,
    when,
    year,
)

from hourbook.billing.orders import MAX_MONTHS, MONTHLY, with_order_month
from hourbook.billing.report import (
    build_revenue_rows,
    included_hours,
    monthly_revenue_rows,
    overage_hours,
    reconcile,
    build_billing_report,
    row_revenue,
)
from hourbook.billing.tasks import ALL_ACCOUNTS, Scope, main_teams
from hourbook.billing.work import monthly_hours
from hourbook.functions.amounts import (
    HOURS_TOTAL_TYPE,
    REVENUE_TYPE,
    sum_hours,
    sum_revenue,
)
from hourbook.functions.dates import month_sequence
from hourbook.jobs import job
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.operators.ordering import top_ranked
from hourbook.sheets.layout import ORDER_FORM_TAB
from hourbook.sheets.loader import typed_records
from hourbook.sources.schemas import CELLS
from hourbook.sources.tables import Sources, read_table


def rollup_revenue(report: DataFrame, teams: DataFrame) -> DataFrame:
    """Roll up totals by team, year and task type. `level` is the number of dimensions a row is grouped by."""
    dimensions = ["team_name", "year", "task_type"]
    measures = {
        "hours_delivered": HOURS_TOTAL_TYPE,
        "included_revenue": REVENUE_TYPE,
        "overage_revenue": REVENUE_TYPE,
    }
    agg_exprs = [
        F.sum(name).cast(data_type).alias(name) for name, data_type in measures.items()
    ]
    per_account = report.groupBy(
        "account_id", year("month").alias("year"), "task_type"
    ).agg(*agg_exprs)
    level = len(dimensions) - bit_count(grouping_id())
    totals = (
        look_up(per_account, main_teams(teams), "account_id")
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            count_distinct("account_id").alias("accounts"),
            *agg_exprs
        )
    )
    # A rollup of empty input has no grand total, so union in a zero row to guarantee one.
    zero_grand_total = report.sparkSession.range(1).select(
        lit(0).alias("level"), lit(0).alias("accounts")
    )
    return (
        totals.unionByName(zero_grand_total, allowMissingColumns=True)
        .groupBy("level", *dimensions)
        .agg(F.sum("accounts").alias("accounts"), *agg_exprs)
    )


def rank_accounts_by_overage(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each quarter's `top_n` accounts by overage revenue, with their share of the quarterly total."""
    revenue = col("overage_revenue")
    account_overage = materialise(
        report.filter(col("account_id").isNotNull() & (revenue != 0))
        .groupBy(trunc("month", "quarter").alias("quarter"), "account_id")
        .agg(
            sum_revenue(revenue).alias("overage_revenue"),
            count_distinct(when(revenue > 0, col("month"))).alias("months_over"),
        )
        .filter(revenue > 0)
    )
    quarterly_totals = account_overage.groupBy("quarter").agg(
        F.sum(revenue).cast("double").alias("quarter_total")
    )
    return (
        top_ranked(account_overage, ["quarter"], [revenue.desc(), "account_id"], top_n)
        .join(quarterly_totals, "quarter")
        .withColumn("share", revenue.cast("double") / col("quarter_total"))
        .select("quarter", "rank", "account_id", revenue, "months_over", "share")
    )


def revenue_series(report: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series with running totals, from each account's first to last month with revenue."""
    account_window = Window.partitionBy("account_id").orderBy("month")
    monthly_revenue = (
        report.filter(col("account_id").isNotNull())
        .groupBy("account_id", "month")
        .agg(sum_revenue(row_revenue()).alias("earned"))
        .filter(col("earned") != 0)
    )
    interval_end = coalesce(
        add_months(lead("month").over(account_window), -1), col("month")
    )
    series = (
        monthly_revenue.withColumn("months", month_sequence(col("month"), interval_end))
        .select(
            "account_id", "earned", posexplode("months").alias("idle_months", "month")
        )
        .withColumn(
            "revenue",
            when(col("idle_months") == 0, col("earned"))
            .otherwise(0)
            .cast(REVENUE_TYPE),
        )
    )
    ytd_window = Window.partitionBy("account_id", year("month")).orderBy("month")
    return series.select(
        "account_id",
        "month",
        "revenue",
        (col("revenue") - lag("revenue").over(account_window))
        .cast(REVENUE_TYPE)
        .alias("change"),
        F.sum("revenue")
        .over(account_window.rowsBetween(-2, 0))
        .cast(REVENUE_TYPE)
        .alias("trailing_3_months"),
        F.sum("revenue").over(ytd_window).cast(REVENUE_TYPE).alias("year_to_date"),
    )


def classify_unbilled_hours(reconciled: DataFrame) -> DataFrame:
    """Aggregate delivered hours that generate no revenue by month, task type and `reason`."""
    is_matched = col("side") == "both"
    overage_reason = when(col("hours_usage") != MONTHLY, "not_monthly").when(
        col("overage_fee") == 0, "no_fee"
    )
    reason_hours = [
        (when(col("side") == "delivered", "no_order"), col("hours_delivered")),
        (when(is_matched & (col("rate") == 0), "no_rate"), included_hours()),
        (when(is_matched, overage_reason), overage_hours()),
    ]
    reason_structs = array(
        *(
            struct(reason.alias("reason"), hours.alias("hours"))
            for reason, hours in reason_hours
        )
    )
    return (
        reconciled.select("account_id", "month", "task_type", inline(reason_structs))
        .filter(col("reason").isNotNull() & (col("hours") > 0))
        .groupBy("month", "task_type", "reason")
        .agg(sum_hours().alias("hours"), count_distinct("account_id").alias("accounts"))
    )


def compute_revenue_restatement(
    old_forms: DataFrame,
    new_forms: DataFrame,
    delivered: DataFrame,
    max_months: int = MAX_MONTHS,
) -> DataFrame:
    """Return the account months whose revenue differs when the same work is billed under the old and new forms."""
    delivered = materialise(delivered)
    old_revenue = build_revenue_rows(old_forms, delivered, max_months).select(
        "account_id", "month", row_revenue().alias("old")
    )
    new_revenue = build_revenue_rows(new_forms, delivered, max_months).select(
        "account_id", "month", row_revenue().alias("new")
    )
    return (
        old_revenue.unionByName(new_revenue, allowMissingColumns=True)
        .groupBy("account_id", "month")
        .agg(
            sum_revenue("old").alias("old_revenue"),
            sum_revenue("new").alias("new_revenue"),
        )
        .withColumn(
            "difference", (col("new_revenue") - col("old_revenue")).cast(REVENUE_TYPE)
        )
        .filter(col("difference") != 0)
    )


@job
def revenue_rollup(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Aggregate delivered hours and revenue by team, year and task type, with subtotals and a grand total.

    `level` ranges from 3 at the finest grain to 0 for the grand total, and distinguishes rolled-up dimensions from
    actual nulls. An account with multiple teams is attributed to the first in sort order.
    """
    sources = Sources(spark, data_dir)
    report = build_billing_report(
        sources.order_forms, monthly_hours(sources, scope), scope.max_months
    )
    return rollup_revenue(report, sources.teams)


@job
def top_overage_accounts(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Rank the top ten accounts by overage revenue in each quarter to identify upsell candidates.

    Also returns each account's number of months with overage and its share of the quarter's overage revenue.
    """
    return rank_accounts_by_overage(
        monthly_revenue_rows(Sources(spark, data_dir), scope)
    )


@job
def account_revenue_trend(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Report monthly revenue per account, with month-over-month change, trailing three-month total and year to date.

    The series spans the first to the last month with revenue. Gaps are filled with zero-revenue rows.
    """
    return revenue_series(monthly_revenue_rows(Sources(spark, data_dir), scope))


@job
def unbilled_hours(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Report delivered hours that generate no revenue, by month, task type and reason.

    The reasons are 'no_order' (no matching order), 'no_rate' (order without a rate), 'not_monthly' (overage on a
    non-monthly order) and 'no_fee' (overage on an order without an overage fee).
    """
    sources = Sources(spark, data_dir)
    form_months = with_order_month(sources.order_forms, scope.max_months)
    return classify_unbilled_hours(
        reconcile(form_months, monthly_hours(sources, scope))
    )


@job
def billing_restatement(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Show how revenue would change if the edited sheets replaced the stored order forms.

    The same work is billed under both sets of forms. One row per account and month whose revenue differs, so that
    finance can see the effect of a load before it is published.
    """
    sources = Sources(spark, data_dir)
    edited_forms = typed_records(read_table(spark, data_dir, CELLS), ORDER_FORM_TAB)
    return compute_revenue_restatement(
        sources.order_forms,
        edited_forms,
        monthly_hours(sources, scope),
        scope.max_months,
    )
