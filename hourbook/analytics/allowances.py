"""Reports on each account's usage of its ordered hours. Unlike the billing report, these count every task once."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    col,
    collect_list,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from hourbook.billing.orders import (
    ALLOWANCE_KEYS,
    MAX_MONTHS,
    MONTHLY,
    PER_TERM,
    allowances,
    monthly_orders,
    orders_with_hours,
    unpivot_order_types,
)
from hourbook.billing.tasks import ALL_ACCOUNTS, Scope
from hourbook.billing.work import billed_tasks_with_order_type
from hourbook.functions.amounts import (
    AMOUNT_TYPE,
    HOURS_TOTAL_TYPE,
    REVENUE_TYPE,
    clamp_non_negative,
    zero_if_null,
    sum_hours,
)
from hourbook.functions.dates import to_calendar_date
from hourbook.jobs import job
from hourbook.operators.joins import look_up, never_broadcast
from hourbook.operators.lineage import materialise
from hourbook.operators.ordering import with_prefix_sum
from hourbook.sources.tables import Sources


def _aggregate_used_hours(tasks: DataFrame) -> DataFrame:
    """Compute `used_hours` per account, month and order type, clamped so corrections cannot make it negative."""
    return tasks.groupBy(*ALLOWANCE_KEYS).agg(
        clamp_non_negative(F.sum("hours")).cast(HOURS_TOTAL_TYPE).alias("used_hours")
    )


def _amount_within_limit(limit: Column, consumed_col: str, amount_col: str) -> Column:
    """Return the portion of `amount_col` that fits within `limit` after deducting `consumed_col` from the limit."""
    return least(clamp_non_negative(limit - col(consumed_col)), col(amount_col))


def bill_pooled_orders(
    forms: DataFrame, tasks: DataFrame, max_months: int = MAX_MONTHS
) -> DataFrame:
    """Bill each account, month and order type once, allocating hours to the lowest-rate orders first."""
    tiers = (
        orders_with_hours(monthly_orders(forms.distinct(), max_months))
        .groupBy(*ALLOWANCE_KEYS, zero_if_null("rate").alias("rate"))
        .agg(
            sum_hours("hours_included_monthly").alias("hours"),
            F.min(when(col("hours_usage") == MONTHLY, col("overage_fee"))).alias("fee"),
        )
    )
    usage = materialise(_aggregate_used_hours(tasks))
    cumulative_tiers = with_prefix_sum(
        tiers, ALLOWANCE_KEYS, ["rate"], col("hours"), "cheaper_hours"
    )
    tier_used_hours = _amount_within_limit(
        zero_if_null("used_hours"), "cheaper_hours", "hours"
    ).cast(HOURS_TOTAL_TYPE)
    pools = (
        look_up(cumulative_tiers, usage, ALLOWANCE_KEYS)
        .groupBy(*ALLOWANCE_KEYS)
        .agg(
            sum_hours().alias("hours"),
            F.sum(tier_used_hours * col("rate")).alias("revenue"),
            F.min("fee").alias("fee"),
        )
    )
    overage = clamp_non_negative(
        zero_if_null("used_hours") - zero_if_null("hours")
    ).cast(HOURS_TOTAL_TYPE)
    return pools.join(usage, ALLOWANCE_KEYS, "full").select(
        *ALLOWANCE_KEYS,
        zero_if_null("hours").alias("hours_included"),
        zero_if_null("used_hours").alias("hours_delivered"),
        overage.alias("overage_hours"),
        zero_if_null("revenue").cast(REVENUE_TYPE).alias("included_revenue"),
        zero_if_null(overage * col("fee")).cast(REVENUE_TYPE).alias("overage_revenue"),
    )


def with_prior_hours(tasks: DataFrame) -> DataFrame:
    """Add `hours_before`, the running total of previously approved hours per account, month and order type."""
    running_totals = with_prefix_sum(
        tasks, ALLOWANCE_KEYS, ["approved_at", "task_id"], col("hours"), "hours_before"
    )
    return running_totals.withColumn(
        "hours_before", col("hours_before").cast(HOURS_TOTAL_TYPE)
    )


def split_task_hours(
    forms: DataFrame, tasks: DataFrame, max_months: int = MAX_MONTHS
) -> DataFrame:
    """Split each task's hours into included and overage. Tasks consume the allowance in approval order."""
    invoice_lines = with_prior_hours(tasks.filter(col("hours") > 0))
    included_hours = _amount_within_limit(
        zero_if_null("allowance"), "hours_before", "hours"
    ).cast(AMOUNT_TYPE)
    return look_up(
        invoice_lines,
        never_broadcast(allowances(monthly_orders(forms, max_months))),
        ALLOWANCE_KEYS,
    ).select(
        "task_id",
        *ALLOWANCE_KEYS,
        "hours",
        zero_if_null("allowance").alias("allowance"),
        "hours_before",
        included_hours.alias("included_hours"),
        (col("hours") - included_hours).cast(AMOUNT_TYPE).alias("overage_hours"),
    )


def term_budgets(forms: DataFrame) -> DataFrame:
    """Return `budget_hours` and dates for each per-term form and order type, keeping the largest budget on conflict."""
    keys = ["account_id", "order_form_id", "order_type"]
    per_term_forms = forms.filter(
        (col("hours_usage") == PER_TERM) & (col("start_date") <= col("end_date"))
    )
    return (
        unpivot_order_types(
            per_term_forms, "account_id", "order_form_id", "start_date", "end_date"
        )
        .withColumnRenamed("hours_included", "budget_hours")
        .dropna(subset=keys)
        .filter(col("budget_hours") > 0)
        .groupBy(*keys)
        .agg(F.max(struct("budget_hours", "start_date", "end_date")).alias("budget"))
        .select(*keys, "budget.*")
    )


def compute_term_burndown(forms: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute the hours charged to each per-term budget and the date it was exhausted.

    To avoid joining budgets directly to tasks, usage is pre-aggregated into one cumulative series per account and
    order type, with at most one point per calendar day. Each budget filters that series to its own date range.
    """
    keys = ["account_id", "order_type"]
    cumulative_usage = (
        tasks.filter(col("hours") > 0)
        .groupBy(*keys, to_calendar_date("approved_at").alias("day"))
        .agg(sum_hours().alias("hours"))
        .withColumn(
            "by_evening", F.sum("hours").over(Window.partitionBy(*keys).orderBy("day"))
        )
        .withColumn("by_morning", col("by_evening") - col("hours"))
        .groupBy(*keys)
        .agg(collect_list(struct("day", "by_morning", "by_evening")).alias("curve"))
    )
    term_points = F.filter(
        "curve", lambda point: point["day"].between(col("start_date"), col("end_date"))
    )
    budget = col("budget_hours")
    hours_before_term = col("before_term")
    used_hours = zero_if_null(array_max("curve.by_evening") - hours_before_term).cast(
        HOURS_TOTAL_TYPE
    )
    exhausted_points = F.filter(
        "curve", lambda point: point["by_evening"] - hours_before_term >= budget
    )
    return (
        look_up(term_budgets(forms), cumulative_usage, keys)
        .withColumn("curve", term_points)
        .withColumn("before_term", array_min("curve.by_morning"))
        .select(
            "account_id",
            "order_form_id",
            "order_type",
            budget,
            used_hours.alias("used_hours"),
            (budget - used_hours).cast(HOURS_TOTAL_TYPE).alias("remaining_hours"),
            array_min(exhausted_points["day"]).alias("exhausted_on"),
        )
    )


def roll_over_unused_hours(
    forms: DataFrame,
    tasks: DataFrame,
    max_rollover_multiple: int = 2,
    max_months: int = MAX_MONTHS,
) -> DataFrame:
    """Roll unused monthly hours into the next month, capped at `max_rollover_multiple` times the current allowance.

    Each month depends on the previous one, so months are collected per account and order type and folded in order.
    The array holds one small struct per calendar month, regardless of the number of tasks and forms.
    """
    monthly_allowances = allowances(
        monthly_orders(forms.filter(col("hours_usage") == MONTHLY), max_months)
    )
    monthly_usage = monthly_allowances.join(
        _aggregate_used_hours(tasks), ALLOWANCE_KEYS, "left"
    ).withColumn("used_hours", zero_if_null("used_hours"))
    metric_names = [
        "allowance",
        "used_hours",
        "carried_in",
        "overage_hours",
        "carried_out",
    ]

    def append_month(acc: Column, current: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        carried_in = zero_if_null(
            when(
                add_months(previous["month"], 1) == current["month"],
                previous["carried_out"],
            )
        )
        balance = current["allowance"] + carried_in - current["used_hours"]
        carried_out = least(
            clamp_non_negative(balance), current["allowance"] * max_rollover_multiple
        )
        values = [
            current["allowance"],
            current["used_hours"],
            carried_in,
            clamp_non_negative(-balance),
            carried_out,
        ]
        metrics = [
            value.cast(HOURS_TOTAL_TYPE).alias(name)
            for name, value in zip(metric_names, values)
        ]
        return array_append(acc, struct(current["month"].alias("month"), *metrics))

    fields_ddl = ", ".join(f"{name} {HOURS_TOTAL_TYPE}" for name in metric_names)
    initial_acc = array().cast(f"array<struct<month date, {fields_ddl}>>")
    return (
        monthly_usage.groupBy("account_id", "order_type")
        .agg(
            sort_array(collect_list(struct("month", "allowance", "used_hours"))).alias(
                "months"
            )
        )
        .select(
            "account_id",
            "order_type",
            inline(aggregate("months", initial_acc, append_month)),
        )
    )


@job
def pooled_billing_report(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Bill without double counting: each task counts once, and an account's overlapping orders are pooled.

    One row per account, month and order type. Delivered hours are allocated to the lowest-rate orders first. The
    remainder is overage, charged at the lowest fee among the monthly orders. Identical form rows are deduplicated.
    """
    sources = Sources(spark, data_dir)
    return bill_pooled_orders(
        sources.order_forms,
        billed_tasks_with_order_type(sources, scope),
        scope.max_months,
    )


@job
def task_invoice_lines(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Split each billed task's hours into overage and hours covered by the monthly allowance.

    Tasks consume the allowance for their account, month and order type in approval order, so a customer can see
    which task exceeded it. Only tasks with positive hours in an orderable category produce an invoice line.
    """
    sources = Sources(spark, data_dir)
    return split_task_hours(
        sources.order_forms,
        billed_tasks_with_order_type(sources, scope),
        scope.max_months,
    )


@job
def term_burn_down(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Track the usage of each per-term hours budget and the date it was exhausted.

    One row per form and order type with a budget. A budget is charged for the billed tasks of its account and order
    type that were approved within its date range. Overlapping budgets are each charged in full.
    """
    sources = Sources(spark, data_dir)
    return compute_term_burndown(
        sources.order_forms, billed_tasks_with_order_type(sources, scope)
    )


@job
def hours_rollover(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Calculate what overage would be if unused monthly hours rolled over to the next month.

    One row per account, order type and month with monthly hours. Rollover out of a month is capped at twice its
    allowance, and a month without an order resets the balance.
    """
    sources = Sources(spark, data_dir)
    return roll_over_unused_hours(
        sources.order_forms,
        billed_tasks_with_order_type(sources, scope),
        max_months=scope.max_months,
    )
