"""Reports on order form rates, committed value and expiry over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from hourbook.billing.orders import MAX_MONTHS, monthly_orders, unpivot_order_types
from hourbook.billing.tasks import deduplicate_tasks, is_chargeable, with_category
from hourbook.functions.amounts import (
    REVENUE_TYPE,
    clamp_non_negative,
    zero_if_null,
    sum_hours,
    sum_revenue,
)
from hourbook.functions.dates import (
    to_calendar_date,
    month_start,
    month_sequence,
    day_start_literal,
)
from hourbook.jobs import job
from hourbook.operators.joins import look_up, never_broadcast
from hourbook.operators.lineage import materialise
from hourbook.sources.schemas import ORDER_FORMS, TASKS
from hourbook.sources.tables import Sources, read_table

# Default as-of date for point-in-time reports.
REPORT_DATE = date(2026, 1, 1)

_RATE_KEYS = ["account_id", "order_type"]


def _agreed_rates(forms: DataFrame) -> DataFrame:
    """Return one row per form and order type, dropping rows with a null account, start date or rate."""
    order_lines = unpivot_order_types(
        forms, "account_id", "order_form_id", "start_date", "end_date"
    )
    return order_lines.dropna(subset=["account_id", "start_date", "rate"])


def _effective_forms(forms: DataFrame, lookup_dates: DataFrame) -> DataFrame:
    """Return the latest-starting active `form` with a rate for each distinct account, order type and `day`.

    Forms with the same term are deduplicated first, and the range join between terms and days is bucketed by month.
    """
    terms = (
        _agreed_rates(forms)
        .filter(col("end_date").isNotNull())
        .groupBy(*_RATE_KEYS, "start_date", "end_date")
        .agg(F.max(struct("start_date", "order_form_id", "rate")).alias("form"))
    )
    # Clip terms to the lookup date range so an open-ended term does not explode into thousands of months.
    date_bounds = lookup_dates.groupBy(*_RATE_KEYS).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    overlap_start = greatest("start_date", "first_day")
    overlap_end = least("end_date", "last_day")
    return (
        look_up(never_broadcast(terms), date_bounds, _RATE_KEYS, "inner")
        .filter(overlap_start <= overlap_end)
        .withColumn("month", explode(month_sequence(overlap_start, overlap_end)))
        .join(
            lookup_dates.withColumn("month", month_start("day")), [*_RATE_KEYS, "month"]
        )
        .filter(col("day").between(col("start_date"), col("end_date")))
        .groupBy(*_RATE_KEYS, "day")
        .agg(F.max("form").alias("form"))
    )


def price_tasks(sources: Sources) -> DataFrame:
    """Price each approved, billable task using the form in effect on its approval date.

    To avoid joining tasks directly to forms, the effective form is resolved once per account, order type and day,
    then looked up for each task.
    """
    join_keys = [*_RATE_KEYS, "day"]
    approved_tasks = sources.tasks.filter(
        (col("is_billable") == 1) & col("approved_at").isNotNull()
    )
    categorised_tasks = with_category(approved_tasks, sources).withColumn(
        "day", to_calendar_date("approved_at")
    )
    effective_forms = _effective_forms(
        sources.order_forms,
        materialise(categorised_tasks.select(*join_keys).dropna().distinct()),
    )
    return look_up(
        deduplicate_tasks(categorised_tasks, *join_keys, "hours"),
        effective_forms,
        join_keys,
    ).select(
        "task_id",
        "form.order_form_id",
        "form.rate",
        (col("hours") * col("form.rate")).cast(REVENUE_TYPE).alias("amount"),
    )


def bridge_committed_value(forms: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """Break down the month-over-month change in the value of all ordered hours by movement type."""
    monthly_values = (
        monthly_orders(forms.filter(col("account_id").isNotNull()), max_months)
        .groupBy("account_id", col("order_month").alias("month"))
        .agg(sum_revenue(col("hours_included_monthly") * col("rate")).alias("value"))
        .filter(col("value") > 0)
    )
    account_window = Window.partitionBy("account_id").orderBy("month")
    value = col("value")
    previous_value = lag("value").over(account_window)
    active_previous_month = lag("month").over(account_window) == add_months("month", -1)
    active_next_month = (
        lead("month").over(account_window).eqNullSafe(add_months("month", 1))
    )
    # Each monthly value contributes to two bridge rows: its own month, and the next month as the opening value.
    current_month_exprs = {
        "new_value": when(previous_value.isNull(), value),
        "returned_value": when(~active_previous_month, value),
        "expansion": when(
            active_previous_month, clamp_non_negative(value - previous_value)
        ),
        "contraction": when(
            active_previous_month, clamp_non_negative(previous_value - value)
        ),
        "closing_value": value,
    }
    next_month_exprs = {
        "opening_value": value,
        "churned_value": when(~active_next_month, value),
    }
    agg_exprs = [
        sum_revenue(when(col("months_later") == month_offset, col(name))).alias(name)
        for month_offset, movements in enumerate(
            [current_month_exprs, next_month_exprs]
        )
        for name in movements
    ]
    movements = [
        "new_value",
        "returned_value",
        "expansion",
        "contraction",
        "churned_value",
    ]
    return (
        monthly_values.withColumns(current_month_exprs | next_month_exprs)
        .withColumn("months_later", explode(lit([0, 1])))
        .groupBy(add_months("month", "months_later").alias("month"))
        .agg(*agg_exprs)
        .select("month", "opening_value", *movements, "closing_value")
    )


def find_rate_changes(forms: DataFrame) -> DataFrame:
    """Find rate changes per account and order type. If forms share a start date, the highest rate is used."""
    rate_window = Window.partitionBy(*_RATE_KEYS).orderBy("start_date")
    rate = col("rate")
    previous_rate = col("previous_rate")
    return (
        _agreed_rates(forms)
        .groupBy(*_RATE_KEYS, "start_date")
        .agg(F.max(rate).alias("rate"))
        .withColumn("previous_start_date", lag("start_date").over(rate_window))
        .withColumn("previous_rate", lag(rate).over(rate_window))
        .filter(rate != previous_rate)
        .withColumn(
            "relative_change",
            try_divide(
                (rate - previous_rate).cast("double"), previous_rate.cast("double")
            ),
        )
    )


def find_expiring_accounts(
    forms: DataFrame, tasks: DataFrame, as_of: date, window_days: int = 90
) -> DataFrame:
    """Find accounts whose last form ends within `window_days` days, with their hours over an equal lookback period."""
    unexpired_forms = (
        forms.filter(col("account_id").isNotNull() & (col("end_date") >= lit(as_of)))
        .withColumnRenamed("end_date", "last_end_date")
        .select("account_id", "last_end_date", "order_form_id")
    )
    expiry_dates = (
        unexpired_forms.groupBy("account_id")
        .agg(F.max("last_end_date").alias("last_end_date"))
        .withColumn("days_left", datediff("last_end_date", lit(as_of)))
        .filter(col("days_left") < window_days)
    )
    expiring_accounts = (
        look_up(unexpired_forms, expiry_dates, ["account_id", "last_end_date"], "inner")
        .groupBy(*expiry_dates.columns)
        .agg(sort_array(collect_set("order_form_id")).alias("order_form_ids"))
    )
    approved_at = col("approved_at")
    is_recent = (approved_at >= day_start_literal(as_of - timedelta(window_days))) & (
        approved_at < day_start_literal(as_of)
    )
    recent_usage = (
        deduplicate_tasks(
            tasks.filter(is_chargeable() & is_recent), "account_id", "hours"
        )
        .groupBy("account_id")
        .agg(sum_hours().alias("recent_hours"))
    )
    return expiring_accounts.join(recent_usage, "account_id", "left").withColumn(
        "recent_hours", zero_if_null("recent_hours")
    )


@job
def task_rate_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each approved, billable task at the rate of the order form in effect on its approval date.

    Unlike the billing report, this matches on the forms' date ranges rather than their month lists. If multiple forms
    apply, the one with the latest start date is used. Unmatched tasks are kept, with null form, rate and amount.
    """
    return price_tasks(Sources(spark, data_dir))


@job
def committed_value_movements(
    spark: SparkSession, data_dir: str, max_months: int = MAX_MONTHS
) -> DataFrame:
    """Build a month-over-month bridge of the value of all ordered hours.

    An account's value is its ordered hours times their rates. The change from opening to closing value is split into
    new accounts, accounts reactivated after a gap, expansion, contraction and churn.
    Only the first `max_months` entries of a month list are used; 0 means no limit.
    """
    return bridge_committed_value(read_table(spark, data_dir, ORDER_FORMS), max_months)


@job
def rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hourly rate changes between consecutive order forms, per account and order type.

    Forms are ordered by start date. Each row contains both rates, both start dates and the relative change.
    """
    return find_rate_changes(read_table(spark, data_dir, ORDER_FORMS))


@job
def expiring_contracts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List the accounts whose last order form ends within 90 days, for sales to follow up.

    Each row lists the forms ending on that date and the account's chargeable hours approved in the past 90 days.
    """
    return find_expiring_accounts(
        read_table(spark, data_dir, ORDER_FORMS),
        read_table(spark, data_dir, TASKS),
        as_of,
    )
