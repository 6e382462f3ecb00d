"""Audits for order form errors that drop ordered hours or double-count delivered hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from hourbook.billing.orders import (
    MAX_MONTHS,
    ORDER_TYPES,
    PER_TERM,
    limit_month_entries,
    month_count,
    month_entries,
    month_named_by,
    monthly_share,
    parse_order_type,
    with_order_month,
)
from hourbook.billing.tasks import ALL_ACCOUNTS, Scope
from hourbook.billing.work import monthly_hours
from hourbook.functions.amounts import HOURS_TOTAL_TYPE, zero_if_null, sum_hours
from hourbook.functions.dates import month_index, month_start
from hourbook.jobs import job
from hourbook.sources.schemas import ORDER_FORMS
from hourbook.sources.tables import Sources, read_table


def audit_month_lists(forms: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """For each form, count month list entries by billing outcome, unlisted term months and lost hours."""
    entries = col("entries")
    billed_months = col("billed_months")
    parsed = (
        forms.withColumn("entries", coalesce(month_entries(), array()))
        .withColumn("months", transform(entries, month_named_by))
        .withColumn(
            "billed_months",
            array_compact(limit_month_entries(col("months"), max_months)),
        )
        .withColumn("parts", month_count())
    )
    billed_count = size(billed_months)
    parsed_count = size(array_compact("months"))
    non_blank_count = size(F.filter(entries, lambda entry: trim(entry) != ""))
    term_length = month_index("end_date") - month_index("start_date") + 1
    months_in_term = F.filter(
        array_distinct(billed_months),
        lambda month: month.between(month_start("start_date"), col("end_date")),
    )
    lost_hours_by_type = [
        zero_if_null(hours)
        - zero_if_null(monthly_share(hours, col("parts")) * billed_count)
        for hours in (
            col(type_columns.hours_included) for type_columns in ORDER_TYPES.values()
        )
    ]
    lost_hours = when(
        col("hours_usage") == PER_TERM, sum(lost_hours_by_type)
    ).otherwise(0)
    return parsed.select(
        "account_id",
        "order_form_id",
        billed_count.alias("used"),
        (parsed_count - billed_count).alias("cut_off"),
        (non_blank_count - parsed_count).alias("unreadable"),
        (billed_count - size(array_distinct(billed_months))).alias("repeated"),
        when(
            col("start_date") <= col("end_date"), term_length - size(months_in_term)
        ).alias("unlisted"),
        lost_hours.cast(HOURS_TOTAL_TYPE).alias("lost_hours"),
    )


def find_overlapping_months(
    forms: DataFrame, delivered: DataFrame, max_months: int = MAX_MONTHS
) -> DataFrame:
    """Return account months listed more than once, with the delivered hours that the report double-counts."""
    join_keys = ["account_id", "month"]
    overlaps = (
        with_order_month(forms.filter(col("account_id").isNotNull()), max_months)
        .groupBy("account_id", col("order_month").alias("month"))
        .agg(
            count("*").alias("entries"),
            sort_array(collect_set("order_form_id")).alias("order_form_ids"),
        )
        .filter(col("entries") > 1)
    )
    matching_work = (
        delivered.filter(parse_order_type("task_type_category").isNotNull())
        .groupBy("account_id", col("delivered_month").alias("month"))
        .agg(sum_hours("hours_delivered").alias("hours"))
    )
    repeated_hours = ((col("entries") - 1) * zero_if_null("hours")).cast(
        HOURS_TOTAL_TYPE
    )
    return (
        overlaps.join(matching_work, join_keys, "left")
        .withColumn("repeated_hours", repeated_hours)
        .drop("hours")
    )


@job
def month_list_audit(
    spark: SparkSession, data_dir: str, max_months: int = MAX_MONTHS
) -> DataFrame:
    """Check each order form's month list against its dates, and measure the per-term hours that get lost.

    One row per form row. It counts the entries that billing uses, those past the longest term, the unreadable and
    the repeated ones, and the months of the term that no entry names. `lost_hours` is what the form orders per term
    less what its months receive; blank entries and rounding both cause it.
    """
    return audit_month_lists(read_table(spark, data_dir, ORDER_FORMS), max_months)


@job
def overlapping_order_forms(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Find the account months that order forms cover more than once.

    The billing report repeats the month's work for each of these orders. `repeated_hours` holds the double-counted
    hours, and `order_form_ids` lists the forms to review.
    """
    sources = Sources(spark, data_dir)
    return find_overlapping_months(
        sources.order_forms, monthly_hours(sources, scope), scope.max_months
    )
