"""Transform wide order forms into included hours per month."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    create_map,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from hourbook.functions.amounts import AMOUNT_TYPE, sum_hours
from hourbook.functions.dates import serial_to_month
from hourbook.functions.text import matches_full_pattern
from hourbook.jobs import job
from hourbook.sources.schemas import ORDER_FORMS
from hourbook.sources.tables import read_table
from hourbook.sources.warehouse import Warehouse

UNREADABLE_MONTHS_TABLE = "unreadable_months"
CUT_MONTHS_TABLE = "cut_months"

# Values of hours_usage: included hours apply either to each listed month or to the whole term.
MONTHLY = "Monthly"
PER_TERM = "Per term"

# Default limit on the number of month list entries that billing reads. 0 means no limit.
MAX_MONTHS = 50


class OrderTypeColumns(NamedTuple):
    """Order form column names for one order type's measures; None where the form has no such column."""

    hours_included: str
    rate: str | None
    overage_fee: str | None


# Maps each order type to its order form columns.
ORDER_TYPES = {
    "Type X": OrderTypeColumns(
        "type_x_hours_included", "type_x_hourly_rate", "type_x_overage_fee"
    ),
    "Type 1": OrderTypeColumns(
        "type_1_hours_included", "type_1_rate", "type_1_overage_fee"
    ),
    "Type 2": OrderTypeColumns(
        "type_2_hours_included", "type_2_rate", "type_2_overage_fee"
    ),
    "Type 3": OrderTypeColumns("type_3_hours_included", None, "type_3_overage_fee"),
    "Type 4": OrderTypeColumns("type_4_hours_included", "type_4_rate", None),
    "Type 5": OrderTypeColumns("type_5_hours_included", None, None),
}

ALLOWANCE_KEYS = ["account_id", "month", "order_type"]


def parse_order_type(title_col: str) -> Column:
    """Map a category title to its order type, ignoring case. Return null if there is no match."""
    order_type_map = create_map(
        *(lit(text) for name in ORDER_TYPES for text in (name.lower(), name))
    )
    return order_type_map[lower(title_col)]


def unpivot_order_types(forms: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot to one row per form and order type, purchased or not, with `id_cols`, `order_type` and its measures."""

    def build_line_struct(order_type: str, type_columns: OrderTypeColumns) -> Column:
        measure_cols = [
            (col(column) if column else lit(None).cast(AMOUNT_TYPE)).alias(measure)
            for measure, column in type_columns._asdict().items()
        ]
        return struct(lit(order_type).alias("order_type"), *measure_cols)

    return forms.select(
        *id_cols,
        inline(array(*(build_line_struct(*entry) for entry in ORDER_TYPES.items()))),
    )


def month_entries() -> Column:
    """Split a form's month list into raw entries."""
    return split("lookup_months", ",")


def month_named_by(entry: Column) -> Column:
    """Parse a spreadsheet serial date into its month. Return null for any other text."""
    return when(
        matches_full_pattern(entry, "[0-9]{1,6}"),
        serial_to_month(trim(entry).try_cast("int")),
    )


def month_count() -> Column:
    """The number of parts into which per-term hours are cut. Blank entries inside the list count too."""
    return size(split(btrim("lookup_months", lit(",")), ","))


def monthly_share(hours: Column, num_months: Column) -> Column:
    """One month's part of per-term hours, to the hundredth."""
    return F.round(hours / num_months, 2).cast(AMOUNT_TYPE)


def limit_month_entries(entries: Column, max_months: int) -> Column:
    """Return the first `max_months` entries, or all entries if `max_months` is 0."""
    return F.slice(entries, 1, max_months) if max_months else entries


def with_order_month(forms: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """Explode each form into one row per billed month list entry, adding `order_month` and `month_count`."""
    billed_entries = limit_month_entries(month_entries(), max_months)
    return (
        forms.withColumn("month_count", month_count())
        .withColumn("order_month", explode(transform(billed_entries, month_named_by)))
        .filter(col("order_month").isNotNull())
    )


def orders_per_type(form_months: DataFrame) -> DataFrame:
    """Unpivot each `with_order_month` row into six rows, one per order type, with its monthly hours, rate and fee."""
    usage = col("hours_usage")
    hours = col("hours_included")
    prorated_hours = monthly_share(hours, col("month_count"))
    id_cols = ["account_id", "order_form_id", "order_month", "month_count"]
    return unpivot_order_types(form_months, *id_cols, usage).select(
        *id_cols,
        "order_type",
        usage,
        when(usage == MONTHLY, hours)
        .when(usage == PER_TERM, prorated_hours)
        .alias("hours_included_monthly"),
        "rate",
        "overage_fee",
    )


def monthly_orders(forms: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """Return one row per form, listed month and order type, with that month's hours, rate and overage fee."""
    return orders_per_type(with_order_month(forms, max_months))


def orders_with_hours(orders: DataFrame) -> DataFrame:
    """Filter to monthly orders with an account and positive included hours, renaming `order_month` to `month`."""
    has_allowance = col("account_id").isNotNull() & (col("hours_included_monthly") > 0)
    return orders.filter(has_allowance).withColumnRenamed("order_month", "month")


def allowances(orders: DataFrame) -> DataFrame:
    """Sum the included hours of monthly orders into an `allowance` per account, month and order type."""
    hours = sum_hours("hours_included_monthly")
    return (
        orders_with_hours(orders).groupBy(*ALLOWANCE_KEYS).agg(hours.alias("allowance"))
    )


def form_terms(forms: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the earliest start date, latest end date and `extra_aggs` per account and form id.

    Forms with a missing date or an end date before their start date are excluded.
    """
    return (
        forms.dropna(subset=["account_id", "order_form_id"])
        .groupBy("account_id", "order_form_id")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            *extra_aggs,
        )
        .filter(col("start_date") <= col("end_date"))
    )


def _explode_month_entries(forms: DataFrame) -> DataFrame:
    entries = forms.select(
        "account_id",
        "order_form_id",
        posexplode(month_entries()).alias("index", "entry"),
    )
    return entries.select(
        "account_id", "order_form_id", (col("index") + 1).alias("position"), "entry"
    )


def find_unparseable_months(forms: DataFrame) -> DataFrame:
    """Return month list entries that are neither blank nor a serial date, with their 1-based position."""
    return _explode_month_entries(forms).filter(
        (trim("entry") != "") & month_named_by(col("entry")).isNull()
    )


def find_truncated_months(forms: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """Return entries that parse to a valid `month` but fall beyond the `max_months` billing limit."""
    parsed_entries = (
        _explode_month_entries(forms)
        .withColumn("month", month_named_by(col("entry")))
        .dropna(subset="month")
    )
    return parsed_entries.filter(
        col("position") > max_months if max_months else lit(False)
    )


def write_skipped_months(
    forms: DataFrame, warehouse: Warehouse, max_months: int = MAX_MONTHS
) -> None:
    """Write the ordered months that the report omits to the `unreadable_months` and `cut_months` tables."""
    warehouse.save_all(
        {
            UNREADABLE_MONTHS_TABLE: find_unparseable_months(forms),
            CUT_MONTHS_TABLE: find_truncated_months(forms, max_months),
        }
    )


@job
def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each order form into six lines, one per order type, with its hours, rate and overage fee.

    Types that were not purchased still get a line, with null measures. Measures with no source column are also null.
    """
    id_cols = [
        "account_id",
        "order_form_id",
        "start_date",
        "end_date",
        "lookup_months",
        "hours_usage",
    ]
    return unpivot_order_types(read_table(spark, data_dir, ORDER_FORMS), *id_cols)


@job
def orders_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_months: int = MAX_MONTHS,
) -> DataFrame:
    """Expand the order forms into the hours, rate and overage fee of each month and order type.

    This is the orders input to the billing report. A form's months come from its list of spreadsheet serial dates,
    not from its start and end dates. Monthly hours apply to each month in full, per-term hours are split evenly, and
    any other usage yields null hours. Unparseable entries are written to `unreadable_months` for correction.
    Only the first `max_months` entries are used (0 means no limit); truncated months are written to `cut_months`.
    """
    forms = read_table(spark, data_dir, ORDER_FORMS)
    write_skipped_months(forms, Warehouse.open(spark, warehouse_dir), max_months)
    return monthly_orders(forms, max_months)


@job
def unreadable_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month list entries that billing skips because they cannot be parsed as serial dates.

    Each is an ordered month that will be missing from the report. Returns one row per entry, with its form and its
    position in the list.
    """
    return find_unparseable_months(read_table(spark, data_dir, ORDER_FORMS))
