"""Date arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, expr, lit, month, sequence, trunc, year

# Day zero for spreadsheet serial dates.
SPREADSHEET_EPOCH = date(1899, 12, 30)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600


def to_calendar_date(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(col_name).cast("date")


def month_start(col_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(to_calendar_date(col_name), "month")


def truncate_to_day(col_name: str) -> Column:
    """Truncate a date or timestamp column to midnight."""
    return to_calendar_date(col_name).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Build a date literal. `F.lit` fails on years before 1000, which source systems use as placeholders."""
    return lit(day.isoformat()).cast("date")


def day_start_literal(day: date) -> Column:
    """Build a timestamp literal for the start of the given day."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def serial_to_month(serial: Column) -> Column:
    """Convert a spreadsheet serial date to the first day of its month."""
    return trunc(date_add(date_literal(SPREADSHEET_EPOCH), serial), "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increments by one each calendar month."""
    return year(date_col) * 12 + month(date_col)


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates from the month of `start` to the month of `end`, inclusive."""
    return sequence(
        trunc(start, "month"), trunc(end, "month"), expr("INTERVAL 1 MONTH")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (timestamp - day_start_literal(date(1970, 1, 1))).cast("decimal(20,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")
