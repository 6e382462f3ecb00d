"""Validation and normalisation of free text from spreadsheet cells and forms."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
)

# Known typos in sheet headers, mapped to their corrections.
HEADER_TYPOS = {"inlcuded": "included"}


def is_not_blank(text: Column) -> Column:
    """Check whether the text contains anything other than Unicode whitespace. Returns null for null input."""
    return text.rlike(r"\P{IsWhite_Space}")


def matches_full_pattern(text: Column, pattern: str) -> Column:
    """Check whether the trimmed text fully matches a regular expression."""
    return trim(text).rlike(rf"\A(?:{pattern})\z")


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer of at most 18 digits, which is guaranteed to fit in a bigint."""
    return matches_full_pattern(text, "-?[0-9]{1,18}")


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal number with no currency symbol, thousands separator or exponent."""
    return matches_full_pattern(text, r"-?[0-9]+(\.[0-9]+)?")


def is_date(text: Column) -> Column:
    """Check whether the text is a valid date in yyyy-MM-dd format."""
    well_formed = matches_full_pattern(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return well_formed & trim(text).try_cast("date").isNotNull()


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digits_of(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def column_name_for(header: Column) -> Column:
    """Normalise a header to a warehouse column name, e.g. ' Fee ($/h) ' to fee_h. An empty result becomes null."""
    text = lower(header)
    for typo, correction in HEADER_TYPOS.items():
        text = replace(text, lit(typo), lit(correction))
    words = regexp_extract_all(text, lit("[a-z0-9]+"), 0)
    return nullif(regexp_replace(array_join(words, "_"), "^(?=[0-9])", "col_"), lit(""))
