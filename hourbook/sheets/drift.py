"""Schema drift detection and column profiling for sheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    nullif,
    when,
)

from hourbook.functions.amounts import zero_if_null
from hourbook.functions.text import is_date, is_decimal, is_integer
from hourbook.jobs import job
from hourbook.sheets.headers import find_headers, is_repeated
from hourbook.sheets.layout import TAB_KEYS, TABS, Tab, declared_names
from hourbook.sheets.records import body_cells, headers_with_valid_names
from hourbook.sources.schemas import CELLS
from hourbook.sources.tables import read_table

# Candidate types for inference, narrowest first, and the percentage of a column's values that must match.
TYPE_TESTS = {"bigint": is_integer, "decimal": is_decimal, "date": is_date}
MIN_TYPE_MATCH_PERCENT = 95


def detect_schema_drift(headers: DataFrame, tabs: Sequence[Tab] = TABS) -> DataFrame:
    """Return each tab's missing, repeated, extra or moved columns with their declared and actual positions."""
    name = col("column_name")
    declared_pos = col("declared_position")
    actual_pos = col("found_position")

    def find_position(names: Column) -> Column:
        return nullif(array_position(names, name), lit(0)).cast("int")

    drift_type = (
        when(actual_pos.isNull(), "missing")
        .when(is_repeated(name), "repeated")
        .when(declared_pos.isNull(), "extra")
        .when(declared_pos != actual_pos, "moved")
    )
    all_names = array_union(declared_names(tabs), array_compact("column_names"))
    return (
        headers.withColumn("column_name", explode(all_names))
        .withColumn("declared_position", find_position(declared_names(tabs)))
        .withColumn("found_position", find_position(col("column_names")))
        .select(*TAB_KEYS, name, drift_type.alias("drift"), declared_pos, actual_pos)
        .filter(col("drift").isNotNull())
    )


def profile_columns(cells: DataFrame, tabs: Sequence[Tab] = TABS) -> DataFrame:
    """Compute value statistics and infer a type for each tab and column name across all workbooks."""
    column_keys = ["tab", "column_name"]
    headers = headers_with_valid_names(cells, tabs)
    body_df = body_cells(cells, headers, tabs)
    cell_counts_df = (
        body_df.groupBy(*TAB_KEYS)
        .agg(count_distinct("row_no").alias("rows"))
        .join(headers, TAB_KEYS)
        .withColumn("column_name", explode("column_names"))
        .groupBy(*column_keys)
        .agg(count("*").alias("workbooks"), F.sum("rows").alias("cells"))
    )
    type_counts = [
        F.sum(when(test(col("value")), col("count"))).alias(name)
        for name, test in TYPE_TESTS.items()
    ]
    value_stats_df = (
        body_df.groupBy(*column_keys, "value")
        .count()
        .groupBy(*column_keys)
        .agg(
            F.sum("count").alias("filled"),
            count("*").alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
            *type_counts,
        )
    )
    suggestions = [
        when(col(name) * 100 >= col("filled") * MIN_TYPE_MATCH_PERCENT, name)
        for name in TYPE_TESTS
    ]
    return cell_counts_df.join(value_stats_df, column_keys, "left").select(
        *column_keys,
        "workbooks",
        "cells",
        zero_if_null("filled").alias("filled"),
        zero_if_null("distinct_values").alias("distinct_values"),
        "max_length",
        coalesce(*suggestions, lit("string")).alias("suggested_type"),
    )


@job
def sheet_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each tab's header and its declared schema.

    Returns one row per tab and column that is 'missing', 'repeated', 'extra' or 'moved'. Only missing and repeated
    columns block a load.
    """
    return detect_schema_drift(find_headers(read_table(spark, data_dir, CELLS)))


@job
def sheet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sheet column across all workbooks to help revise the declared schemas.

    Returns each column's workbook count, total and non-blank cell counts, distinct value count and maximum length.
    The suggested type is the narrowest one that matches at least 95 percent of the non-blank cells.
    """
    return profile_columns(read_table(spark, data_dir, CELLS))
