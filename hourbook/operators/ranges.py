"""Range predicates for data skipping when looking up keys in a sorted table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

_MAX_RANGES = 16


def build_range_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate that matches every value of `column` in `keys`, including null, with few false positives.

    It consists of a bounded number of ranges, which, unlike a join, can be pushed down to the Parquet reader. If the
    table is sorted by that column, the reader skips the row groups and pages outside those ranges.
    """
    key = col(column)
    data_type = keys.schema[column].dataType
    ranges = (
        keys.select(column)
        .distinct()
        .repartitionByRange(_MAX_RANGES, column)
        .groupBy(spark_partition_id().alias("range"), key.isNull().alias("is_null"))
        .agg(
            F.min(key).cast("string").alias("low"),
            F.max(key).cast("string").alias("high"),
        )
    )
    conditions = (
        (
            key.isNull()
            if row.is_null
            else key.between(
                *(lit(bound).cast(data_type) for bound in (row.low, row.high))
            )
        )
        for row in ranges.collect()
    )
    return reduce(or_, conditions, lit(False))
