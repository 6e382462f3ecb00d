"""Running totals, ranks and exact quantiles within groups of any size.

A plain window sorts each group in a single task. These operators range-partition large groups instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from hourbook.functions.amounts import zero_if_null
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise

Order = Sequence[Column | str]


def _sum_preceding(value: Column, keys: Sequence[str], order_by: Order) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.sum(value).over(window)


def with_prefix_sum(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows of each group. `order_by` must have no ties.

    Rows are evenly range-partitioned and summed within each partition, then offset by their group's total from
    earlier partitions. The partitioned rows are materialised so that both steps see the same partition boundaries.
    """
    partitioned = materialise(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *partition_keys,
            _sum_preceding(col("_total"), keys, ["_slice"]).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    local_sums = partitioned.withColumn(
        output_col, zero_if_null(_sum_preceding(value, partition_keys, order_by))
    )
    # Only a partition's first group can start in an earlier one, so `offsets` has at most one row per partition.
    return (
        look_up(local_sums, broadcast(offsets), partition_keys, match_nulls=True)
        .withColumn(output_col, col(output_col) + zero_if_null("_carried"))
        .drop("_slice", "_carried")
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str = "rank"
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1. `order_by` must have no ties."""
    return with_prefix_sum(df, keys, order_by, lit(1), output_col).withColumn(
        output_col, col(output_col) + 1
    )


def top_ranked(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `rank`.

    For a limit of up to 1000, Spark keeps only that many rows per group in each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def with_percentile_positions(
    df: DataFrame, keys: Sequence[str], order_by: Order, weight: Column
) -> DataFrame:
    """Add cumulative and total weights for `exact_percentile`. Each row represents `weight` equal observations."""
    cumulative = with_prefix_sum(df, keys, order_by, weight, "_places_before")
    group_totals = cumulative.groupBy(*keys).agg(F.sum(weight).alias("_places"))
    return look_up(cumulative, group_totals, keys, "inner", match_nulls=True)


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of `value_col` over `with_percentile_positions` rows."""
    return F.max(
        when(col("_places_before") * 100 < col("_places") * percent, col(value_col))
    )
