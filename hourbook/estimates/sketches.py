"""Approximate aggregations using fixed-size sketches, built per partition before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
)

from hourbook.billing.tasks import deduplicate_tasks
from hourbook.functions.dates import month_start, seconds_between
from hourbook.jobs import job
from hourbook.sources.schemas import DEVICES, TASKS
from hourbook.sources.tables import read_table
from hourbook.sources.warehouse import Warehouse

TESTER_SKETCHES_TABLE = "monthly_tester_sketches"

# 2**14 HyperLogLog registers give a standard error under 1 percent.
REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
WAIT_PERCENTILES = (50, 90, 99)

# With this many counters, the error of an estimated count is under 0.04 percent of the total row count.
MAX_ITEMS_TRACKED = 10_000
MERGE_GROUPS = 256
# Midpoint between the frequency that must be reported (0.5 percent) and the one that must not (0.4 percent).
MIN_FREQUENT_SHARE = 0.0045


def sketch_testers(tasks: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of assignees per approval `month`."""
    return (
        tasks.dropna(subset=["assigned_to_user_id", "approved_at"])
        .groupBy(month_start("approved_at").alias("month"))
        .agg(hll_sketch_agg("assigned_to_user_id", REGISTER_BITS).alias("sketch"))
    )


def estimate_distinct_testers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct testers per month, quarter, year and overall by merging the monthly sketches."""
    period_starts = {
        grain: trunc("month", grain) for grain in ("month", "quarter", "year")
    }
    period_starts["all"] = lit(None).cast("date")
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "sketch")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("testers"))
    )


def estimate_wait_percentiles(tasks: DataFrame) -> DataFrame:
    """Estimate percentiles of the seconds from completion to approval, per approval month and task origin."""
    wait_times = deduplicate_tasks(
        tasks.filter(col("approved_at") >= col("done_at")),
        month_start("approved_at").alias("month"),
        col("foreign_key_type").alias("task_origin"),
        seconds_between(col("done_at"), col("approved_at")).alias("wait"),
    )
    percentiles = percentile_approx(
        "wait", [percent / 100 for percent in WAIT_PERCENTILES], PERCENTILE_ACCURACY
    )
    return wait_times.groupBy("month", "task_origin").agg(
        count("*").alias("tasks"),
        *(
            percentiles[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(WAIT_PERCENTILES)
        ),
    )


def estimate_frequent_devices(devices: DataFrame) -> DataFrame:
    """Find descriptions that make up roughly 0.5 percent of rows or more, without shuffling the long tail.

    Frequent-items sketches are merged in two stages, so no single Spark task receives one from every input file.
    """
    partial_sketches = (
        devices.filter(col("description").isNotNull())
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(description, {MAX_ITEMS_TRACKED})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_ITEMS_TRACKED})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged_sketch.select(
            inline(
                expr(f"approx_top_k_estimate(sketch, {int(2 / MIN_FREQUENT_SHARE)})")
            ),
            "total_rows",
        )
        .filter(col("count") >= col("total_rows") * MIN_FREQUENT_SHARE)
        .toDF("description", "estimated_rows", "total_rows")
    )


@job
def approx_active_testers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct testers with approved work per month, quarter, year and overall.

    Writes one small sketch per month to `monthly_tester_sketches` and merges them for each period,
    without rescanning the tasks. Estimates are typically within 1 percent.
    """
    sketches = sketch_testers(read_table(spark, data_dir, TASKS))
    return estimate_distinct_testers(
        Warehouse.open(spark, warehouse_dir).save(TESTER_SKETCHES_TABLE, sketches)
    )


@job
def approx_approval_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail wait times from completion to approval, per month and task origin.

    Task counts are exact. Each percentile is an observed wait time with a rank error of at most 0.05 percent.
    """
    return estimate_wait_percentiles(read_table(spark, data_dir, TASKS))


@job
def approx_common_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device descriptions that make up roughly 0.5 percent of all rows or more, with estimated counts.

    Runs in a single pass with bounded memory, regardless of the number of distinct descriptions.
    """
    return estimate_frequent_devices(read_table(spark, data_dir, DEVICES))
