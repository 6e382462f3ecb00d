"""Reproducible stratified sampling of billed work for audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, xxhash64

from hourbook.billing.tasks import deduplicate_tasks, is_chargeable
from hourbook.functions.dates import month_start
from hourbook.jobs import job
from hourbook.operators.ordering import top_ranked
from hourbook.sources.schemas import TASKS
from hourbook.sources.tables import read_table


def sample_tasks_by_month(tasks: DataFrame, per_month: int, seed: int) -> DataFrame:
    """Sample up to `per_month` chargeable tasks per month. `weight` is the number of tasks each row represents.

    Tasks are ranked by a hash of the seed and task id, so the sample is independent of partitioning and row order.
    """
    chargeable = tasks.filter(is_chargeable())
    population = deduplicate_tasks(
        chargeable, month_start("approved_at").alias("month"), "account_id", "hours"
    )
    sample = top_ranked(
        population, ["month"], [xxhash64(lit(seed), "task_id"), "task_id"], per_month
    )
    weight = col("count") / least("count", lit(per_month))
    return sample.join(population.groupBy("month").count(), "month").select(
        *population.columns, weight.alias("weight")
    )


@job
def audit_sample(
    spark: SparkSession, data_dir: str, per_month: int = 50, seed: int = 1
) -> DataFrame:
    """Draw a random sample of each month's chargeable tasks for auditors.

    Sampling is uniform within each month and deterministic for a given seed. Multiply by `weight`
    to estimate monthly totals.
    """
    return sample_tasks_by_month(read_table(spark, data_dir, TASKS), per_month, seed)
