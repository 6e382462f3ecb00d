"""Referential integrity checks for the foreign keys of the tasks table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from hourbook.billing.tasks import is_response
from hourbook.billing.work import USER_COLUMNS
from hourbook.functions.amounts import zero_if_null
from hourbook.jobs import job
from hourbook.sources.tables import Sources


def _foreign_key_targets(sources: Sources) -> dict[str, DataFrame]:
    """Map each foreign key to the table whose `id` it references. All keys except `team` are task column names."""
    return {
        "account_id": sources.accounts,
        "project_id": sources.projects,
        "task_type_id": sources.task_types,
        "test_cycle_id": sources.runs,
        "foreign_key": sources.responses,
        **dict.fromkeys(USER_COLUMNS, sources.users),
        "team": sources.teams.withColumnRenamed("account_id", "id"),
    }


def _count_per_key(tasks: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Count task rows (`uses`) and target table rows (`matches`) per `link_no` and `key`.

    All foreign keys are counted in a single pass without a join, so a key that is skewed on both sides costs no
    more than any other.
    """
    fk_names = list(targets)
    task_keys = (
        tasks.withColumn("team", col("account_id"))
        .select(
            is_response().alias("is_response"),
            posexplode(array(*fk_names)).alias("link_no", "key"),
        )
        .filter((col("link_no") != fk_names.index("foreign_key")) | col("is_response"))
        .select("link_no", "key", lit(1).alias("uses"), lit(0).alias("matches"))
    )
    target_keys = [
        table.select(
            lit(fk_index).alias("link_no"),
            "id",
            lit(0).alias("uses"),
            lit(1).alias("matches"),
        )
        for fk_index, table in enumerate(targets.values())
    ]
    return (
        reduce(lambda acc, df: acc.union(df), target_keys, task_keys)
        .groupBy("link_no", "key")
        .agg(F.sum("uses").alias("uses"), F.sum("matches").alias("matches"))
    )


def audit_foreign_keys(sources: Sources) -> DataFrame:
    """For each foreign key, count the task rows whose key is null, is orphaned, or matches multiple rows."""
    targets = _foreign_key_targets(sources)
    reference_count = col("uses")
    match_count = col("matches")
    has_key = col("key").isNotNull()
    metrics = {
        "checked_rows": reference_count,
        "null_rows": when(~has_key, reference_count),
        "orphan_rows": when(has_key & (match_count == 0), reference_count),
        "multiplied_rows": when(has_key & (match_count > 1), reference_count),
        "extra_rows": when(
            has_key & (match_count > 1), reference_count * (match_count - 1)
        ),
    }
    agg_exprs = [F.sum(row_count).alias(name) for name, row_count in metrics.items()]
    totals = _count_per_key(sources.tasks, targets).groupBy("link_no").agg(*agg_exprs)
    all_foreign_keys = sources.spark.tvf.posexplode(lit(list(targets))).toDF(
        "link_no", "link"
    )
    return all_foreign_keys.join(totals, "link_no", "left").select(
        "link", *(zero_if_null(name).alias(name) for name in metrics)
    )


@job
def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, orphans and join fan-out for each of the nine foreign keys from tasks to lookup tables.

    An orphaned key leaves a task without its lookup attributes or drops it from billing. A key that matches multiple
    rows multiplies the task's hours; `extra_rows` is the number of rows added by joining on that key alone.
    """
    return audit_foreign_keys(Sources(spark, data_dir))
