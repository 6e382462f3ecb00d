"""A replica of the tasks table, deduplicated by id and partitioned by approval month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    nvl2,
)
from pyspark.sql.types import StructType

from hourbook.functions.amounts import sum_hours
from hourbook.functions.dates import month_start
from hourbook.jobs import job
from hourbook.operators.lineage import materialise
from hourbook.operators.ranges import build_range_filter
from hourbook.sources.partitioned import PartitionedTable
from hourbook.sources.schemas import SCHEMAS, TASKS
from hourbook.sources.tables import read_table
from hourbook.sources.warehouse import Warehouse

REPLICA_TABLE = "task_replica"

REPLICA_SCHEMA = (
    StructType(list(SCHEMAS[TASKS]))
    .add("first_delivery", "integer")
    .add("last_delivery", "integer")
    .add("approval_month", "date")
)


def task_replica(warehouse: Warehouse) -> PartitionedTable:
    """Return the task replica table. Each row also records the first and last delivery that wrote it."""
    return PartitionedTable(
        warehouse, REPLICA_TABLE, REPLICA_SCHEMA, "approval_month", sorted_by=["id"]
    )


def merge_delivery(replica: PartitionedTable, tasks: DataFrame, delivery: int) -> None:
    """Upsert a delivery by task id. A task that has since been approved moves to its approval month's partition.

    Deliveries are numbered in the order in which they were sent. The merge is idempotent, and an
    older delivery never overwrites rows from a newer one.
    """
    replica.recover()
    existing = (
        replica.read()
        .filter(build_range_filter(tasks, "id"))
        .join(tasks.select("id").distinct(), "id", "left_semi")
    )
    existing = existing.select(
        "id",
        "first_delivery",
        "last_delivery",
        col("approval_month").alias("old_month"),
    )
    upserts = materialise(
        tasks.distinct()
        .join(existing, "id", "left")
        .filter(col("last_delivery").isNull() | (col("last_delivery") < delivery))
        .withColumn("approval_month", month_start("approved_at"))
        .withColumn("old_month", nvl2("last_delivery", "old_month", "approval_month"))
        .withColumn("first_delivery", least("first_delivery", lit(delivery)))
        .withColumn("last_delivery", lit(delivery))
    )
    affected_months = explode(array_distinct(array("old_month", "approval_month")))
    replica.merge(
        upserts, replacing=upserts.select("id", affected_months.alias("approval_month"))
    )


def summarise_replica(replica: DataFrame) -> DataFrame:
    """Return the task count, total hours and number of tasks updated by a later delivery, per approval month."""
    return replica.groupBy("approval_month").agg(
        count("*").alias("tasks"),
        sum_hours().alias("hours"),
        count_if(col("last_delivery") > col("first_delivery")).alias("replaced"),
    )


@job
def merge_task_delivery(
    spark: SparkSession, delivery_dir: str, warehouse_dir: str, delivery: int
) -> DataFrame:
    """Upsert one numbered delivery of task rows into the replica, which holds one row per id.

    A newer row replaces the existing row with the same id and is written to its approval month's partition. Returns
    the replica's control totals per month.
    """
    replica = task_replica(Warehouse.open(spark, warehouse_dir))
    merge_delivery(replica, read_table(spark, delivery_dir, TASKS), delivery)
    return summarise_replica(replica.read())
