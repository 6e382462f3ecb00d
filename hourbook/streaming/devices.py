"""Device lists for tasks, when tasks and device rows arrive as two independent streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hourbook.billing.tasks import is_response
from hourbook.devices.lists import aggregate_device_lists
from hourbook.jobs import job
from hourbook.operators.joins import look_up
from hourbook.sources.layered import LayeredTable
from hourbook.sources.schemas import DEVICES, TASKS
from hourbook.sources.tables import stream_table
from hourbook.sources.warehouse import Warehouse
from hourbook.streaming.live import LiveTable, maintain_derived_table

TASK_DEVICES_TABLE = "live_task_devices"
TASK_DEVICES_SCHEMA = (
    "task_id bigint, response_id bigint, devices string, device_count bigint"
)


def _join_device_lists(seen: DataFrame, _new: DataFrame) -> DataFrame:
    tasks = seen.filter(col("task_id").isNotNull()).select("task_id", "response_id")
    device_lists = aggregate_device_lists(
        seen.filter(col("description").isNotNull()), "response_id"
    )
    return look_up(tasks, device_lists, "response_id", "inner")


def live_task_devices(
    tasks: DataFrame, devices: DataFrame, warehouse: Warehouse
) -> LiveTable:
    """Maintain each task's device list, regardless of arrival order or the delay between the two streams.

    Both streams are written to one ledger keyed by response. A stream-stream join would produce a row for every
    task-device pair of a response; here each list is aggregated once and then joined to its tasks.
    """
    task_refs = tasks.filter(is_response()).select(
        col("foreign_key").alias("response_id"), col("id").alias("task_id")
    )
    response_devices = devices.withColumnRenamed("task_list_response_id", "response_id")
    events = task_refs.dropna().unionByName(
        response_devices.dropna(), allowMissingColumns=True
    )
    schema = StructType.fromDDL(TASK_DEVICES_SCHEMA)
    table = LayeredTable(
        warehouse, TASK_DEVICES_TABLE, schema, ["response_id"], replacing=True
    )
    return maintain_derived_table(
        events, table, lambda batch: batch.distinct(), _join_device_lists
    )


@job
def stream_task_devices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Attach device lists to tasks, when tasks and device rows arrive as two independent streams.

    A task is added to `live_task_devices` once both the task and a device for its response have arrived. Its list is
    rewritten whenever more devices arrive.
    """
    tasks = stream_table(spark, data_dir, TASKS)
    devices = stream_table(spark, data_dir, DEVICES)
    return live_task_devices(
        tasks, devices, Warehouse.open(spark, warehouse_dir)
    ).catch_up()
