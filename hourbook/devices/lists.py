"""Aggregation of each response's devices into a comma-separated string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_set, size, sort_array, when

from hourbook.jobs import job
from hourbook.sources.schemas import DEVICES
from hourbook.sources.tables import read_table

SEPARATOR = ", "


def aggregate_device_lists(
    devices: DataFrame, response_id_col: str = "task_list_response_id"
) -> DataFrame:
    """Return each response's distinct descriptions, concatenated in byte order (null if none), and their count.

    Duplicates are dropped before the shuffle, so a group's aggregation buffer is no larger than its output list.
    """
    descriptions = sort_array(collect_set("description"))
    return devices.groupBy(response_id_col).agg(
        when(size(descriptions) > 0, array_join(descriptions, SEPARATOR)).alias(
            "devices"
        ),
        size(descriptions).cast("bigint").alias("device_count"),
    )


@job
def response_device_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's devices as a sorted, deduplicated, comma-separated list.

    Descriptions are not normalised, so values that differ in case or whitespace are listed separately.
    """
    return aggregate_device_lists(read_table(spark, data_dir, DEVICES))
