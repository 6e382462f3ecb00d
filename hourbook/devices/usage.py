"""Device usage: the most tested devices per account and the devices frequently tested together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    size,
    sort_array,
    trim,
    try_divide,
)

from hourbook.billing.tasks import is_response
from hourbook.functions.text import ascii_lower
from hourbook.jobs import job
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.operators.ordering import top_ranked
from hourbook.sources.schemas import DEVICES
from hourbook.sources.tables import Sources, read_table


def _tested_devices(devices: DataFrame) -> DataFrame:
    """Return distinct (`response_id`, `device`) pairs, with device names trimmed and ASCII-lowercased."""
    return (
        devices.select(
            col("task_list_response_id").alias("response_id"),
            ascii_lower(trim("description")).alias("device"),
        )
        .filter(col("response_id").isNotNull() & (col("device") != ""))
        .distinct()
    )


def rank_devices(sources: Sources, top_n: int = 5) -> DataFrame:
    """Return each account's `top_n` most tested devices, with the share of all its responses that include them."""
    responses = materialise(
        sources.tasks.filter(is_response() & col("account_id").isNotNull())
        .select("account_id", col("foreign_key").alias("response_id"))
        .distinct()
        .join(sources.responses.select(col("id").alias("response_id")), "response_id")
    )
    device_counts = (
        responses.join(_tested_devices(sources.devices), "response_id")
        .groupBy("account_id", "device")
        .agg(count("*").alias("responses"))
    )
    return (
        top_ranked(device_counts, ["account_id"], [desc("responses"), "device"], top_n)
        .join(responses.groupBy("account_id").count(), "account_id")
        .select(
            "account_id",
            "rank",
            "device",
            "responses",
            (col("responses") / col("count")).alias("share"),
        )
    )


def find_frequent_device_sets(
    devices: DataFrame,
    min_responses: int = 5,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Find frequent itemsets of two or more devices across responses using parallel FP-growth.

    An infrequent device cannot be in a frequent itemset, so it is pruned before baskets are built. This bounds
    each basket by the mean basket size divided by `min_support`, even for a response with millions of rows.
    """
    response_devices = materialise(_tested_devices(devices))
    response_count = response_devices.select("response_id").distinct().count()
    min_count = max(min_responses, math.ceil(min_support * response_count))
    frequent_devices = (
        response_devices.groupBy("device").count().filter(col("count") >= min_count)
    )
    baskets = materialise(
        look_up(response_devices, frequent_devices, "device", "left_semi")
        .groupBy("response_id")
        .agg(collect_list("device").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )
    # FP-growth rounds fractional support up to a count; subtracting 0.5 keeps that count exact.
    min_basket_support = (min_count - 0.5) / max(baskets.count(), min_count)
    num_partitions = int(devices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    itemsets = (
        FPGrowth(minSupport=min_basket_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(size("items") > 1).select(
        sort_array("items").alias("devices"),
        col("freq").alias("responses"),
        try_divide("freq", lit(response_count)).alias("support"),
    )


@job
def device_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's five most tested devices, with the share of its responses that include them.

    Each response counts once per device, ignoring case and surrounding spaces. The total includes responses with no
    devices and excludes deleted responses.
    """
    return rank_devices(Sources(spark, data_dir))


@job
def device_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of devices that are frequently tested together, to plan which to keep side by side.

    Returns one row per set of two or more devices that appears in at least five responses and in at least
    0.2 percent of the responses with any device. `support` is the fraction of those responses containing the set.
    """
    return find_frequent_device_sets(read_table(spark, data_dir, DEVICES))
