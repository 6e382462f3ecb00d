"""Account grouping and similarity based on shared testers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from hourbook.billing.tasks import is_response
from hourbook.jobs import job
from hourbook.operators.graphs import connected_components
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.operators.set_similarity import similar_sets
from hourbook.sources.schemas import TASKS
from hourbook.sources.tables import read_table


def get_tester_assignments(tasks: DataFrame) -> DataFrame:
    """Return the `account_id`, `user_id` and `task_id` of each tester response to a task list."""
    columns = [
        "account_id",
        col("assigned_to_user_id").alias("user_id"),
        col("id").alias("task_id"),
    ]
    return tasks.filter(is_response()).select(*columns).dropna()


def group_by_regular_testers(tasks: DataFrame, min_tasks: int = 5) -> DataFrame:
    """Group accounts that share regular testers, directly or transitively.

    Linking each tester's accounts to the one with the minimum id gives the same connected components as all pairs.
    """
    regular_testers = materialise(
        get_tester_assignments(tasks)
        .distinct()
        .groupBy("account_id", "user_id")
        .count()
        .filter(col("count") >= min_tasks)
    )
    hub_accounts = regular_testers.groupBy("user_id").agg(
        F.min("account_id").alias("home")
    )
    edges = look_up(regular_testers, hub_accounts, "user_id", "inner")
    components = connected_components(
        edges.select(col("account_id").alias("source"), col("home").alias("target"))
    )
    accounts = materialise(
        edges.groupBy("account_id")
        .agg(count_if(col("home") == col("account_id")).alias("own_testers"))
        .join(components.withColumnRenamed("node", "account_id"), "account_id", "left")
        .withColumn("component", coalesce("component", "account_id"))
    )
    groups = accounts.groupBy("component").agg(
        F.min("account_id").alias("group_id"),
        count("*").alias("group_accounts"),
        F.sum("own_testers").alias("group_testers"),
    )
    return look_up(accounts, groups, "component", "inner").drop(
        "component", "own_testers"
    )


def find_similar_accounts(
    tasks: DataFrame, min_percent: int = 50, min_testers: int = 5
) -> DataFrame:
    """Return account pairs whose tester sets have a Jaccard similarity of at least `min_percent` percent."""
    memberships = get_tester_assignments(tasks).withColumnsRenamed(
        {"account_id": "set_id", "user_id": "member"}
    )
    return similar_sets(memberships, min_percent, min_testers).select(
        least("smaller", "larger").alias("account_id"),
        greatest("smaller", "larger").alias("other_account_id"),
        col("shared").alias("shared_testers"),
        "similarity",
    )


@job
def shared_tester_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that depend on the same regular testers, for joint capacity planning.

    A regular tester has responded to at least five task lists for the account. Groups are the connected components
    formed by shared regular testers. Returns one row per account with a regular tester, with its group's id and size.
    """
    return group_by_regular_testers(read_table(spark, data_dir, TASKS))


@job
def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with similar sets of testers.

    Returns every pair in which both accounts have at least five testers and the Jaccard similarity is at least 50%.
    """
    return find_similar_accounts(read_table(spark, data_dir, TASKS))
