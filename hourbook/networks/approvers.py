"""Approver influence in the task approval graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hourbook.billing.tasks import deduplicate_tasks
from hourbook.functions.amounts import zero_if_null
from hourbook.jobs import job
from hourbook.operators.graphs import page_rank
from hourbook.operators.lineage import materialise
from hourbook.sources.schemas import TASKS
from hourbook.sources.tables import read_table


def rank_approvers(tasks: DataFrame) -> DataFrame:
    """Compute each user's PageRank, treating approved tasks as edges from assignee to approver."""
    assignee = col("assigned_to_user_id")
    approver = col("approved_by")
    approved = tasks.filter((col("is_approved") == 1) & (assignee != approver))
    edges = materialise(
        deduplicate_tasks(approved, assignee.alias("source"), approver.alias("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    approval_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("approvals")
    )
    return (
        page_rank(edges)
        .join(approval_counts, "node", "left")
        .select(
            col("node").alias("user_id"),
            "score",
            zero_if_null("approvals").alias("approvals"),
        )
    )


@job
def approver_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by how much approved work depends on them, directly or through other approvers.

    `score` is the PageRank over assignee-to-approver edges, weighted by task count; the scores sum to 1.
    `approvals` is the number of tasks that the user approved for others.
    """
    return rank_approvers(read_table(spark, data_dir, TASKS))
