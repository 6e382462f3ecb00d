"""Recommendations of testers who have not yet worked for an account."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    struct,
)

from hourbook.functions.dates import day_start_literal
from hourbook.jobs import job
from hourbook.models.tasks import TRAINING_CUTOFF
from hourbook.networks.testers import get_tester_assignments
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.operators.ordering import top_ranked, with_rank
from hourbook.sources.schemas import TASKS
from hourbook.sources.tables import read_table

logger = logging.getLogger(__name__)


def _assign_majority_pool(
    edges: DataFrame, pools: DataFrame, neighbour_col: str, node_col: str
) -> DataFrame:
    """Assign each node in `node_col` the most common pool among its neighbours in `neighbour_col`."""
    votes = (
        look_up(edges, pools, neighbour_col, "inner").groupBy(node_col, "pool").count()
    )
    return votes.groupBy(node_col).agg(
        max_by("pool", struct("count", "pool")).alias("pool")
    )


def find_pools(edges: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Assign each account a tester `pool` by label propagation over the bipartite account-tester graph.

    Pool labels are tester ids, initialised to the tester with the most tasks for each account. Iteration stops when
    no account changes pool or `max_iterations` is reached.
    """
    pools = edges.groupBy("account_id").agg(
        max_by("user_id", struct("tasks", "user_id")).alias("pool")
    )
    for _ in range(max_iterations):
        previous = pools
        pools = materialise(
            _assign_majority_pool(
                edges,
                _assign_majority_pool(edges, previous, "account_id", "user_id"),
                "user_id",
                "account_id",
            )
        )
        if pools.subtract(previous).isEmpty():
            break
    else:
        logger.warning(
            "Accounts were still changing pools after %d passes.", max_iterations
        )
    return pools


def _top_unused_testers(
    edges: DataFrame, memberships: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` testers that an account has not used, for each `list` it belongs to.

    A list ranks testers by how many of its accounts they served. An account's best unused ranks all lie within
    `top_n` positions after the start of the list or after a used rank, so only those candidates are generated.
    """
    list_edges = edges.join(memberships, "account_id")
    popularity = list_edges.groupBy("list", "user_id").count()
    ranking = materialise(
        with_rank(popularity, ["list"], [desc("count"), "user_id"], "place").drop(
            "count"
        )
    )
    used_ranks = list_edges.join(ranking, ["list", "user_id"]).select(
        "account_id", "list", "place"
    )
    unused_ranks = (
        used_ranks.unionByName(memberships.withColumn("place", lit(0)))
        .withColumn("step", explode(sequence(lit(0), lit(top_n))))
        .groupBy("account_id", "list", (col("place") + col("step")).alias("place"))
        .agg(F.min("step").alias("step"))
        .filter(col("step") > 0)
    )
    return top_ranked(unused_ranks, ["account_id", "list"], ["place"], top_n).join(
        ranking, ["list", "place"]
    )


def recommend(tasks: DataFrame, cutoff: date, top_n: int = 5) -> DataFrame:
    """Recommend `top_n` testers that each account has not used, based on tasks created before `cutoff`.

    The most popular testers in the account's pool rank first. If the pool has too few candidates, the most popular
    testers overall fill the remaining ranks.
    """
    history = get_tester_assignments(
        tasks.filter(col("created_at") < day_start_literal(cutoff))
    )
    edges = materialise(
        history.groupBy("account_id", "user_id").agg(
            count_distinct("task_id").alias("tasks")
        )
    )
    own_pool = struct(lit(False).alias("is_everyone"), "pool")
    global_pool = struct(
        lit(True).alias("is_everyone"), lit(0).cast("bigint").alias("pool")
    )
    memberships = materialise(
        find_pools(edges).select(
            "account_id", explode(array(own_pool, global_pool)).alias("list")
        )
    )
    candidates = (
        _top_unused_testers(edges, memberships, top_n)
        .groupBy("account_id", "user_id")
        .agg(F.min(struct("list.is_everyone", "place")).alias("preference"))
    )
    return top_ranked(candidates, ["account_id"], ["preference"], top_n).select(
        "account_id", "rank", "user_id"
    )


@job
def recommend_testers(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend, in rank order, five testers who have not yet worked for each account.

    Uses responses created before the cutoff to infer which accounts share a tester pool.
    """
    return recommend(read_table(spark, data_dir, TASKS), cutoff)
