"""Account segmentation by the mix of work purchased."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from hourbook.billing.orders import ORDER_TYPES
from hourbook.billing.tasks import deduplicate_tasks, with_category
from hourbook.functions.amounts import sum_hours
from hourbook.jobs import job
from hourbook.operators.lineage import materialise
from hourbook.sources.tables import Sources

# K-means can converge to a poor local optimum, so fit once per seed and keep the model with the lowest cost.
SEEDS = (1, 2, 3)

logger = logging.getLogger(__name__)


def compute_work_mixes(sources: Sources) -> DataFrame:
    """Compute each account's `mix`: the share of its hours in each order type."""
    valid_df = (
        with_category(sources.tasks, sources)
        .filter(col("hours") > 0)
        .dropna(subset=["account_id", "order_type"])
    )
    shares = [
        sum_hours(when(col("order_type") == name, col("hours"))).cast("double")
        / sum_hours().cast("double")
        for name in ORDER_TYPES
    ]
    tasks = deduplicate_tasks(valid_df, "account_id", "order_type", "hours")
    return tasks.groupBy("account_id").agg(array(*shares).alias("mix"))


def cluster_mixes(
    mixes: DataFrame, segments: int = 5, max_iterations: int = 300
) -> DataFrame:
    """Add each account's `segment` and its `centre`, running k-means until convergence or `max_iterations`."""
    features_df = materialise(mixes.withColumn("features", array_to_vector("mix")))
    if features_df.isEmpty():
        return features_df.select(
            "account_id", "mix", lit(0).alias("segment"), col("mix").alias("centre")
        )
    # The default solver fails if there are fewer distinct mixes than segments.
    k_means = KMeans(
        k=segments,
        maxIter=max_iterations,
        tol=1e-6,
        solver="row",
        predictionCol="segment",
    )
    model = min(
        (k_means.setSeed(seed).fit(features_df) for seed in SEEDS),
        key=lambda m: m.summary.trainingCost,
    )
    if model.summary.numIter >= max_iterations:
        logger.warning("The segments were still moving after %d steps.", max_iterations)
    centres = lit([centre.tolist() for centre in model.clusterCenters()])
    return model.transform(features_df).select(
        "account_id", "mix", "segment", centres[col("segment")].alias("centre")
    )


@job
def segment_accounts(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster accounts by the distribution of their hours across the six order types.

    Returns one row per account with hours in those types: its `mix` of shares, its `segment`, and that segment's
    centroid as `centre`.
    """
    return cluster_mixes(compute_work_mixes(Sources(spark, data_dir)), segments)
