"""Category prediction for tasks that cannot be billed because their category is missing."""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    lit,
    log,
    log2,
)

from hourbook.billing.tasks import deduplicate_tasks, with_category_id
from hourbook.functions.amounts import zero_if_null
from hourbook.functions.dates import day_start_literal
from hourbook.jobs import job
from hourbook.models.tasks import TRAINING_CUTOFF
from hourbook.operators.lineage import materialise
from hourbook.sources.schemas import TASK_TYPES, TASKS
from hourbook.sources.tables import read_table

# Features used to predict a task's category. The columns in each group form one joint feature.
FEATURE_GROUPS = {
    "by_account": ["account_id"],
    "by_kind_of_task": ["origin", "billable", "hours_band"],
}

# Smoothing pseudo-count: each feature value gets this many extra tasks, distributed according to the class priors.
SMOOTHING_TASKS = 10


def _log_likelihood_ratios(
    train_df: DataFrame, feature_cols: Sequence[str], priors: Mapping[int, float]
) -> DataFrame:
    """Return an array of smoothed log-likelihood ratios, one per category, for each value of a feature group."""
    log_ratios = [
        log(
            (count_if(col("label") == label) / prior + SMOOTHING_TASKS)
            / (F.count("*") + SMOOTHING_TASKS)
        )
        for label, prior in priors.items()
    ]
    return materialise(
        train_df.groupBy(*feature_cols).agg(array(*log_ratios).alias("evidence"))
    )


def _build_task_features(
    tasks: DataFrame, task_types: DataFrame, holdout_start: date
) -> DataFrame:
    """Return one row per task with its category as `label`, a `held_out` flag and the feature columns."""
    in_holdout_period = coalesce(
        col("created_at") >= day_start_literal(holdout_start), lit(False)
    )
    return deduplicate_tasks(
        with_category_id(tasks, task_types),
        col("category_id").alias("label"),
        (col("category_id").isNotNull() & in_holdout_period).alias("held_out"),
        "account_id",
        coalesce("foreign_key_type", lit("")).alias("origin"),
        col("is_billable").eqNullSafe(1).alias("billable"),
        coalesce(F.round(log2("hours") * 2), lit(-math.inf)).alias("hours_band"),
    )


def _with_predicted_category(tasks: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the `category_id` predicted by naive Bayes, or null if the training set is empty.

    The likelihood tables grow with the number of accounts, so they stay distributed. Only the small list of
    categories is collected to the driver.
    """
    label_counts = dict(sorted(train_df.groupBy("label").count().collect()))
    if not label_counts:
        return tasks.withColumn("category_id", lit(None).cast("bigint"))
    priors = {
        label: count / sum(label_counts.values())
        for label, count in label_counts.items()
    }
    scores = [lit(math.log(prior)) for prior in priors.values()]
    for name, cols in FEATURE_GROUPS.items():
        tasks = tasks.join(
            _log_likelihood_ratios(train_df, cols, priors).withColumnRenamed(
                "evidence", name
            ),
            cols,
            "left",
        )
        scores = [
            score + zero_if_null(col(name)[index]) for index, score in enumerate(scores)
        ]
    best_position = array_position("scores", array_max("scores")).cast("int")
    labels = lit(list(priors)).cast("array<bigint>")
    return tasks.withColumn("scores", array(*scores)).withColumn(
        "category_id", element_at(labels, best_position)
    )


def suggest_categories(
    tasks: DataFrame, task_types: DataFrame, holdout_start: date
) -> DataFrame:
    """Predict `category_id` for unlabelled tasks and for the latest tasks, which are `held_out` for evaluation."""
    features_df = materialise(_build_task_features(tasks, task_types, holdout_start))
    is_training = col("label").isNotNull() & ~col("held_out")
    predictions = _with_predicted_category(
        features_df.filter(~is_training), features_df.filter(is_training)
    )
    return predictions.select("task_id", "held_out", "category_id")


@job
def infer_missing_category(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a category for tasks excluded from billing because their type or its category is missing.

    Labelled tasks created on or after the cutoff are excluded from training. They are also scored and marked
    `held_out`, so that prediction accuracy can be measured.
    """
    return suggest_categories(
        read_table(spark, data_dir, TASKS),
        read_table(spark, data_dir, TASK_TYPES),
        cutoff,
    )
