"""Predictions of hours and late completion for new tasks."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, log, log1p

from hourbook.billing.tasks import deduplicate_tasks
from hourbook.functions.dates import (
    SECONDS_PER_HOUR,
    seconds_between,
    day_start_literal,
)
from hourbook.jobs import job
from hourbook.models.fitting import ROUNDING_DIGITS, AdditiveModel, fit_probability
from hourbook.operators.lineage import materialise
from hourbook.sources.schemas import TASKS
from hourbook.sources.tables import read_table

# Tasks created before this date are used for training; those created on or after it are scored.
TRAINING_CUTOFF = date(2025, 7, 1)


def estimate_hours(tasks: DataFrame, cutoff: date) -> DataFrame:
    """Predict hours for tasks created on or after `cutoff` from their type, account and assignee.

    Each factor has a multiplicative effect on the baseline hours. Fitting in log space estimates typical rather than
    mean hours, and keeps outliers, such as an occasional 60x entry, from inflating the estimate.
    """
    factors = ["task_type_id", "account_id", "assigned_to_user_id"]
    history = tasks.filter(
        (col("created_at") < day_start_literal(cutoff)) & (col("hours") > 0)
    )
    train_df = materialise(
        deduplicate_tasks(history, *factors, log("hours").alias("log_hours"))
    )
    model = AdditiveModel.fit(train_df, "log_hours", factors)
    new_tasks = deduplicate_tasks(
        tasks.filter(col("created_at") >= day_start_literal(cutoff)), *factors
    )
    hours = greatest(F.round(exp("estimate"), ROUNDING_DIGITS), lit(0.01))
    return model.with_estimate(new_tasks).select(
        "task_id", hours.alias("predicted_hours")
    )


def _log_hours_between(start: Column, end: Column) -> Column:
    return log1p(greatest(seconds_between(start, end), lit(0)) / SECONDS_PER_HOUR)


def estimate_lateness(tasks: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of late completion for each task created on or after `cutoff`.

    An additive model first estimates the duration from task type and assignee. A logistic regression then
    combines that estimate with the time allowed for the task.
    """
    factors = ["task_type_id", "assigned_to_user_id"]
    created_at = col("created_at")
    due_at = col("due_at")
    done_at = col("done_at")
    starts_at = coalesce("starts_at", created_at)
    creation_features = {
        "notice": _log_hours_between(created_at, due_at),
        "time_allowed": _log_hours_between(starts_at, due_at),
        "has_start": col("starts_at").isNotNull().cast("int"),
    }
    tasks = tasks.filter(due_at.isNotNull()).withColumns(creation_features)
    train_df = materialise(
        deduplicate_tasks(
            tasks.filter(
                (created_at < day_start_literal(cutoff))
                & (done_at < day_start_literal(cutoff))
            ),
            *factors,
            *creation_features,
            _log_hours_between(starts_at, done_at).alias("time_taken"),
            (done_at > due_at).alias("was_late"),
        )
    )
    duration_model = AdditiveModel.fit(train_df, "time_taken", factors)
    features = [col(name) for name in ("estimate", *creation_features)]
    probability = fit_probability(
        duration_model.with_estimate(train_df), col("was_late"), features
    )
    new_tasks = deduplicate_tasks(
        tasks.filter(created_at >= day_start_literal(cutoff)),
        *factors,
        *creation_features,
    )
    return duration_model.with_estimate(new_tasks).select(
        "task_id", probability.alias("late_probability")
    )


@job
def predict_task_hours(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the hours for each new task from features available at creation time.

    Trains on tasks created before the cutoff and returns one row per task created on or after it, including tasks
    with an unseen type, account or assignee.
    """
    return estimate_hours(read_table(spark, data_dir, TASKS), cutoff)


@job
def predict_late_tasks(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each new task is completed after its due time.

    Trains on tasks completed before the cutoff and returns one row per task that has a due time and was created
    on or after the cutoff.
    """
    return estimate_lateness(read_table(spark, data_dir, TASKS), cutoff)
