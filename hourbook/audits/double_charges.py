"""Audits for duplicate charges and overlapping time reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
)

from hourbook.billing.tasks import (
    deduplicate_tasks,
    is_chargeable,
    is_response,
    is_time_report,
)
from hourbook.functions.amounts import HOURS_TOTAL_TYPE, zero_if_null
from hourbook.functions.dates import MICROS_PER_SECOND, SECONDS_PER_HOUR, epoch_micros
from hourbook.jobs import job
from hourbook.operators.intervals import overlapping_pairs
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.sources.schemas import TASKS
from hourbook.sources.tables import read_table


def find_duplicate_charges(tasks: DataFrame) -> DataFrame:
    """Return responses with multiple chargeable tasks. All but the earliest approved task count as surplus.

    A first pass over a narrow projection finds these responses. If there are few, Spark filters out all other
    tasks during the second scan.
    """
    chargeable_tasks = tasks.filter(is_response() & is_chargeable()).withColumnRenamed(
        "foreign_key", "response_id"
    )
    duplicate_keys = (
        chargeable_tasks.groupBy("response_id")
        .agg((F.min("id") < F.max("id")).alias("is_shared"))
        .filter("is_shared")
    )
    charges = deduplicate_tasks(
        chargeable_tasks,
        "response_id",
        "account_id",
        "approved_at",
        zero_if_null("hours").alias("hours"),
    )
    charges = look_up(charges, materialise(duplicate_keys), "response_id", "left_semi")
    first_approved = F.min(struct("approved_at", "task_id", "hours"))
    return charges.groupBy("response_id").agg(
        first_approved["task_id"].alias("first_task_id"),
        count("*").alias("tasks"),
        count_distinct("account_id").alias("accounts"),
        (F.sum("hours") - first_approved["hours"])
        .cast(HOURS_TOTAL_TYPE)
        .alias("surplus_hours"),
    )


def find_double_bookings(tasks: DataFrame) -> DataFrame:
    """Return pairs of overlapping time reports for the same user, with the overlap duration."""
    reports = tasks.filter(is_time_report() & (col("hours") > 0)).dropna(
        subset=["assigned_to_user_id", "starts_at"]
    )
    start_micros = epoch_micros(col("starts_at"))
    duration_micros = (col("hours") * SECONDS_PER_HOUR).cast(
        "bigint"
    ) * MICROS_PER_SECOND
    intervals = reports.select(
        "id",
        col("assigned_to_user_id").alias("user_id"),
        "account_id",
        start_micros.alias("start"),
        (start_micros + duration_micros).alias("end"),
    ).distinct()
    overlap_micros = least("earlier.end", "later.end") - col("later.start")
    same_account = col("earlier.account_id") == col("later.account_id")
    return overlapping_pairs(intervals, "user_id").select(
        least("earlier.id", "later.id").alias("task_id"),
        greatest("earlier.id", "later.id").alias("other_task_id"),
        "user_id",
        call_function("div", overlap_micros, lit(MICROS_PER_SECOND)).alias(
            "overlap_seconds"
        ),
        coalesce(same_account, lit(False)).alias("same_account"),
    )


@job
def responses_billed_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that are charged by more than one task.

    Returns one row per response, with the earliest approved task and the total hours of the others. Duplicate
    rows of the same task are not flagged.
    """
    return find_duplicate_charges(read_table(spark, data_dir, TASKS))


@job
def double_booked_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping time reports for the same user.

    A report's interval runs from its start time for its reported hours. Returns one row per overlapping pair, with
    the overlap in seconds and whether both charge the same account. Adjacent intervals do not overlap.
    """
    return find_double_bookings(read_table(spark, data_dir, TASKS))
