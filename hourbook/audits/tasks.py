"""Task audits for billing exclusions, consistency violations and outlier hours."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    when,
)

from hourbook.billing.tasks import (
    ALL_ACCOUNTS,
    Scope,
    deduplicate_tasks,
    with_category_id,
    with_service_run,
)
from hourbook.functions.amounts import sum_hours
from hourbook.jobs import job
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.operators.ordering import exact_percentile, with_percentile_positions
from hourbook.sources.schemas import TASKS
from hourbook.sources.tables import Sources, read_table

# Time is logged in quarter hours, so a smaller median absolute deviation (MAD) only means that most tasks of a
# type have similar hours.
MIN_MAD = Decimal("0.25")


def _is_false_or_null(condition: Column) -> Column:
    """Return true if the condition is false or null."""
    return ~coalesce(condition, lit(False))


def explain_exclusions(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> DataFrame:
    """Aggregate task counts and hours by account and first failed billing rule, or 'billed' if none fails."""
    rule_cols = [
        "account_id",
        "project_id",
        "task_type_id",
        "approved_at",
        "is_approved",
        "is_done",
        "is_billable",
    ]
    tasks = deduplicate_tasks(
        sources.tasks.filter(scope.covers_account()), *rule_cols, "hours"
    )
    accounts = sources.accounts.select(
        col("id").alias("account_id"), lit(True).alias("is_known")
    )
    billing_rules = {
        "no_account": col("is_known"),
        "managed_project": col("service_run"),
        "no_category": col("category_id").isNotNull(),
        "excluded_category": scope.covers_category(),
        "out_of_period": scope.covers_period(),
        "not_approved": col("approved_at").isNotNull(),
        "not_done": col("is_done") == 1,
        "not_billable": col("is_billable") == 1,
    }
    outcome = coalesce(
        *(
            when(_is_false_or_null(condition), reason)
            for reason, condition in billing_rules.items()
        ),
        lit("billed")
    )
    return (
        with_service_run(
            with_category_id(tasks, sources.task_types),
            sources.projects,
            spread_by="task_id",
        )
        .join(accounts, "account_id", "left")
        .groupBy("account_id", outcome.alias("outcome"))
        .agg(count("*").alias("tasks"), sum_hours().alias("hours"))
    )


def find_rule_violations(tasks: DataFrame) -> DataFrame:
    """Return one row per task and violated rule. Null timestamps do not violate the ordering rules."""
    flag_checks = [
        col(flag).isin(0, 1) for flag in ("is_done", "is_approved", "is_billable")
    ]
    is_approved = col("is_approved")
    approved_at = col("approved_at")
    done_at = col("done_at")
    rules = {
        "bad_flag": _is_false_or_null(flag_checks[0] & flag_checks[1] & flag_checks[2]),
        "bad_hours": _is_false_or_null(col("hours") > 0),
        "approved_without_time": (is_approved == 1) & approved_at.isNull(),
        "time_without_approval": (is_approved == 0) & approved_at.isNotNull(),
        "approved_not_done": (is_approved == 1) & (col("is_done") == 0),
        "done_before_start": done_at < col("starts_at"),
        "approved_before_done": approved_at < done_at,
        "self_approved": col("approved_by") == col("assigned_to_user_id"),
    }
    rule_results = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    violations = tasks.withColumn("rule", explode(rule_results)).filter(
        col("rule").isNotNull()
    )
    return deduplicate_tasks(violations, "rule", "account_id")


def find_outliers(
    tasks: DataFrame, mad_threshold: int = 8, min_tasks: int = 20
) -> DataFrame:
    """Return tasks whose hours are more than `mad_threshold` median absolute deviations from their type's median.

    Both medians are exact and are computed from task counts per type and hours rather than from individual rows.
    """
    tasks_with_hours = tasks.dropna(subset=["task_type_id", "hours"])
    counts = materialise(
        deduplicate_tasks(tasks_with_hours, "task_type_id", "hours")
        .groupBy("task_type_id", "hours")
        .count()
    )
    medians = (
        with_percentile_positions(counts, ["task_type_id"], ["hours"], col("count"))
        .groupBy("task_type_id")
        .agg(
            exact_percentile("hours", 50).alias("median_hours"),
            F.sum("count").alias("tasks"),
        )
        .filter(col("tasks") >= min_tasks)
    )
    abs_deviation = F.abs(col("hours") - col("median_hours"))
    deviations = look_up(counts, medians, "task_type_id", "inner").withColumn(
        "distance", abs_deviation
    )
    type_stats = materialise(
        with_percentile_positions(
            deviations, ["task_type_id"], ["distance", "hours"], col("count")
        )
        .groupBy("task_type_id", "median_hours")
        .agg(exact_percentile("distance", 50).alias("spread"))
    )
    outliers = look_up(tasks_with_hours, type_stats, "task_type_id", "inner").filter(
        abs_deviation > mad_threshold * greatest("spread", lit(MIN_MAD))
    )
    return deduplicate_tasks(
        outliers, "task_type_id", "hours", "median_hours", "spread"
    )


@job
def task_exclusion_funnel(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Count the tasks and hours that each rule excludes from the billing report, per account.

    Each task is counted once, under the first rule it fails or otherwise as 'billed', so the counts sum to the
    total number of tasks.
    """
    return explain_exclusions(Sources(spark, data_dir), scope)


@job
def task_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks with inconsistent flags, timestamps or hours.

    Returns one row per task and violated rule: a flag other than 0 or 1, non-positive hours, an approval without a
    timestamp or vice versa, approval of unfinished work, out-of-order timestamps, or approval by the assignee.
    """
    return find_rule_violations(read_table(spark, data_dir, TASKS))


@job
def outlier_task_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose hours are outliers for their type, such as minutes entered as hours.

    An outlier differs from its type's median by more than eight times the median absolute deviation (`spread`).
    Types with fewer than 20 tasks with non-null hours are skipped.
    """
    return find_outliers(read_table(spark, data_dir, TASKS))
