"""Breakdowns of delivered work by role, country, origin, order type and test run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    lit,
    when,
)

from hourbook.billing.orders import ORDER_TYPES, parse_order_type
from hourbook.billing.tasks import (
    ALL_ACCOUNTS,
    Scope,
    deduplicate_tasks,
    is_response,
    tasks_in_scope,
)
from hourbook.billing.work import (
    OTHER_ROLE,
    monthly_hours,
    user_role,
    with_join_multiplicity,
)
from hourbook.functions.amounts import HOURS_TOTAL_TYPE, zero_if_null, sum_hours
from hourbook.functions.dates import to_calendar_date
from hourbook.jobs import job
from hourbook.operators.joins import look_up
from hourbook.sources.tables import Sources

_HOURS_COLUMNS = ("hours", "billable_hours")


def _with_user_attribute(
    work: DataFrame, users: DataFrame, user_col: str, attribute: Column, output_col: str
) -> DataFrame:
    """Fan out each row per distinct value of a user attribute, weighting hours by the number of matching user rows.

    `first_<output_col>` flags one value per user, so totals across the attribute can count each task once.
    """
    value_counts = users.groupBy(
        col("id").alias(user_col), attribute.alias(output_col)
    ).count()
    min_values = value_counts.groupBy(user_col).agg(F.min(output_col).alias("least"))
    weight = coalesce("count", lit(1))
    return (
        look_up(work, look_up(value_counts, min_values, user_col, "inner"), user_col)
        .withColumn(f"first_{output_col}", col(output_col).eqNullSafe(col("least")))
        .withColumns(
            {
                hours_col: (col(hours_col) * weight).cast(HOURS_TOTAL_TYPE)
                for hours_col in _HOURS_COLUMNS
            }
        )
        .drop("count", "least")
    )


def _aggregate_work_by_assignee(sources: Sources, scope: Scope) -> DataFrame:
    """Aggregate granular work into task counts and hours per creator `role`, assignee, `country` and origin."""
    keys = ["assigned_to_user_id", "task_origin"]
    weighted_hours = col("hours") * col("copies")
    per_creator = (
        with_join_multiplicity(tasks_in_scope(sources, scope), sources, ["approved_by"])
        .withColumnRenamed("foreign_key_type", "task_origin")
        .groupBy("created_by", *keys)
        .agg(
            count("*").alias("tasks"),
            sum_hours(weighted_hours).alias("hours"),
            sum_hours(when(col("is_billable") == 1, weighted_hours)).alias(
                "billable_hours"
            ),
        )
    )
    per_role = (
        _with_user_attribute(
            per_creator, sources.users, "created_by", user_role(), "role"
        )
        .groupBy("role", "first_role", *keys)
        .agg(
            F.sum("tasks").alias("tasks"),
            *(sum_hours(name).alias(name) for name in _HOURS_COLUMNS),
        )
    )
    return _with_user_attribute(
        per_role, sources.users, "assigned_to_user_id", col("user_country"), "country"
    )


def _count_distinct_tasks() -> Column:
    """Build the cube's task count aggregate, counting each task once in totals across a user's roles or countries."""

    def sum_tasks_where(condition: Column) -> Column:
        return F.sum(when(condition, col("tasks")))

    is_role_rolled_up = grouping("creator_role") == 1
    is_country_rolled_up = grouping("assignee_country") == 1
    return (
        when(
            is_role_rolled_up & is_country_rolled_up,
            sum_tasks_where(col("first_role") & col("first_country")),
        )
        .when(is_role_rolled_up, sum_tasks_where(col("first_role")))
        .when(is_country_rolled_up, sum_tasks_where(col("first_country")))
        .otherwise(F.sum("tasks"))
    )


def build_work_cube(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> DataFrame:
    """Build a cube of granular work totals over creator role, assignee country and task origin.

    Tasks are pre-aggregated per assignee, so the cube expands aggregated rows rather than individual tasks.
    """
    dimensions = ["creator_role", "assignee_country", "task_origin"]
    return (
        _aggregate_work_by_assignee(sources, scope)
        .withColumns(
            {
                "creator_role": coalesce("role", lit(OTHER_ROLE)),
                "assignee_country": col("country"),
            }
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("summed_over"),
            _count_distinct_tasks().alias("tasks"),
            count_distinct("assigned_to_user_id").alias("assignees"),
            *(sum_hours(name).alias(name) for name in _HOURS_COLUMNS),
        )
        .select("summed_over", *dimensions, "tasks", "assignees", *_HOURS_COLUMNS)
    )


def pivot_hours_by_order_type(delivered: DataFrame) -> DataFrame:
    """Pivot monthly hours into one column per order type, plus one for all other work and a total."""
    order_type = parse_order_type("task_type_category")
    hours = col("hours_delivered")
    pivot_exprs = [
        sum_hours(when(order_type == name, hours)).alias(
            measures.hours_included.removesuffix("_included")
        )
        for name, measures in ORDER_TYPES.items()
    ]
    return delivered.groupBy("account_id", col("delivered_month").alias("month")).agg(
        *pivot_exprs,
        sum_hours(when(order_type.isNull(), hours)).alias("other_hours"),
        sum_hours(hours).alias("total_hours"),
    )


def summarise_runs(sources: Sources) -> DataFrame:
    """Aggregate tasks, assignees, hours and devices per test run, and count tasks completed outside its date range."""
    runs = sources.runs.withColumnRenamed("id", "run_id")
    run_tasks = sources.tasks.withColumnRenamed("test_cycle_id", "run_id").filter(
        col("run_id").isNotNull()
    )
    is_outside_run_dates = (col("done_on") < col("start_date")) | (
        col("done_on") > col("end_date")
    )
    task_metrics = (
        deduplicate_tasks(
            run_tasks,
            "run_id",
            "assigned_to_user_id",
            "hours",
            to_calendar_date("done_at").alias("done_on"),
        )
        .join(runs, "run_id")
        .groupBy("run_id")
        .agg(
            count("*").alias("tasks"),
            count_distinct("assigned_to_user_id").alias("assignees"),
            sum_hours().alias("hours"),
            count_if(is_outside_run_dates).alias("done_outside"),
        )
    )
    response_key = "task_list_response_id"
    device_counts = (
        run_tasks.filter(is_response())
        .select("run_id", col("foreign_key").alias(response_key))
        .distinct()
        .join(sources.responses.select(col("id").alias(response_key)), response_key)
        .join(sources.devices.dropna().distinct(), response_key)
        .groupBy("run_id")
        .agg(count_distinct("description").alias("devices"))
    )
    metrics = [
        zero_if_null(name).alias(name)
        for name in ("tasks", "assignees", "hours", "done_outside", "devices")
    ]
    return (
        runs.join(task_metrics, "run_id", "left")
        .join(device_counts, "run_id", "left")
        .select("run_id", *metrics)
    )


@job
def work_mix_cube(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Aggregate granular work by every combination of creator role, assignee country and task origin.

    `summed_over` is a bitmask of the rolled-up dimensions (role = 4, country = 2, origin = 1), so 7 is the grand total.
    Tasks and assignees are exact distinct counts at every level.
    """
    return build_work_cube(Sources(spark, data_dir), scope)


@job
def delivered_hours_wide(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Pivot each account's monthly hours to match the order form layout, with one column per order type.

    Work in any other category goes to `other_hours`, so `total_hours` covers all delivered hours.
    """
    return pivot_hours_by_order_type(monthly_hours(Sources(spark, data_dir), scope))


@job
def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each test run's tasks, assignees, hours and distinct devices.

    `done_outside` counts tasks completed before the run's start date or after its end date. Runs without tasks are
    included with all metrics set to zero.
    """
    return summarise_runs(Sources(spark, data_dir))
