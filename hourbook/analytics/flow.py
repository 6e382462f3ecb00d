"""Reports on the approval workflow: backlog size, task aging and turnaround time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from hourbook.analytics.terms import REPORT_DATE
from hourbook.billing.tasks import (
    ALL_ACCOUNTS,
    Scope,
    deduplicate_tasks,
    finished_at,
    tasks_in_scope,
    with_category,
)
from hourbook.billing.work import ALLOCATED, open_task_stage
from hourbook.functions.amounts import HOURS_TOTAL_TYPE, zero_if_null, sum_hours
from hourbook.functions.dates import (
    to_calendar_date,
    month_start,
    seconds_between,
    day_start_literal,
)
from hourbook.jobs import job
from hourbook.operators.joins import look_up
from hourbook.operators.ordering import exact_percentile, with_percentile_positions
from hourbook.sources.schemas import TASKS
from hourbook.sources.tables import Sources, read_table

# Maps each age bucket to its inclusive upper bound in days.
AGE_BUCKETS = {"0-7": 7, "8-30": 30, "31-90": 90}
OLDEST_BUCKET = "over 90"


def _age_bucket(age_days: Column) -> Column:
    bucket = when(age_days.isNull(), "unknown")
    for name, max_days in AGE_BUCKETS.items():
        bucket = bucket.when(age_days <= max_days, name)
    return bucket.otherwise(OLDEST_BUCKET)


def compute_open_task_aging(
    sources: Sources, as_of: date, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Aggregate open tasks by team, stage and days in that stage. An account with two teams counts towards both."""
    open_tasks = tasks_in_scope(
        sources.using(tasks=sources.tasks.filter(open_task_stage().isNotNull())), scope
    )
    stage_entered_at = when(
        open_task_stage() == ALLOCATED, col("created_at")
    ).otherwise(finished_at())
    bucket = _age_bucket(datediff(lit(as_of), stage_entered_at.cast("date")))
    per_account = open_tasks.groupBy(
        "account_id", open_task_stage().alias("is_done_str"), bucket.alias("age_bucket")
    ).agg(
        count("*").alias("tasks"),
        sum_hours().alias("hours"),
        count_if(col("due_at") < day_start_literal(as_of)).alias("overdue"),
    )
    return (
        look_up(per_account, sources.teams.distinct(), "account_id")
        .groupBy("team_name", "is_done_str", "age_bucket")
        .agg(
            F.sum("tasks").alias("tasks"),
            sum_hours().alias("hours"),
            F.sum("overdue").alias("overdue"),
        )
    )


def backlog_by_day(sources: Sources, first_day: date, last_day: date) -> DataFrame:
    """Count tasks created but not yet approved at the end of each day, per category.

    Each task emits a +1 delta when opened and a -1 delta when closed. The backlog is the running total of the daily
    deltas, so the processing cost of a task does not depend on how long it stays open.
    """
    range_start = lit(first_day)
    range_end = lit(last_day)
    created_tasks = sources.tasks.filter(col("created_at").isNotNull())
    opened_on = greatest(to_calendar_date("created_at"), range_start)
    closed_on = when(
        col("approved_at").isNotNull(),
        greatest(to_calendar_date("approved_at"), opened_on),
    )
    tasks = deduplicate_tasks(
        created_tasks,
        "task_type_id",
        opened_on.alias("opened"),
        closed_on.alias("closed"),
        "hours",
    )
    # A zero delta starts each category's series on the first day, even if all its tasks are created later.
    deltas = array(
        struct(range_start.alias("changed_on"), lit(0).alias("sign")),
        struct(col("opened").alias("changed_on"), lit(1).alias("sign")),
        struct(col("closed").alias("changed_on"), lit(-1).alias("sign")),
    )
    daily_deltas = (
        with_category(tasks, sources)
        .select("task_type_category", "hours", inline(deltas))
        .filter(col("changed_on") <= range_end)
        .groupBy("task_type_category", "changed_on")
        .agg(
            F.sum("sign").alias("tasks"),
            sum_hours(col("hours") * col("sign")).alias("hours"),
        )
    )
    category_window = Window.partitionBy("task_type_category").orderBy("changed_on")
    interval_end = coalesce(
        date_sub(lead("changed_on").over(category_window), 1), range_end
    )
    backlog_intervals = daily_deltas.select(
        sequence("changed_on", interval_end).alias("days"),
        "task_type_category",
        F.sum("tasks").over(category_window).alias("open_tasks"),
        F.sum("hours").over(category_window).cast(HOURS_TOTAL_TYPE).alias("open_hours"),
    )
    return backlog_intervals.select(
        explode("days").alias("day"), "task_type_category", "open_tasks", "open_hours"
    )


def measure_turnaround(tasks: DataFrame) -> DataFrame:
    """Compute each approver's exact wait time percentiles and the work approved after its month of completion."""
    approvals = deduplicate_tasks(
        tasks.withColumn("finished_at", finished_at()).filter(
            col("approved_by").isNotNull() & (col("approved_at") >= col("finished_at"))
        ),
        "approved_by",
        seconds_between(col("finished_at"), col("approved_at")).alias("wait"),
        when(
            month_start("approved_at") > month_start("finished_at"),
            zero_if_null("hours"),
        ).alias("slipped_hours"),
    )
    return (
        with_percentile_positions(
            approvals, ["approved_by"], ["wait", "task_id"], lit(1)
        )
        .groupBy("approved_by")
        .agg(
            count("*").alias("tasks"),
            exact_percentile("wait", 50).alias("median_seconds"),
            exact_percentile("wait", 90).alias("p90_seconds"),
            count("slipped_hours").alias("slipped_tasks"),
            sum_hours("slipped_hours").alias("slipped_hours"),
        )
    )


@job
def open_work_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    scope: Scope = ALL_ACCOUNTS,
) -> DataFrame:
    """Report the age of work that is allocated or completed but not yet approved, by team.

    Age is measured from creation for allocated work and from completion for completed work. One row per team, stage
    and age bucket, with the task count, total hours and overdue count.
    """
    return compute_open_task_aging(Sources(spark, data_dir), as_of, scope)


@job
def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Count the tasks and hours pending approval at the end of each day, by category.

    A task is pending from its creation date through the day before its approval. Every category has a row for every
    day, so the result can be charted without gap filling.
    """
    return backlog_by_day(Sources(spark, data_dir), first_day, last_day)


@job
def approver_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from task completion to approval for each approver.

    Returns the exact median and 90th percentile wait times, plus the tasks and hours that were approved, and
    therefore billed, after their month of completion.
    """
    return measure_turnaround(read_table(spark, data_dir, TASKS))
