"""Delivered work: the granular task table and its monthly aggregates.

Key uniqueness is not enforced on users or teams. A duplicate assignee, approver, creator or team fans out
the join and double-counts the task's hours, as does a duplicate task row. The billing report preserves
this behaviour; `double_counted_hours` measures the effect and `pooled_billing_report` avoids it.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from hourbook.billing.tasks import (
    ALL_ACCOUNTS,
    Scope,
    billed_tasks,
    finished_at,
    is_chargeable,
    is_response,
    filter_known_account_service_runs,
    task_rows_in_scope,
    with_category,
)
from hourbook.devices.lists import aggregate_device_lists
from hourbook.functions.amounts import HOURS_TOTAL_TYPE
from hourbook.functions.dates import truncate_to_day, month_start
from hourbook.jobs import job
from hourbook.operators.joins import look_up, look_up_optional
from hourbook.operators.lineage import materialise
from hourbook.operators.shuffles import shuffles_sized_for
from hourbook.sources.tables import Sources
from hourbook.sources.warehouse import Warehouse

WORK_TABLE = "delivered_work"

# Creator roles are matched by job title substring, falling back to user type. The first match takes precedence.
ROLE_BY_TITLE = {
    "Testing Manager": "TM",
    "Testing Coordinator": "TC",
    "Engagement Manager": "EM",
}
ROLE_BY_USER_TYPE = {3: "TL", 1: "Client"}
OTHER_ROLE = "Other"

# Stage labels for tasks that are not yet approved.
ALLOCATED = "allocated, not completed"
COMPLETED = "completed, not approved"

USER_COLUMNS = ("assigned_to_user_id", "approved_by", "created_by")


def user_role() -> Column:
    """Derive a user's role from their job title or user type."""
    by_title = [
        when(col("job_title").contains(phrase), role)
        for phrase, role in ROLE_BY_TITLE.items()
    ]
    by_type = [
        when(col("user_type_id") == type_id, role)
        for type_id, role in ROLE_BY_USER_TYPE.items()
    ]
    return coalesce(*by_title, *by_type, lit(OTHER_ROLE))


def open_task_stage() -> Column:
    """Return the stage of an open task, or null if it is done and approved or its flags are missing."""
    is_completed = (col("is_done") == 1) & (col("is_approved") == 0)
    return when(col("is_done") == 0, ALLOCATED).when(is_completed, COMPLETED)


def _count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate non-null key with its `count`. The result is much smaller than the input."""
    return df.filter(col(key).isNotNull()).groupBy(key).count().filter(col("count") > 1)


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the `key` column of every row whose key is duplicated."""
    return look_up(df.select(key), _count_duplicate_keys(df, key), key, "left_semi")


def devices_by_response(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> DataFrame:
    """Return `devices` for each existing `response_id`, filtered to the scope's account if one is set."""
    devices = sources.devices
    if scope.account_id is not None:
        account_tasks = sources.tasks.filter(
            is_response() & (col("account_id") == scope.account_id)
        )
        response_ids = account_tasks.select(
            col("foreign_key").alias("task_list_response_id")
        ).distinct()
        devices = look_up(devices, response_ids, "task_list_response_id", "left_semi")
    device_lists = aggregate_device_lists(devices).select(
        col("task_list_response_id").alias("response_id"), "devices"
    )
    return device_lists.join(
        sources.responses.select(col("id").alias("response_id")), "response_id"
    )


def granular_work(
    sources: Sources, scope: Scope = ALL_ACCOUNTS, device_lists: DataFrame | None = None
) -> DataFrame:
    """Enrich the tasks in scope with user, team, category, run and device data. Supports streaming tasks.

    Pass `device_lists` to reuse a precomputed result of `devices_by_response`.
    """
    if device_lists is None:
        device_lists = devices_by_response(sources, scope)
    # Creators with a unique id and the default role can be skipped: an unmatched lookup produces the same row.
    creators = (
        look_up(
            sources.users.select("id", user_role().alias("role")),
            _count_duplicate_keys(sources.users, "id"),
            "id",
        )
        .filter((col("role") != OTHER_ROLE) | col("count").isNotNull())
        .select(col("id").alias("created_by"), "role")
    )
    assignees = sources.users.select(
        col("id").alias("assigned_to_user_id"), "user_country", "user_type"
    )
    # The approver join adds no columns and only fans out rows, so it needs only the users with duplicate ids.
    approvers = find_duplicate_key_rows(sources.users, "id")
    # The teams join reuses the account shuffle. Joins that add rows or long strings run late to reduce shuffle size.
    tasks = (
        task_rows_in_scope(sources, scope)
        .join(sources.teams, "account_id", "left")
        .transform(
            look_up_optional,
            sources.runs.withColumnRenamed("id", "test_cycle_id"),
            "test_cycle_id",
        )
        .transform(look_up_optional, creators, "created_by")
        .transform(look_up_optional, approvers.toDF("approved_by"), "approved_by")
        .transform(look_up_optional, assignees, "assigned_to_user_id")
        .withColumn("response_id", when(is_response(), col("foreign_key")))
    )
    return look_up_optional(tasks, device_lists, "response_id").select(
        "account_id",
        col("id").alias("task_id"),
        truncate_to_day("created_at").alias("created_at"),
        coalesce("role", lit(OTHER_ROLE)).alias("creator_role"),
        "is_done",
        open_task_stage().alias("is_done_str"),
        finished_at().alias("done_at_utc"),
        col("starts_at").alias("started_at_utc"),
        "due_at",
        "is_approved",
        truncate_to_day("approved_at").alias("approved_at"),
        "is_billable",
        "assigned_to_user_id",
        col("user_country").alias("assignee_country"),
        col("user_type").alias("assignee_user_type"),
        "team_name",
        "task_type_category",
        col("foreign_key_type").alias("task_origin"),
        "hours",
        truncate_to_day("start_date").alias("r_start_date"),
        truncate_to_day("end_date").alias("r_end_date"),
        "devices",
    )


def largest_inputs(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> list[DataFrame]:
    """Return the inputs that determine the shuffle size of `granular_work`."""
    return [sources.tasks.filter(scope.covers_account()), sources.devices]


def write_granular_work(
    sources: Sources, warehouse: Warehouse, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Write and return the granular work table, registering it as the temp view `delivered_work`."""
    with shuffles_sized_for(*largest_inputs(sources, scope)):
        work = warehouse.save(WORK_TABLE, granular_work(sources, scope))
    work.createOrReplaceTempView(WORK_TABLE)
    return work


def aggregate_by_month(billed_work: DataFrame, tasks_repeat: bool) -> DataFrame:
    """Count tasks and sum hours per account, `month` and category. `tasks_repeat` adds a distinct-count shuffle."""
    count_fn = count_distinct if tasks_repeat else count
    return billed_work.groupBy(
        "account_id", col("month").alias("delivered_month"), "task_type_category"
    ).agg(
        count_fn("task_id").alias("tasks_delivered"),
        F.sum("hours").cast(HOURS_TOTAL_TYPE).alias("hours_delivered"),
    )


def aggregate_granular_work(work: DataFrame) -> DataFrame:
    """Aggregate the chargeable rows of the granular work table by approval month."""
    return aggregate_by_month(
        work.filter(is_chargeable()).withColumn("month", month_start("approved_at")),
        tasks_repeat=True,
    )


def _multiply_by_key_counts(
    df: DataFrame, value_col: str, counts_by_key: Mapping[str, DataFrame]
) -> DataFrame:
    """Multiply `value_col` by each row's key counts, given a `_count_duplicate_keys` result per join key."""
    for key, key_counts in counts_by_key.items():
        df = look_up(df, key_counts.toDF(key, f"{key}_matches"), key)
    count_cols = [f"{key}_matches" for key in counts_by_key]
    return df.withColumn(
        value_col, col(value_col) * math.prod(coalesce(c, lit(1)) for c in count_cols)
    ).drop(*count_cols)


def with_join_multiplicity(
    tasks: DataFrame, sources: Sources, user_columns: Sequence[str] = USER_COLUMNS
) -> DataFrame:
    """Add `copies` to `tasks_in_scope`: each task's row count if joined to teams and to users on `user_columns`."""
    counts_by_key = {"account_id": _count_duplicate_keys(sources.teams, "account_id")}
    counts_by_key |= dict.fromkeys(
        user_columns, _count_duplicate_keys(sources.users, "id")
    )
    return _multiply_by_key_counts(
        tasks.withColumn("copies", col("times_sent")), "copies", counts_by_key
    )


def weighted_work(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> DataFrame:
    """Return one row per billed task, with hours multiplied by its row count in the granular work table."""
    weighted_hours = (col("hours") * col("copies")).cast(HOURS_TOTAL_TYPE)
    return with_join_multiplicity(billed_tasks(sources, scope), sources).select(
        col("id").alias("task_id"),
        "account_id",
        "month",
        "task_type_category",
        weighted_hours.alias("hours"),
    )


def monthly_work(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> DataFrame:
    """Compute the monthly totals of the granular work table without building it."""
    return aggregate_by_month(weighted_work(sources, scope), tasks_repeat=False)


def monthly_hours(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> DataFrame:
    """Compute `monthly_work` without the task count, avoiding a shuffle by task.

    Hours are pre-aggregated right after the small lookups, so only the sums are joined to projects and accounts.
    """
    group_keys = ["account_id", "delivered_month", "task_type_category"]
    chargeable = sources.tasks.filter(
        is_chargeable() & scope.covers_account() & scope.covers_period()
    )
    user_key_counts = dict.fromkeys(
        USER_COLUMNS, materialise(_count_duplicate_keys(sources.users, "id"))
    )
    project_hours = (
        _multiply_by_key_counts(
            with_category(chargeable, sources).filter(scope.covers_category()),
            "hours",
            user_key_counts,
        )
        .withColumn("delivered_month", month_start("approved_at"))
        .groupBy(*group_keys, "project_id")
        .agg(
            F.sum(col("hours").cast(HOURS_TOTAL_TYPE))
            .cast(HOURS_TOTAL_TYPE)
            .alias("hours")
        )
    )
    team_key_counts = {"account_id": _count_duplicate_keys(sources.teams, "account_id")}
    service_hours = filter_known_account_service_runs(
        project_hours, sources, spread_by="account_id"
    )
    weighted_hours = _multiply_by_key_counts(service_hours, "hours", team_key_counts)
    return weighted_hours.groupBy(group_keys).agg(
        F.sum("hours").cast(HOURS_TOTAL_TYPE).alias("hours_delivered")
    )


def billed_tasks_with_order_type(
    sources: Sources, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Return one row per billed task whose category maps to an `order_type`, with unweighted hours."""
    orderable_tasks = billed_tasks(sources, scope).filter(col("order_type").isNotNull())
    return orderable_tasks.select(
        col("id").alias("task_id"),
        "account_id",
        "month",
        "order_type",
        "approved_at",
        "hours",
    )


@job
def delivered_work(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    scope: Scope = ALL_ACCOUNTS,
) -> DataFrame:
    """Write the granular task table, enriched with creator role, assignee, team, category, run and devices.

    A task is included if its account is known, its project is not customer-run, its category is not excluded,
    and it is either pending approval or was approved in the reporting period. Unmatched lookups produce
    nulls, and lookups with multiple matches duplicate the task. Any existing table is overwritten.
    """
    return write_granular_work(
        Sources(spark, data_dir), Warehouse.open(spark, warehouse_dir), scope
    )


@job
def delivered_work_monthly(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_ACCOUNTS
) -> DataFrame:
    """Aggregate completed, billable and approved work by account, approval month and category.

    This is the delivered side of the billing report. Each task is counted once, but its hours are summed over all
    of its rows in `delivered_work`. Category titles are grouped without normalisation.
    """
    return monthly_work(Sources(spark, data_dir), scope)
