"""Task column expressions, lookups and billing scope filters."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from hourbook.billing.orders import MAX_MONTHS, parse_order_type
from hourbook.functions.dates import month_start, day_start_literal
from hourbook.operators.joins import look_up_optional
from hourbook.sources.tables import Sources

# Values of foreign_key_type, which identifies a task's origin.
RESPONSE_ORIGIN = "task_list_response"
TIME_REPORT_ORIGIN = "time_reporting"


@dataclass(frozen=True)
class Scope:
    """Filters for the reported work, and the limit on month list entries per order form (0 means no limit).

    The excluded categories are internal, other and reimbursed work.
    """

    account_id: int | None = None
    since: date = date(2024, 1, 1)
    excluded_categories: tuple[int, ...] = (5, 9, 15)
    max_months: int = MAX_MONTHS

    def covers_account(self) -> Column:
        """Return true for tasks of the selected account, or for all tasks if no account is selected."""
        return (
            lit(True)
            if self.account_id is None
            else col("account_id") == self.account_id
        )

    def covers_period(self) -> Column:
        """Return true for tasks approved in the reporting period or still pending approval."""
        return (col("approved_at") >= day_start_literal(self.since)) | (
            col("is_approved") == 0
        )

    def covers_category(self) -> Column:
        """Return true if `category_id` is neither null nor excluded."""
        return col("category_id").isNotNull() & ~col("category_id").isin(
            *self.excluded_categories
        )


ALL_ACCOUNTS = Scope()


def is_chargeable() -> Column:
    """Return true for billable, completed tasks with an approval timestamp."""
    return (
        (col("is_billable") == 1)
        & (col("is_done") == 1)
        & col("approved_at").isNotNull()
    )


def is_response() -> Column:
    """Return true if `foreign_key` is a response id. Keys from other origins match those ids only by coincidence."""
    return col("foreign_key_type") == RESPONSE_ORIGIN


def is_time_report() -> Column:
    """Return true for time reports, which log hours after the work is done."""
    return col("foreign_key_type") == TIME_REPORT_ORIGIN


def finished_at() -> Column:
    """Return when the work was done. Time reports are filed afterwards, so they use `starts_at`, not `done_at`."""
    return when(is_time_report(), col("starts_at")).otherwise(col("done_at"))


def deduplicate_tasks(tasks: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `task_id` and `columns`, dropping duplicate rows introduced by replication."""
    return tasks.select(col("id").alias("task_id"), *columns).distinct()


def with_category_id(tasks: DataFrame, task_types: DataFrame) -> DataFrame:
    """Add the `category_id` of each task's type; null if the type is missing, unknown or has no category."""
    type_lookup = task_types.withColumnsRenamed(
        {"id": "task_type_id", "task_type_category_id": "category_id"}
    )
    return tasks.join(type_lookup, "task_type_id", "left")


def with_category(tasks: DataFrame, sources: Sources) -> DataFrame:
    """Add each task's `category_id`, category title (`task_type_category`) and corresponding `order_type`."""
    category_lookup = sources.categories.select(
        col("id").alias("category_id"),
        col("title").alias("task_type_category"),
        parse_order_type("title").alias("order_type"),
    )
    return with_category_id(tasks, sources.task_types).join(
        category_lookup, "category_id", "left"
    )


def with_service_run(
    tasks: DataFrame, projects: DataFrame, spread_by: str = "id"
) -> DataFrame:
    """Add `service_run`: true if the task has no project, or its project is known not to be customer-managed."""
    service_projects = projects.filter(col("managed_by_user") == 0).select(
        col("id").alias("project_id"), lit(True).alias("service_run")
    )
    return look_up_optional(
        tasks, service_projects, "project_id", spread_by
    ).withColumn(
        "service_run", col("project_id").isNull() | col("service_run").isNotNull()
    )


def filter_known_account_service_runs(
    work: DataFrame, sources: Sources, spread_by: str = "id"
) -> DataFrame:
    """Filter to rows with a known `account_id` and either no project or a service-run project."""
    service_work = with_service_run(work, sources.projects, spread_by).filter(
        "service_run"
    )
    return service_work.join(
        sources.accounts.select(col("id").alias("account_id")), "account_id"
    )


def _filter_reportable_work(
    tasks: DataFrame, sources: Sources, scope: Scope
) -> DataFrame:
    return filter_known_account_service_runs(
        with_category(tasks, sources).filter(scope.covers_category()), sources
    )


def task_rows_in_scope(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> DataFrame:
    """Return in-scope task rows for known accounts, including duplicates, with their category."""
    return _filter_reportable_work(
        sources.tasks.filter(scope.covers_account() & scope.covers_period()),
        sources,
        scope,
    )


def tasks_in_scope(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> DataFrame:
    """Return `task_rows_in_scope` deduplicated to one row per task, with its source row count as `times_sent`.

    Deduplication runs before the lookups. Identical rows compress so well that Spark, which measures skew in
    bytes, would not split a join partition full of them.
    """
    task_rows = sources.tasks.filter(scope.covers_account() & scope.covers_period())
    # Duplicates are identical in every column. Spark prunes unused aggregates but not grouping keys, so most columns
    # are aggregated. String columns stay in the grouping key because aggregating them would force a sort.
    group_keys = [
        name
        for name, data_type in task_rows.dtypes
        if name == "id" or data_type == "string"
    ]
    agg_exprs = [
        F.max(name).alias(name) for name in task_rows.columns if name not in group_keys
    ]
    return _filter_reportable_work(
        task_rows.groupBy(group_keys).agg(*agg_exprs, count("*").alias("times_sent")),
        sources,
        scope,
    )


def billed_tasks(sources: Sources, scope: Scope = ALL_ACCOUNTS) -> DataFrame:
    """Return the chargeable `tasks_in_scope`, dropping `foreign_key_type` and adding the billing `month`."""
    chargeable_sources = sources.using(
        tasks=sources.tasks.filter(is_chargeable()).drop("foreign_key_type")
    )
    return tasks_in_scope(chargeable_sources, scope).withColumn(
        "month", month_start("approved_at")
    )


def main_teams(teams: DataFrame) -> DataFrame:
    """Return one `team_name` per account, taking the first in sort order if there are several."""
    return teams.groupBy("account_id").agg(F.min("team_name").alias("team_name"))
