"""Incremental updates of the granular work table, billing report and overage alerts from a task stream.

Each function takes sources whose `tasks` table is a stream. The other tables must stay static while an output table is
in use, because rows that were already processed are not recomputed. If they change, start with a new warehouse.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructType

from hourbook.analytics.allowances import with_prior_hours
from hourbook.billing.orders import (
    ALLOWANCE_KEYS,
    allowances,
    monthly_orders,
    with_order_month,
)
from hourbook.billing.report import monthly_report, price, reconcile
from hourbook.billing.tasks import ALL_ACCOUNTS, Scope, is_response
from hourbook.billing.work import (
    USER_COLUMNS,
    devices_by_response,
    granular_work,
    billed_tasks_with_order_type,
    find_duplicate_key_rows,
    aggregate_by_month,
    weighted_work,
)
from hourbook.functions.amounts import HOURS_TOTAL_TYPE
from hourbook.jobs import job
from hourbook.operators.joins import look_up
from hourbook.operators.shuffles import shuffles_sized_for
from hourbook.sources.layered import LayeredTable
from hourbook.sources.schemas import TASKS
from hourbook.sources.tables import Sources, stream_table
from hourbook.sources.warehouse import Warehouse, empty_dataframe
from hourbook.streaming.live import LiveTable, for_each_batch, maintain_derived_table

WORK_TABLE = "live_delivered_work"
REPORT_TABLE = "live_billing_report"
ALERTS_TABLE = "live_overage_alerts"

ALERT_PERCENTAGES = (80, 100)
ALERT_SCHEMA = f"""
    account_id bigint, month date, order_type string, threshold int, task_id bigint,
    reached_at timestamp_ntz, hours_so_far {HOURS_TOTAL_TYPE}, allowance {HOURS_TOTAL_TYPE}
"""

# Lookup tables that grow with the business, each mapped to its join key and the task foreign keys that reference it.
_REFERENCES = {
    "accounts": ("id", ["account_id"]),
    "projects": ("id", ["project_id"]),
    "runs": ("id", ["test_cycle_id"]),
    "teams": ("account_id", ["account_id"]),
    "users": ("id", USER_COLUMNS),
}


def _materialise_lookup(
    df: DataFrame, warehouse: Warehouse, name: str, *keys: str
) -> LayeredTable:
    """Materialise a lookup from the static tables once, for reuse by all batches in this and later runs."""
    return LayeredTable.first_holding(df, warehouse, f"lookups/{name}", *keys)


def _batch_sources(
    sources: Sources,
    warehouse: Warehouse,
    table_name: str,
    lookups: Sequence[str] = ("accounts", "projects"),
) -> Callable[[DataFrame], Sources]:
    """Materialise `lookups` sorted by key and return a function that prunes them to the rows a batch references."""
    lookup_tables = {
        name: _materialise_lookup(
            getattr(sources, name),
            warehouse,
            f"{table_name}/{name}",
            _REFERENCES[name][0],
        )
        for name in lookups
    }

    def read_referenced_rows(name: str, tasks: DataFrame) -> DataFrame:
        join_key, foreign_keys = _REFERENCES[name]
        return lookup_tables[name].read_for(
            tasks.select(explode(array(*foreign_keys)).alias(join_key)).dropna()
        )

    return lambda tasks: sources.using(
        tasks=tasks, **{name: read_referenced_rows(name, tasks) for name in lookups}
    )


def live_delivered_work(
    sources: Sources, warehouse: Warehouse, scope: Scope = ALL_ACCOUNTS
) -> LiveTable:
    """Append incoming tasks to the granular table, reading only the lookup rows that each batch references."""
    with shuffles_sized_for(sources.devices):
        device_lists = _materialise_lookup(
            devices_by_response(sources), warehouse, "device_lists", "response_id"
        )
    table = LayeredTable(
        warehouse, WORK_TABLE, granular_work(sources, scope, device_lists.read()).schema
    )
    get_batch_sources = _batch_sources(
        sources, warehouse, WORK_TABLE, list(_REFERENCES)
    )

    def append_batch(tasks: DataFrame, batch_id: int) -> None:
        response_ids = tasks.filter(is_response()).select(
            col("foreign_key").alias("response_id")
        )
        with shuffles_sized_for(tasks):
            table.add(
                granular_work(
                    get_batch_sources(tasks), scope, device_lists.read_for(response_ids)
                ),
                batch_id,
            )

    in_scope = scope.covers_account() & scope.covers_period()
    return for_each_batch(
        sources.tasks, table, lambda batch: batch.filter(in_scope), append_batch
    )


def live_billing_report(
    sources: Sources, warehouse: Warehouse, scope: Scope = ALL_ACCOUNTS
) -> LiveTable:
    """Initialise the report from orders only, then recompute each account-month that receives new work."""
    initial_df = monthly_report(
        sources.using(tasks=empty_dataframe(warehouse.spark, sources.tasks.schema)),
        scope,
    )
    table = LayeredTable.first_holding(
        initial_df, warehouse, REPORT_TABLE, "account_id", "month", replacing=True
    )
    form_months = with_order_month(sources.order_forms, scope.max_months).drop(
        "lookup_months"
    )
    form_months = _materialise_lookup(
        form_months, warehouse, "form_months", "account_id", "order_month"
    )
    # Only users and teams with duplicate keys affect the hours, because they fan out the join.
    fanout_sources = sources.using(
        users=_materialise_lookup(
            find_duplicate_key_rows(sources.users, "id"), warehouse, "repeated_users"
        ).read(),
        teams=_materialise_lookup(
            find_duplicate_key_rows(sources.teams, "account_id"),
            warehouse,
            "repeated_teams",
        ).read(),
    )
    get_batch_sources = _batch_sources(fanout_sources, warehouse, REPORT_TABLE)

    def compute_batch_work(batch: DataFrame) -> DataFrame:
        return weighted_work(get_batch_sources(batch), scope)

    def recompute_report(accumulated_work: DataFrame, new_work: DataFrame) -> DataFrame:
        orders = form_months.read_for(
            new_work.withColumnRenamed("month", "order_month")
        )
        return price(
            reconcile(orders, aggregate_by_month(accumulated_work, tasks_repeat=True))
        )

    return maintain_derived_table(
        sources.tasks, table, compute_batch_work, recompute_report, repeats_count=True
    )


def find_alerts(
    tasks: DataFrame, percentages: Sequence[int] = ALERT_PERCENTAGES
) -> DataFrame:
    """Find the task at which cumulative hours reach each `allowance` percentage, per account, month and order type."""
    scaled_threshold = col("allowance") * col("threshold")
    return (
        with_prior_hours(tasks)
        .withColumn(
            "hours_so_far", (col("hours_before") + col("hours")).cast(HOURS_TOTAL_TYPE)
        )
        .withColumn("threshold", explode(lit(list(percentages))))
        .filter(
            (col("hours_before") * 100 < scaled_threshold)
            & (col("hours_so_far") * 100 >= scaled_threshold)
        )
        .withColumnRenamed("approved_at", "reached_at")
        .select(
            *ALLOWANCE_KEYS,
            "threshold",
            "task_id",
            "reached_at",
            "hours_so_far",
            "allowance",
        )
    )


def live_overage_alerts(
    sources: Sources, warehouse: Warehouse, scope: Scope = ALL_ACCOUNTS
) -> LiveTable:
    """Maintain one alert per allowance and threshold. A late-arriving task can move an alert to an earlier task."""
    allowance_lookup = allowances(monthly_orders(sources.order_forms, scope.max_months))
    allowance_lookup = _materialise_lookup(
        allowance_lookup, warehouse, "allowances", *ALLOWANCE_KEYS
    )
    table = LayeredTable(
        warehouse,
        ALERTS_TABLE,
        StructType.fromDDL(ALERT_SCHEMA),
        ALLOWANCE_KEYS,
        replacing=True,
    )
    get_batch_sources = _batch_sources(sources, warehouse, ALERTS_TABLE)

    def get_billed_tasks(batch: DataFrame) -> DataFrame:
        return billed_tasks_with_order_type(get_batch_sources(batch), scope).filter(
            col("hours") > 0
        )

    def recompute_alerts(
        accumulated_tasks: DataFrame, new_tasks: DataFrame
    ) -> DataFrame:
        return find_alerts(
            look_up(
                accumulated_tasks,
                allowance_lookup.read_for(new_tasks),
                ALLOWANCE_KEYS,
                "inner",
            )
        )

    return maintain_derived_table(
        sources.tasks, table, get_billed_tasks, recompute_alerts
    )


def _with_task_stream(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(spark, data_dir).using(tasks=stream_table(spark, data_dir, TASKS))


@job
def stream_delivered_work(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    scope: Scope = ALL_ACCOUNTS,
) -> DataFrame:
    """Append the task rows that have arrived since the last run to the granular table `live_delivered_work`.

    Applies the same filters and joins as `delivered_work`. An interrupted run resumes without losing or
    duplicating rows.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    return live_delivered_work(
        _with_task_stream(spark, data_dir), warehouse, scope
    ).catch_up()


@job
def stream_billing_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    scope: Scope = ALL_ACCOUNTS,
) -> DataFrame:
    """Update the billing report table, `live_billing_report`, with newly arrived task rows.

    The report is initialised from orders only. Each batch recomputes the account-months it affects, regardless of
    age, so the table always equals `billing_report` over the tasks processed so far.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    return live_billing_report(
        _with_task_stream(spark, data_dir), warehouse, scope
    ).catch_up()


@job
def stream_overage_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    scope: Scope = ALL_ACCOUNTS,
) -> DataFrame:
    """Raise an alert when an account's approved hours reach 80 and 100 percent of a month's allowance.

    `live_overage_alerts` has one row per allowance and threshold, identifying the task that reached it. Tasks are
    ordered by approval time rather than arrival time, so a late-arriving task can move an alert to an earlier task.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    return live_overage_alerts(
        _with_task_stream(spark, data_dir), warehouse, scope
    ).catch_up()
