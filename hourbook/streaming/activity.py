"""Streaming task aggregations. Tasks are deduplicated by ID, and the state store retains every ID indefinitely."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, explode
from pyspark.sql.types import StructType

from hourbook.billing.tasks import is_chargeable, main_teams
from hourbook.functions.amounts import HOURS_TOTAL_TYPE, sum_hours
from hourbook.functions.dates import to_calendar_date, month_start
from hourbook.jobs import job
from hourbook.operators.copies import deduplicate_stream
from hourbook.operators.joins import look_up
from hourbook.sources.layered import LayeredTable
from hourbook.sources.schemas import TASKS, TEAMS
from hourbook.sources.tables import read_table, stream_table
from hourbook.sources.warehouse import Warehouse
from hourbook.streaming.live import LiveTable, maintain_totals

MONTHLY_HOURS_TABLE = "live_monthly_hours"
TEAM_INTAKE_TABLE = "live_team_intake"
TEAM_INTAKE_SCHEMA = (
    f"window_start date, team_name string, tasks bigint, hours {HOURS_TOTAL_TYPE}"
)
WINDOW_DAYS = 7


def _monthly_hours(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy("account_id", month_start("approved_at").alias("month")).agg(
        count("*").alias("tasks"),
        sum_hours().alias("hours"),
        F.max("approved_at").alias("last_approved_at"),
    )


def live_monthly_hours(tasks: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Maintain chargeable task counts and hours per account and approval month."""
    chargeable = tasks.filter(is_chargeable()).select(
        "id", "account_id", "approved_at", "hours"
    )
    schema = _monthly_hours(chargeable).schema
    table = LayeredTable(
        warehouse, MONTHLY_HOURS_TABLE, schema, ["account_id", "month"], replacing=True
    )
    last_approved_at = F.max("last_approved_at").alias("last_approved_at")
    agg_exprs = [
        F.sum("tasks").alias("tasks"),
        sum_hours().alias("hours"),
        last_approved_at,
    ]
    return maintain_totals(
        deduplicate_stream(chargeable, "id"), table, _monthly_hours, agg_exprs
    )


def live_team_intake(
    tasks: DataFrame, teams: DataFrame, warehouse: Warehouse
) -> LiveTable:
    """Maintain created task counts and hours per team over seven-day sliding windows starting each midnight."""
    created = tasks.filter(col("created_at").isNotNull()).select(
        "id", "account_id", "created_at", "hours"
    )
    team_lookup = LayeredTable.first_holding(
        main_teams(teams), warehouse, "lookups/main_teams", "account_id"
    )
    schema = StructType.fromDDL(TEAM_INTAKE_SCHEMA)
    table = LayeredTable(
        warehouse,
        TEAM_INTAKE_TABLE,
        schema,
        ["window_start", "team_name"],
        replacing=True,
    )

    def aggregate_daily(batch: DataFrame) -> DataFrame:
        grouped = batch.groupBy(
            "account_id", to_calendar_date("created_at").alias("day")
        )
        return grouped.agg(count("*").alias("tasks"), sum_hours().alias("hours"))

    def assign_team_windows(daily: DataFrame) -> DataFrame:
        starts = array(*(date_sub("day", offset) for offset in range(WINDOW_DAYS)))
        return look_up(daily, team_lookup.read_for(daily), "account_id").withColumn(
            "window_start", explode(starts)
        )

    agg_exprs = [F.sum("tasks").alias("tasks"), sum_hours().alias("hours")]
    return maintain_totals(
        deduplicate_stream(created, "id"),
        table,
        aggregate_daily,
        agg_exprs,
        assign_team_windows,
    )


@job
def stream_monthly_hours(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the running totals of chargeable tasks and hours per account and month.

    Processes the task files that have arrived since the last run with this warehouse and upserts the changed
    totals into `live_monthly_hours`. Duplicate tasks are counted once, no matter how late they arrive.
    """
    return live_monthly_hours(
        stream_table(spark, data_dir, TASKS), Warehouse.open(spark, warehouse_dir)
    ).catch_up()


@job
def stream_team_intake(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each team's incoming task counts and hours over a seven-day sliding window.

    `live_team_intake` has one row per team and window start date, for windows with at least one new task. An account
    with several teams is attributed to the first in sort order.
    """
    tasks = stream_table(spark, data_dir, TASKS)
    teams = read_table(spark, data_dir, TEAMS)
    return live_team_intake(
        tasks, teams, Warehouse.open(spark, warehouse_dir)
    ).catch_up()
