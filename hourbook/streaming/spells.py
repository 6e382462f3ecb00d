"""Incremental sessionisation of completed tasks into work spells: per-user sessions of continuous activity.

Spark's session windows either need a watermark, which would drop late tasks, or emit every session in every
batch. Instead, each batch's tasks are aggregated by user and day into a ledger, and only the sessions that those days
can affect are recomputed from it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit
from pyspark.sql.types import StructType

from hourbook.functions.amounts import HOURS_TOTAL_TYPE, sum_hours
from hourbook.functions.dates import to_calendar_date
from hourbook.jobs import job
from hourbook.operators.copies import deduplicate_stream
from hourbook.operators.lineage import materialise
from hourbook.sources.layered import LayeredTable
from hourbook.sources.schemas import TASKS
from hourbook.sources.tables import stream_table
from hourbook.sources.warehouse import Warehouse
from hourbook.streaming.live import LiveTable, for_each_batch, ledger_for

SPELLS_TABLE = "live_work_spells"

# Daily aggregates and sessions share this schema.
PERIOD_SCHEMA = f"""
    user_id bigint, first_done_at timestamp_ntz, last_done_at timestamp_ntz, tasks bigint, hours {HOURS_TOTAL_TYPE}
"""
PERIOD_KEYS = ["user_id", "first_done_at"]

# Longest gap allowed within a session. It exceeds a day, so one day's tasks always belong to the same session.
MAX_GAP = timedelta(hours=48)


def _merge_periods(periods: DataFrame, group_key: Column) -> DataFrame:
    """Merge periods into one row per user and `group_key`."""
    return (
        periods.groupBy("user_id", group_key.alias("period"))
        .agg(
            F.min("first_done_at").alias("first_done_at"),
            F.max("last_done_at").alias("last_done_at"),
            F.sum("tasks").alias("tasks"),
            sum_hours().alias("hours"),
        )
        .drop("period")
    )


def sessionise_periods(periods: DataFrame) -> DataFrame:
    """Merge single-day periods into sessions wherever the gap between them is at most `MAX_GAP`.

    The window processes one row per calendar day, regardless of how many tasks a user has.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_done_at")
    exceeds_max_gap = col("first_done_at") - lag("last_done_at").over(
        user_window
    ) > lit(MAX_GAP)
    daily_periods = (
        _merge_periods(periods, to_calendar_date("first_done_at"))
        .withColumn("follows_a_break", exceeds_max_gap)
        .withColumn("spell", count_if("follows_a_break").over(user_window))
    )
    return _merge_periods(daily_periods, col("spell"))


def _periods_within_lookback(
    table: LayeredTable, changed: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return each user's stored periods ending no earlier than `lookback` before their first `changed` one starts."""
    bounds = changed.groupBy("user_id").agg(
        (F.min("first_done_at") - lit(lookback)).alias("bound")
    )
    user_periods = table.read_for(changed, ["user_id"]).join(bounds, "user_id")
    return user_periods.filter(col("last_done_at") >= col("bound")).drop("bound")


def live_work_spells(tasks: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Maintain each user's activity sessions. A late task can merge two sessions into one."""
    completions = tasks.select(
        "id", col("assigned_to_user_id").alias("user_id"), "done_at", "hours"
    )
    events = deduplicate_stream(
        completions.dropna(subset=["user_id", "done_at"]), "id"
    ).withColumns(
        {
            "first_done_at": col("done_at"),
            "last_done_at": col("done_at"),
            "tasks": lit(1),
        }
    )
    sessions = LayeredTable(
        warehouse,
        SPELLS_TABLE,
        StructType.fromDDL(PERIOD_SCHEMA),
        PERIOD_KEYS,
        replacing=True,
    )
    daily_ledger = ledger_for(sessions, sessions.schema)

    def recompute(new_days: DataFrame, batch_id: int) -> None:
        affected_sessions = materialise(
            _periods_within_lookback(sessions, new_days, MAX_GAP)
        )
        stored_days = _periods_within_lookback(
            daily_ledger, affected_sessions.union(new_days), timedelta(0)
        )
        sessions.add(
            sessionise_periods(stored_days.union(new_days)),
            batch_id,
            removing=affected_sessions,
        )
        daily_ledger.add(new_days, batch_id)

    return for_each_batch(
        events,
        sessions,
        lambda batch: _merge_periods(batch, to_calendar_date("done_at")),
        recompute,
    )


@job
def stream_work_spells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group each user's completed tasks into sessions of continuous activity as the tasks arrive.

    A gap of more than 48 hours ends a session. A late task can extend a stored session or merge two into one, so
    `live_work_spells` always matches a batch run over all tasks.
    """
    tasks = stream_table(spark, data_dir, TASKS)
    return live_work_spells(tasks, Warehouse.open(spark, warehouse_dir)).catch_up()
