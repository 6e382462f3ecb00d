"""Test the physical plan properties that jobs need in order to scale to large tables."""

import re
from collections.abc import Iterator
from datetime import date
from statistics import median

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit, rand

from hourbook.billing.orders import monthly_orders
from hourbook.billing.report import monthly_report
from hourbook.billing.tasks import RESPONSE_ORIGIN, Scope
from hourbook.billing.work import (
    USER_COLUMNS,
    granular_work,
    monthly_hours,
    monthly_work,
)
from hourbook.jobs import all_jobs
from hourbook.operators.joins import look_up
from hourbook.operators.ordering import top_ranked
from hourbook.plans.refresh import approved_in
from hourbook.sources.tables import Sources
from tests.support import get_physical_plan, settings

# Thresholds low enough that a few thousand rows behave like a table that is large for its cluster.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def sources(spark, samples) -> Sources:
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield Sources(spark, samples["small"])


def find_table_scans(table: str, plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def partition_sizes(node: JavaObject) -> Iterator[tuple[str, list[int]]]:
    """Yield the first partitioning key and the partition sizes in bytes for each shuffle in an executed plan."""
    if node.nodeName() == "ShuffleQueryStage":
        key = re.search(r"(\w+)#", node.outputPartitioning().toString())[1]
        yield key, list(node.mapStats().get().bytesByPartitionId())
    children = [node.children().apply(i) for i in range(node.children().size())]
    for child in [node.plan()] if node.nodeName().endswith("QueryStage") else children:
        yield from partition_sizes(child)


def test_account_filter_is_pushed_down(sources):
    plan = get_physical_plan(granular_work(sources, Scope(account_id=1078)))

    for table in ("mysql_project_tasks", "mysql_accounts", "mysql_primary_tms"):
        scans = find_table_scans(table, plan)
        assert scans and all(
            re.search(r"EqualTo\(\w*id,1078\)", scan) for scan in scans
        )


def test_monthly_work_prunes_scans_and_pushes_down_filter(sources):
    plan = get_physical_plan(monthly_work(sources))

    assert not re.search("mysql_runs|mysql_task_list|due_at|job_title", plan)
    assert "EqualTo(is_billable,1)" in find_table_scans("mysql_project_tasks", plan)[0]


@pytest.mark.parametrize(
    "name",
    [
        "revenue_rollup",
        "account_revenue_trend",
        "unbilled_hours",
        "delivered_hours_wide",
        "overlapping_order_forms",
    ],
)
def test_hours_only_jobs_prune_task_id_column(spark, sources, name):
    for df in (all_jobs()[name](spark, sources.data_dir), monthly_hours(sources)):
        scans = find_table_scans("mysql_project_tasks", get_physical_plan(df))
        assert scans and not any("struct<id:" in scan for scan in scans)


@pytest.mark.parametrize("name", ["work_mix_cube", "open_work_aging"])
def test_task_deduplication_avoids_sort_aggregate(spark, sources, name):
    assert "SortAggregate(key=[id#" not in get_physical_plan(
        all_jobs()[name](spark, sources.data_dir)
    )


def test_rate_join_plan_has_one_task_scan(spark, sources):
    assert (
        len(
            find_table_scans(
                "mysql_project_tasks",
                get_physical_plan(
                    all_jobs()["task_rate_in_force"](spark, sources.data_dir)
                ),
            )
        )
        == 1
    )


def test_refresh_month_filter_is_pushed_down(sources):
    plan = get_physical_plan(
        sources.tasks.filter(approved_in([date(2024, 2, 1), date(2024, 4, 1)]))
    )
    assert (
        "GreaterThanOrEqual(approved_at,2024-02-01" in plan
        and "LessThan(approved_at,2024-05-01" in plan
    )


def test_orders_are_expanded_in_one_scan_without_a_shuffle(sources):
    plan = get_physical_plan(monthly_orders(sources.order_forms))
    assert (
        len(find_table_scans("sheets_order_forms", plan)) == 1
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "limits", [{}, SMALL_PARTITION_SETTINGS], ids=["roomy", "cramped"]
)
def test_report_reuses_monthly_work_and_sort_merge_joins_orders(spark, sources, limits):
    with settings(spark, limits):
        report_df = monthly_report(sources)
        report_df.collect()
    plan = get_physical_plan(report_df)

    assert len(find_table_scans("mysql_project_tasks", plan)) == 1
    assert plan.count("partial_sum(hours") == 1
    assert re.search(r"SortMergeJoin \[account_id#\w+, order_month#\w+\]", plan)


def test_aggregate_lookup_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 90_000, numPartitions=8).select(
        expr("if(id % 3 = 0, 0, id % 5000) AS key"), rand(1)
    )
    with settings(spark, SMALL_PARTITION_SETTINGS):
        joined_df = look_up(df, df.groupBy("key").count(), "key")
        joined_df.toArrow()
    assert "skew=true" in get_physical_plan(joined_df)


def test_granular_work_lookups_use_skew_joins_for_hot_keys(spark, sources):
    join_keys = [
        *USER_COLUMNS,
        "account_id",
        "project_id",
        "test_cycle_id",
        "foreign_key",
    ]
    key_exprs = {
        key: expr(
            f"if(hash(id, '{key}') % 3 = 0, 0, pmod(xxhash64(id, '{key}'), 5000))"
        )
        for key in join_keys
    }
    in_scope_exprs = {
        "task_type_id": col("id") % 5000,
        "is_approved": lit(0),
        "foreign_key_type": lit(RESPONSE_ORIGIN),
    }

    def build_table(name: str, num_rows: int = 5000, **columns: Column) -> DataFrame:
        generated_df = spark.range(num_rows, numPartitions=8).withColumns(columns)
        return (
            getattr(sources, name)
            .limit(0)
            .unionByName(generated_df, allowMissingColumns=True)
        )

    skewed_sources = sources.using(
        tasks=build_table("tasks", 60_000, **key_exprs, **in_scope_exprs),
        task_types=build_table("task_types", task_type_category_id=col("id")),
        projects=build_table("projects", managed_by_user=lit(0)),
        teams=build_table("teams", account_id=col("id")).drop("id"),
        devices=build_table("devices", task_list_response_id=col("id")),
        users=build_table("users", id=least("id", lit(4998))),
        **{
            name: build_table(name)
            for name in ("accounts", "categories", "runs", "responses")
        },
    )
    with settings(spark, SMALL_PARTITION_SETTINGS):
        work_df = granular_work(skewed_sources)
        work_df.toArrow()
    skew_join_keys = re.findall(
        r"SortMergeJoin\(skew=true\) \[(\w+)#", get_physical_plan(work_df)
    )

    account_keys = ["account_id", "account_id"]
    assert sorted(skew_join_keys) == sorted(
        [*USER_COLUMNS, *account_keys, "project_id", "test_cycle_id", "response_id"]
    )


def test_granular_work_lookups_avoid_null_key_skew(spark, empty_dir):
    sources = Sources(spark, empty_dir)
    join_keys = [
        *USER_COLUMNS,
        "account_id",
        "project_id",
        "test_cycle_id",
        "foreign_key",
    ]
    key_exprs = {
        key: expr(
            f"if(hash(id, '{key}') % 3 = 0, null, pmod(xxhash64(id, '{key}'), 5000))"
        )
        for key in join_keys
    }
    in_scope_exprs = {
        "task_type_id": col("id") % 5000,
        "is_approved": lit(0),
        "foreign_key_type": lit(RESPONSE_ORIGIN),
    }

    def build_table(name: str, num_rows: int = 5000, **columns: Column) -> DataFrame:
        generated_df = spark.range(num_rows, numPartitions=8).withColumns(columns)
        return (
            getattr(sources, name)
            .limit(0)
            .unionByName(generated_df, allowMissingColumns=True)
        )

    null_key_sources = sources.using(
        tasks=build_table("tasks", 60_000, **key_exprs, **in_scope_exprs),
        task_types=build_table("task_types", task_type_category_id=col("id")),
        projects=build_table("projects", managed_by_user=lit(0)),
        teams=build_table("teams", account_id=col("id")).drop("id"),
        devices=build_table("devices", task_list_response_id=col("id")),
        users=build_table("users", id=least("id", lit(4998))),
        **{
            name: build_table(name)
            for name in ("accounts", "categories", "runs", "responses")
        },
    )
    with settings(spark, SMALL_PARTITION_SETTINGS):
        work_df = granular_work(null_key_sources)
        work_df.toArrow()
    shuffles = list(
        partition_sizes(work_df._jdf.queryExecution().executedPlan().executedPlan())
    )

    for join_key in [*USER_COLUMNS, "project_id", "test_cycle_id", "response_id"]:
        task_partition_sizes = max(
            (sizes for key, sizes in shuffles if key == join_key), key=sum
        )
        assert max(task_partition_sizes) < 2 * median(task_partition_sizes), join_key


def test_top_ranked_applies_group_limit_before_shuffle(sources):
    plan = get_physical_plan(top_ranked(sources.tasks, ["account_id"], ["id"], 5))
    assert re.search("Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_tasks_are_deduplicated_before_any_lookup(spark, sources):
    with settings(spark, SMALL_PARTITION_SETTINGS):
        plan_above_task_scan = get_physical_plan(monthly_work(sources)).partition(
            "mysql_project_tasks"
        )[0]
    assert re.search(
        "Exchange.*partial_count", plan_above_task_scan.rpartition("Join")[2], re.DOTALL
    )
