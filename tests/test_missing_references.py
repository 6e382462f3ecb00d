"""Tests that null join keys (project, run, user or response) do not cause partition skew."""

import pyarrow.parquet as pq
import pytest

from hourbook.billing.work import WORK_TABLE, delivered_work
from hourbook.definitions import load_sql_definition
from hourbook.plans.billing_run import billing_report, sheets_to_billing_report
from hourbook.sheets.layout import USERS_TAB
from hourbook.sources import schemas
from hourbook.sources.warehouse import Warehouse
from tests.example import EXAMPLE, order_form_cells, task
from tests.support import assert_matches_sql, grid, settings, stored_files, write_tables

NULL_REFERENCE_TASKS = [
    task(n, "1", project_id=None, created_by=None, assigned_to_user_id=None)
    for n in range(20, 1020)
]
TABLES = EXAMPLE | {schemas.TASKS: EXAMPLE[schemas.TASKS] + NULL_REFERENCE_TASKS}


@pytest.fixture(autouse=True)
def shuffled_lookups(spark):
    """Force shuffle joins and disable AQE coalescing so that each partition is written to its own file."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def largest_share_of_work(warehouse: Warehouse) -> float:
    row_counts = [
        pq.read_metadata(file).num_rows for file in stored_files(warehouse, WORK_TABLE)
    ]
    return max(row_counts) / sum(row_counts)


def test_billing_report_avoids_null_key_skew(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path / "data", TABLES)

    assert_matches_sql(
        billing_report(spark, data_dir, warehouse.root),
        data_dir,
        load_sql_definition("billing_report"),
    )
    assert largest_share_of_work(warehouse) < 0.2


def test_non_response_tasks_avoid_skew_and_match_no_devices(spark, tmp_path, warehouse):
    time_reports = [
        row | {"foreign_key": 900, "foreign_key_type": "time_reporting"}
        for row in NULL_REFERENCE_TASKS
    ]
    data_dir = write_tables(
        tmp_path / "data",
        EXAMPLE | {schemas.TASKS: EXAMPLE[schemas.TASKS] + time_reports},
    )
    work = delivered_work(spark, data_dir, warehouse.root)

    assert_matches_sql(work, data_dir, load_sql_definition("delivered_work"))
    # These task IDs collide with a run ID and a response ID.
    colliding_tasks = work.filter("task_id IN (50, 900)").select(
        "assigned_to_user_id", "r_start_date", "devices"
    )
    assert colliding_tasks.collect() == [(None, None, None)] * 2
    assert largest_share_of_work(warehouse) < 0.2


def test_sheets_pipeline_avoids_null_key_skew(spark, tmp_path, warehouse):
    users = [
        [USERS_TAB.first_header, *USERS_TAB.schema.names[1:]],
        ["1", "BR", "lead", "3", "Tester"],
    ]
    cells = grid(1, USERS_TAB.name, users) + order_form_cells(
        1, EXAMPLE[schemas.ORDER_FORMS]
    )
    data_dir = write_tables(tmp_path / "data", TABLES | {schemas.CELLS: cells})
    report = sheets_to_billing_report(spark, data_dir, warehouse.root)

    assert_matches_sql(
        report, data_dir, load_sql_definition("sheets_to_billing_report")
    )
    assert report.filter("included_revenue > 0").count() > 0
    assert largest_share_of_work(warehouse) < 0.2
