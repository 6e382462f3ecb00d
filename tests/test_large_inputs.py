"""Tests that parallelism scales with input size, even when the session has few shuffle partitions."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name

from hourbook.billing.report import REPORT_TABLE
from hourbook.billing.tasks import RESPONSE_ORIGIN
from hourbook.billing.work import WORK_TABLE, delivered_work
from hourbook.plans.billing_run import sheets_to_billing_report
from hourbook.sheets.layout import ORDER_FORM_TAB, USERS_TAB
from hourbook.sources import schemas
from hourbook.streaming.billing import stream_delivered_work
from tests.example import EXAMPLE, form, months_of_2024, order_form_cells, task
from tests.support import arrow_table, grid, lines, write_tables

MANY = 400_000


@pytest.fixture
def narrow(spark) -> SparkSession:
    """Create a session with one shuffle partition, no automatic broadcast joins and minimal AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


def with_many_tasks(data_dir: str) -> str:
    """Overwrite the tasks table with `MANY` one-hour tasks, each referencing the response with the same ID."""
    tasks = arrow_table(
        schemas.TASKS, [task(0, "1", foreign_key_type=RESPONSE_ORIGIN)]
    ).take([0] * MANY)
    for name in ("id", "foreign_key"):
        tasks = tasks.set_column(
            tasks.column_names.index(name), name, pa.array(range(MANY))
        )
    pq.write_table(tasks, Path(data_dir, f"{schemas.TASKS}.parquet"))
    return data_dir


def workbook_cells(workbook_id: int, order_form: dict) -> list:
    """Build the cells of a workbook with one user and one order form."""
    users = [
        [USERS_TAB.first_header, *USERS_TAB.schema.names[1:]],
        [str(workbook_id), "BR", "lead", "3", "Tester"],
    ]
    return grid(workbook_id, USERS_TAB.name, users) + order_form_cells(
        workbook_id, [order_form]
    )


def largest_row_share(df: DataFrame) -> float:
    rows_per_file = df.select(input_file_name().alias("name")).groupBy("name").count()
    row_counts = [row["count"] for row in rows_per_file.collect()]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("job", [delivered_work, stream_delivered_work])
def test_granular_work_join_is_distributed_across_partitions(
    narrow, tmp_path, warehouse, job
):
    work = job(
        narrow,
        with_many_tasks(write_tables(tmp_path / "data", EXAMPLE)),
        warehouse.root,
    )

    assert work.count() == work.select("task_id").distinct().count() == MANY
    assert lines(work.dropna(subset="devices"), "task_id", "devices") == [
        "900 | Orbit 8, eNova 15"
    ]
    assert largest_row_share(work) < 0.4


def test_sheets_pipeline_stages_are_distributed_across_partitions(
    narrow, tmp_path, warehouse
):
    forms = [
        form(account_id, months_of_2024(1), "Monthly", type_x=(10, 100, 2))
        for account_id in range(1000, 1500)
    ]
    cells = [
        cell
        for workbook_id, order_form in enumerate(forms)
        for cell in workbook_cells(workbook_id, order_form)
    ]
    data_dir = with_many_tasks(
        write_tables(tmp_path / "data", EXAMPLE | {schemas.CELLS: cells})
    )
    report = sheets_to_billing_report(narrow, data_dir, warehouse.root)

    assert report.count() == 6 * len(forms)
    billed_rows = lines(
        report.filter("hours_delivered > 0"),
        "account_id",
        "tasks_delivered",
        "overage_revenue",
    )
    assert billed_rows == ["1078 | 400000 | 799980.0000"]
    for table in (ORDER_FORM_TAB.table, WORK_TABLE, REPORT_TABLE):
        assert (
            largest_row_share(narrow.read.parquet(warehouse.path(table))) < 0.4
        ), table
