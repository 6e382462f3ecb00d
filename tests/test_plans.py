"""Test that pipelines that publish tables are idempotent and can be restarted after a failure."""

from datetime import date
from pathlib import Path

import pytest

from hourbook.definitions import load_sql_definition
from hourbook.plans.billing_run import sheets_to_billing_report
from hourbook.plans.invoices import export_monthly_invoices
from hourbook.plans.rebilling import find_edited_months, rebill, rebill_edited_orders
from hourbook.plans.refresh import (
    REPORT_BY_MONTH_TABLE,
    StoredReport,
    refresh_billing_report,
)
from hourbook.plans.replica import merge_task_delivery, task_replica
from hourbook.sheets.layout import ORDER_FORM_TAB
from hourbook.sources.schemas import CELLS, ORDER_FORMS, TASKS
from hourbook.sources.tables import Sources
from hourbook.sources.warehouse import Warehouse
from tests.example import EXAMPLE, form, months_of_2024, order_form_cells, task
from tests.support import (
    Stopped,
    assert_same_rows,
    grid,
    lines,
    run_sql,
    inject_failure,
    stored_files,
    write_tables,
)


def test_full_pipeline_recovers_after_failures(spark, samples, warehouse):
    data_dir = samples["small"]
    for table in ("sheets_order_forms", "billing_report"):
        with inject_failure(
            Warehouse, "save", lambda _, name, rows: name == table
        ), pytest.raises(Stopped):
            sheets_to_billing_report(spark, data_dir, warehouse.root)
    sheets_to_billing_report(spark, data_dir, warehouse.root)

    definitions = {
        "sheets_users": "load_users_sheet",
        "sheets_order_forms": "order_forms_of_loaded_workbooks",
        "sheet_load_log": "load_workbooks",
        "billing_report": "sheets_to_billing_report",
    }
    for table, definition in definitions.items():
        assert_same_rows(
            spark.read.parquet(warehouse.path(table)),
            run_sql(data_dir, load_sql_definition(definition)),
        )


def test_refresh_overwrites_only_months_with_new_work(spark, tmp_path, warehouse):
    def run_refresh(input_dir: str) -> list[str]:
        return lines(
            refresh_billing_report(spark, input_dir, warehouse.root, date(2024, 2, 10)),
            "month",
            "refreshed",
        )

    new_tasks = [
        task(20, "1", approved_at="2024-02-10 00:00"),
        task(21, "1", approved_at="2024-03-05 00:00", is_billable=0),
        task(22, "1", approved_at="2024-06-05 00:00"),
    ]
    run_refresh(write_tables(tmp_path / "before", EXAMPLE))
    january_files = stored_files(warehouse, f"{REPORT_BY_MONTH_TABLE}/month=2024-01-01")
    data_dir = write_tables(
        tmp_path / "after", EXAMPLE | {TASKS: EXAMPLE[TASKS] + new_tasks}
    )
    expected = run_sql(data_dir, load_sql_definition("billing_report"))

    for _ in range(2):
        months = run_refresh(data_dir)
        assert months == [
            "2024-01-01 | False",
            "2024-02-01 | True",
            "2024-03-01 | False",
            "2024-06-01 | True",
        ]
        stored_df = spark.read.parquet(warehouse.path(REPORT_BY_MONTH_TABLE))
        assert_same_rows(stored_df.select(*expected.column_names), expected)
    assert (
        stored_files(warehouse, f"{REPORT_BY_MONTH_TABLE}/month=2024-01-01")
        == january_files
    )


def test_rebilling_rewrites_only_months_with_edited_forms(spark, tmp_path, warehouse):
    old_forms = [
        *EXAMPLE[ORDER_FORMS],
        form(None, months_of_2024(5), "Monthly"),
        form(1078, months_of_2024(2), "Monthly"),
    ]
    new_forms = [
        *EXAMPLE[ORDER_FORMS],
        old_forms[-1],
        old_forms[-1],
        form(None, months_of_2024(6), "Monthly"),
    ]
    old_sources = Sources(
        spark, write_tables(tmp_path / "before", EXAMPLE | {ORDER_FORMS: old_forms})
    )
    new_sources = Sources(
        spark, write_tables(tmp_path / "after", EXAMPLE | {ORDER_FORMS: new_forms})
    )
    table = StoredReport.open(old_sources, warehouse).rows
    january_files = stored_files(warehouse, f"{REPORT_BY_MONTH_TABLE}/month=2024-01-01")

    edited_months_df = find_edited_months(
        old_sources.order_forms, new_sources.order_forms
    )
    rebill(table, new_sources, edited_months_df)

    assert lines(edited_months_df) == [
        "- | 2024-05-01",
        "- | 2024-06-01",
        "1078 | 2024-02-01",
    ]
    assert_same_rows(
        table.read(),
        run_sql(new_sources.data_dir, load_sql_definition("billing_report")),
    )
    assert (
        stored_files(warehouse, f"{REPORT_BY_MONTH_TABLE}/month=2024-01-01")
        == january_files
    )


def test_rebilling_removes_deleted_form_added_by_previous_run(
    spark, tmp_path, warehouse
):
    header = [ORDER_FORM_TAB.first_header, *ORDER_FORM_TAB.schema.names[1:]]
    cells = grid(
        1, ORDER_FORM_TAB.name, [header, ["7", "1", None, None, months_of_2024(1)]]
    )

    assert (
        rebill_edited_orders(
            spark, write_tables(tmp_path / "added", {CELLS: cells}), warehouse.root
        ).count()
        == 6
    )
    assert rebill_edited_orders(
        spark, write_tables(tmp_path / "removed", {}), warehouse.root
    ).isEmpty()


def with_edited_rate(data_dir: Path, rate: int, **headers: str) -> str:
    """Write the example tables with a sheet that changes the first order form's rate, and return the directory."""
    forms = [
        EXAMPLE[ORDER_FORMS][0] | {"type_x_hourly_rate": rate},
        *EXAMPLE[ORDER_FORMS][1:],
    ]
    return write_tables(
        data_dir, EXAMPLE | {CELLS: order_form_cells(1, forms, **headers)}
    )


def test_edits_persist_after_refresh_and_rejected_tab(spark, tmp_path, warehouse):
    edited_dir = with_edited_rate(tmp_path / "edited", 111)
    expected = run_sql(edited_dir, load_sql_definition("rebill_edited_orders"))
    assert_same_rows(rebill_edited_orders(spark, edited_dir, warehouse.root), expected)

    refresh_billing_report(spark, edited_dir, warehouse.root, date(2024, 1, 1))
    rejected_dir = with_edited_rate(tmp_path / "refused", 222, account_id="Account Id")
    assert_same_rows(
        rebill_edited_orders(spark, rejected_dir, warehouse.root), expected
    )
    assert lines(
        spark.read.parquet(warehouse.path("edited_order_forms_load_log")), "status"
    ) == ["no_header"]


def test_never_loaded_tab_retains_forms_still_in_sheet(spark, tmp_path):
    forms = [
        form(7, months_of_2024(n), "Monthly") | {"order_form_id": n} for n in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            ORDER_FORMS: forms,
            CELLS: order_form_cells(1, forms[:1], account_id="Account"),
        },
    )
    assert set(lines(rebill_edited_orders(spark, data_dir), "month")) == {"2024-01-01"}


def test_reverting_edit_after_failure_restores_report(spark, tmp_path, warehouse):
    unedited_dir = with_edited_rate(tmp_path / "unedited", 100)
    StoredReport.open(Sources(spark, unedited_dir), warehouse)
    with inject_failure(
        Warehouse, "save", lambda _, name, rows: "billed_order_forms" in name
    ), pytest.raises(Stopped):
        rebill_edited_orders(
            spark, with_edited_rate(tmp_path / "edited", 111), warehouse.root
        )

    report_df = rebill_edited_orders(spark, unedited_dir, warehouse.root)
    assert_same_rows(
        report_df, run_sql(unedited_dir, load_sql_definition("billing_report"))
    )


def test_replica_keeps_latest_record_per_task(spark, tmp_path, warehouse):
    pending_task = task(1, "2", approved_at=None, is_approved=0)
    delivery_dirs = {
        1: write_tables(
            tmp_path / "first", {TASKS: [pending_task, pending_task, task(2, "3")]}
        ),
        2: write_tables(
            tmp_path / "second",
            {TASKS: [task(1, "2.5", approved_at="2024-03-01"), task(3, "4")]},
        ),
    }
    for delivery_no in (1, 2, 2, 1):
        totals_df = merge_task_delivery(
            spark, delivery_dirs[delivery_no], warehouse.root, delivery_no
        )

    assert lines(totals_df) == [
        "2024-01-01 | 2 | 7.00 | 0",
        "2024-03-01 | 1 | 2.50 | 1",
    ]
    assert lines(task_replica(warehouse).read(), "id", "is_approved") == [
        "1 | 1",
        "2 | 1",
        "3 | 1",
    ]


def test_export_overwrites_all_previous_invoices(spark, tmp_path, samples, warehouse):
    export_monthly_invoices(spark, samples["small"], warehouse.root)
    export_monthly_invoices(
        spark, write_tables(tmp_path / "data", EXAMPLE), warehouse.root
    )

    (file,) = Path(warehouse.root, "invoices").glob("*/*.csv")
    assert file.parent.name == "month=2024-01-01"
    assert file.read_text().split() == [
        "account_id,invoice_no,line_count,total",
        "1078,1,3,2074.70",
        "2000,2,1,150.00",
    ]
