"""Tests that totals reconcile across job outputs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from hourbook.jobs import all_jobs
from tests.support import query_single_row

REPORTED_HOURS = "SELECT sum(hours_delivered) FROM billing_report"
DELIVERED_HOURS = "SELECT sum(hours_delivered) FROM delivered_work_monthly"
REVENUE = "SELECT sum(included_revenue + overage_revenue) FROM billing_report"

EQUAL_TOTALS = {
    "billed hours": (
        REPORTED_HOURS,
        "SELECT sum(included_hours_billed + overage_hours_billed) FROM billing_report",
    ),
    "bridged hours": (
        REPORTED_HOURS,
        "SELECT sum(reported_hours) FROM double_counted_hours",
    ),
    "overlaps": (
        REPORTED_HOURS,
        f"SELECT sum(repeated_hours) + ({DELIVERED_HOURS}) FROM overlapping_order_forms",
    ),
    "wide hours": (
        DELIVERED_HOURS,
        "SELECT sum(total_hours) FROM delivered_hours_wide",
    ),
    "subtotals": (
        REVENUE,
        "SELECT sum(included_revenue + overage_revenue) FROM revenue_rollup WHERE level = 2",
    ),
    "trend": (
        f"{REVENUE} WHERE account_id IS NOT NULL",
        "SELECT sum(revenue) FROM account_revenue_trend",
    ),
    "all tasks": (
        "SELECT count(DISTINCT id) FROM mysql_project_tasks",
        "SELECT sum(tasks) FROM task_exclusion_funnel",
    ),
    "billed tasks": (
        "SELECT sum(tasks_delivered) FROM delivered_work_monthly",
        "SELECT sum(tasks) FROM task_exclusion_funnel WHERE outcome = 'billed'",
    ),
    "listed months": (
        "SELECT count(*) FROM orders_monthly",
        "SELECT 6 * sum(used) FROM month_list_audit",
    ),
    "per-term hours": (
        "SELECT sum(hours_included) FROM order_lines WHERE hours_usage = 'Per term'",
        """SELECT sum(hours_included_monthly) + (SELECT sum(lost_hours) FROM month_list_audit)
           FROM orders_monthly WHERE hours_usage = 'Per term'""",
    ),
    "value bridge": (
        "SELECT count(*) FROM committed_value_movements",
        """SELECT count(*) FROM committed_value_movements
           WHERE closing_value + contraction + churned_value
               = opening_value + new_value + returned_value + expansion""",
    ),
    "sheet rows": (
        "SELECT sum(rows_loaded + rows_rejected) FROM load_workbooks WHERE tab = 'Users'",
        """SELECT count(DISTINCT (workbook_id, row_no)) + (SELECT count(*) FROM load_users_sheet)
           FROM sheet_rejected_cells WHERE tab = 'Users'""",
    ),
}


@pytest.fixture(scope="module")
def results(spark, awkward_dir) -> dict[str, pa.Table]:
    """Run each job referenced in `EQUAL_TOTALS` and return the outputs as Arrow tables, keyed by job name."""
    jobs = all_jobs()
    job_names = sorted(jobs.keys() & re.findall(r"FROM (\w+)", str(EQUAL_TOTALS)))
    with ThreadPoolExecutor(max_workers=5) as pool:
        return dict(
            zip(
                job_names,
                pool.map(
                    lambda name: jobs[name](spark, awkward_dir).toArrow(), job_names
                ),
            )
        )


@pytest.mark.parametrize("name", EQUAL_TOTALS)
def test_totals_reconcile(awkward_dir, results, name):
    totals = query_single_row(
        awkward_dir,
        "SELECT ({}) AS one, ({}) AS other".format(*EQUAL_TOTALS[name]),
        **results,
    )
    assert totals["one"] == totals["other"] > 0
