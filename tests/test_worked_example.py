"""Check reports and audits against hand-calculated results for eight synthetic tasks and three order forms.

In January, account 1 delivers 12 hours of Type X (10 included at 100, 2 overage at 150) and 2 hours with no matching
order. In March a 3-hour task is duplicated, and two forms bill those 6 hours: 600 on one and 480 on the other.
Account 2 has two teams, so the join fans its 4 hours out to 8: 2 included without a rate, and 6 overage at 100.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourbook.jobs import all_jobs
from hourbook.sheets.layout import ORDER_FORM_TAB
from hourbook.sources import schemas
from tests.example import EXAMPLE, form, months_of_2024, order_form_cells, task
from tests.support import grid, lines, write_tables


def response(response_id: int) -> dict:
    return {"foreign_key": response_id, "foreign_key_type": "task_list_response"}


def form_term(form_id: int, start_date: str, end_date: str) -> dict:
    return {"order_form_id": form_id, "start_date": start_date, "end_date": end_date}


IN_RUN = {"account_id": 1, "test_cycle_id": 50, "approved_by": 2, **response(900)}
WAITING = {
    "is_approved": 0,
    "is_billable": 0,
    "approved_at": None,
    "done_at": "2025-12-20",
    "due_at": "2025-12-31",
}
FORMS = [
    form(1, months_of_2024(1, 2, 3), "Monthly", (10, 100, 150))
    | form_term(1, "2024-01-01", "2024-03-31"),
    form(1, months_of_2024(3), "Per term", (4, 120, 200))
    | form_term(2, "2024-03-01", "2026-01-31"),
    form(2, months_of_2024(1), "Monthly", (2, None, 100))
    | form_term(3, "2024-01-01", "2024-01-31"),
]
EDITED_FORMS = [
    FORMS[0] | {"type_x_hourly_rate": 110},
    FORMS[2],
    form(2, None, "Monthly") | {"order_form_id": 4},
]
USER_NAMES = ["id", "user_type", "user_country", "job_title", "notes"]
USER_ROWS = [
    ["ID", "User Type", "User Country", "Job Title", "Notes"],
    ["1", "lead", "BR"],
    [" "],
    ["2", None, "BR", None, "2024-01-05", "outside"],
]
TABLES = EXAMPLE | {
    schemas.ACCOUNTS: [(1,), (2,)],
    schemas.TEAMS: [(1, "Blue"), (2, "Red"), (2, "Green")],
    schemas.USERS: [(1, "BR", "lead", 3), (2, "US", "customer", 1)],
    schemas.RUNS: [(50, "2024-01-01", "2024-01-03"), (51, None, None)],
    schemas.DEVICES: [
        (900, "Orbit 8"),
        (900, " ORBIT 8"),
        (900, "Nova"),
        (901, "orbit 8"),
        (902, "Lost"),
    ],
    schemas.TASKS: [
        task(1, "12", approved_at="2024-01-04 10:00", **IN_RUN),
        *[task(2, "3", approved_at="2024-03-04 09:00", assigned_to_user_id=2, **IN_RUN)]
        * 2,
        task(
            3,
            "4",
            account_id=2,
            approved_at="2024-01-05",
            created_by=2,
            **response(901),
        ),
        task(
            4,
            "2",
            account_id=1,
            approved_at="2024-01-05",
            task_type_id=103,
            project_id=None,
        ),
        task(5, "5", account_id=2, **WAITING),
        task(6, "9", account_id=1, approved_at="2024-01-03", project_id=11),
        task(7, "0", account_id=3, approved_at="2024-01-05"),
        task(
            8,
            "1.5",
            account_id=1,
            approved_at="2025-12-31 12:00",
            created_at="2025-12-30",
            project_id=11,
        ),
    ],
    schemas.ORDER_FORMS: FORMS,
    schemas.CELLS: [*order_form_cells(1, EDITED_FORMS), *grid(1, "Users", USER_ROWS)],
}

# For large results, SQL predicates that select the subset of rows listed in EXPECTED.
RESULT_FILTERS = {
    "revenue_rollup": "level <> 2 AND hours_delivered > 0",
    "daily_backlog": "day IN ('2024-01-01', '2024-01-02', '2024-01-04', '2024-01-05')",
    "work_mix_cube": "summed_over IN (3, 6, 7)",
    "sheet_records": f"tab <> '{ORDER_FORM_TAB.name}'",
    "sheet_column_profile": f"tab <> '{ORDER_FORM_TAB.name}'",
}

EXPECTED = {
    "revenue_rollup": """
        0 | - | - | - | 2 | 34.00 | 2080.0000 | 900.0000
        1 | Blue | - | - | 1 | 26.00 | 2080.0000 | 300.0000
        1 | Green | - | - | 1 | 8.00 | 0.0000 | 600.0000
        3 | Blue | 2024 | Ad hoc | 1 | 2.00 | 0.0000 | 0.0000
        3 | Blue | 2024 | Type X | 1 | 24.00 | 2080.0000 | 300.0000
        3 | Green | 2024 | Type X | 1 | 8.00 | 0.0000 | 600.0000""",
    "top_overage_accounts": f"""
        2024-01-01 | 1 | 2 | 600.0000 | 1 | {2 / 3}
        2024-01-01 | 2 | 1 | 300.0000 | 1 | {1 / 3}""",
    "account_revenue_trend": """
        1 | 2024-01-01 | 1300.0000 | - | 1300.0000 | 1300.0000
        1 | 2024-02-01 | 0.0000 | -1300.0000 | 1300.0000 | 1300.0000
        1 | 2024-03-01 | 1080.0000 | 1080.0000 | 2380.0000 | 2380.0000
        2 | 2024-01-01 | 600.0000 | - | 600.0000 | 600.0000""",
    "unbilled_hours": """
        2024-01-01 | Ad hoc | no_order | 2.00 | 1
        2024-01-01 | Type X | no_rate | 2.00 | 1
        2024-03-01 | Type X | not_monthly | 2.00 | 1""",
    "billing_restatement": """
        1 | 2024-01-01 | 1300.0000 | 1400.0000 | 100.0000
        1 | 2024-03-01 | 1080.0000 | 660.0000 | -420.0000""",
    "rate_changes": "1 | Type X | 2024-03-01 | 120.00 | 2024-01-01 | 100.00 | 0.2",
    "expiring_contracts": "1 | 2026-01-31 | 30 | [2] | 1.50",
    "open_work_aging": """
        Green | completed, not approved | 8-30 | 1 | 5.00 | 1
        Red | completed, not approved | 8-30 | 1 | 5.00 | 1""",
    "daily_backlog": """
        2024-01-01 | Ad hoc | 0 | 0.00
        2024-01-01 | TYPE X | 0 | 0.00
        2024-01-02 | Ad hoc | 1 | 2.00
        2024-01-02 | TYPE X | 6 | 33.00
        2024-01-04 | Ad hoc | 1 | 2.00
        2024-01-04 | TYPE X | 4 | 12.00
        2024-01-05 | Ad hoc | 0 | 0.00
        2024-01-05 | TYPE X | 2 | 8.00""",
    "approver_turnaround": f"2 | 2 | 3600 | {60 * 86_400} | 1 | 3.00",
    "work_mix_cube": """
        3 | Client | - | - | 1 | 1 | 8.00 | 8.00
        3 | TL | - | - | 4 | 2 | 30.00 | 20.00
        6 | - | - | - | 2 | 1 | 12.00 | 2.00
        6 | - | - | task_list_response | 3 | 2 | 26.00 | 26.00
        7 | - | - | - | 5 | 2 | 38.00 | 28.00""",
    "delivered_hours_wide": """
        1 | 2024-01-01 | 12.00 | 0.00 | 0.00 | 0.00 | 0.00 | 0.00 | 2.00 | 14.00
        1 | 2024-03-01 | 6.00 | 0.00 | 0.00 | 0.00 | 0.00 | 0.00 | 0.00 | 6.00
        2 | 2024-01-01 | 8.00 | 0.00 | 0.00 | 0.00 | 0.00 | 0.00 | 0.00 | 8.00""",
    "run_summary": """
        50 | 2 | 2 | 15.00 | 2 | 3
        51 | 0 | 0 | 0.00 | 0 | 0""",
    "device_coverage": """
        1 | 1 | nova | 1 | 1.0
        1 | 2 | orbit 8 | 1 | 1.0
        2 | 1 | orbit 8 | 1 | 1.0""",
    "key_integrity_audit": """
        account_id | 9 | 0 | 1 | 0 | 0
        approved_by | 9 | 6 | 0 | 0 | 0
        assigned_to_user_id | 9 | 0 | 0 | 0 | 0
        created_by | 9 | 0 | 0 | 0 | 0
        foreign_key | 4 | 0 | 0 | 0 | 0
        project_id | 9 | 1 | 0 | 0 | 0
        task_type_id | 9 | 0 | 0 | 0 | 0
        team | 9 | 0 | 1 | 2 | 2
        test_cycle_id | 9 | 6 | 0 | 0 | 0""",
    "task_exclusion_funnel": """
        1 | billed | 3 | 17.00
        1 | managed_project | 2 | 10.50
        2 | billed | 1 | 4.00
        2 | not_approved | 1 | 5.00
        3 | no_account | 1 | 0.00""",
    "task_consistency_audit": """
        2 | self_approved | 1
        6 | approved_before_done | 1
        7 | bad_hours | 3""",
    "overlapping_order_forms": "1 | 2024-03-01 | 2 | [1, 2] | 6.00",
    "responses_billed_twice": "900 | 1 | 2 | 1 | 3.00",
    "sheet_schema_drift": """
        1 | Users | job_title | moved | 5 | 4
        1 | Users | notes | extra | - | 5
        1 | Users | user_country | moved | 2 | 3
        1 | Users | user_type | moved | 3 | 2
        1 | Users | user_type_id | missing | 4 | -""",
    "sheet_column_profile": """
        Users | id | 1 | 2 | 2 | 2 | 1 | bigint
        Users | job_title | 1 | 2 | 0 | 0 | - | string
        Users | notes | 1 | 2 | 1 | 1 | 10 | date
        Users | user_country | 1 | 2 | 2 | 1 | 2 | string
        Users | user_type | 1 | 2 | 1 | 1 | 4 | string""",
    "sheet_records": f"""
        1 | Users | 2 | {USER_NAMES} | ['1', 'lead', 'BR', None, None]
        1 | Users | 4 | {USER_NAMES} | ['2', None, 'BR', None, '2024-01-05']""",
    "order_form_changes": """
        1 | changed | ['type_x_hourly_rate']
        2 | removed | []
        4 | added | []""",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    jobs = all_jobs()
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(
                lambda name: lines(
                    jobs[name](spark, data_dir).filter(RESULT_FILTERS.get(name, "true"))
                ),
                name,
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    assert results[name].result() == sorted(
        line.strip() for line in EXPECTED[name].strip().splitlines()
    )
