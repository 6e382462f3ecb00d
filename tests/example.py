"""A synthetic billing dataset that is small enough to verify by hand."""

from datetime import date

from hourbook.sheets.layout import ORDER_FORM_TAB
from hourbook.sources import schemas
from tests.support import grid


def months_of_2024(*months: int) -> str:
    """Format the given months of 2024 as comma-separated spreadsheet serial dates."""
    return ",".join(
        str((date(2024, month, 1) - date(1899, 12, 30)).days) for month in months
    )


def task(task_id: int, hours: str, **overrides) -> dict:
    """Build a completed, approved and billable Type X task for account 1078, with optional field `overrides`."""
    return {
        "id": task_id,
        "account_id": 1078,
        "project_id": 10,
        "task_type_id": 100,
        "created_by": 1,
        "assigned_to_user_id": 1,
        "created_at": "2024-01-02 10:00",
        "starts_at": "2024-01-03 08:00",
        "done_at": "2024-01-04 09:00",
        "approved_at": "2024-01-31 23:59:59",
        "is_done": 1,
        "is_approved": 1,
        "is_billable": 1,
        "hours": hours,
        **overrides,
    }


def form(
    account_id: int,
    months: str | None,
    usage: str,
    type_x: tuple = (),
    type_1: tuple = (),
) -> dict:
    """Build an order form with the hours, rate and overage fee of two order types."""
    return {
        "account_id": account_id,
        "lookup_months": months,
        "hours_usage": usage,
        **dict(
            zip(
                ["type_x_hours_included", "type_x_hourly_rate", "type_x_overage_fee"],
                type_x,
            )
        ),
        **dict(
            zip(["type_1_hours_included", "type_1_rate", "type_1_overage_fee"], type_1)
        ),
    }


def order_form_cells(workbook_id: int, forms: list[dict], **headers: str) -> list:
    """Build the cells of an Order Form tab containing `forms`. `headers` overrides the header text by column."""
    columns, headers = (
        ORDER_FORM_TAB.schema.names,
        {"account_id": ORDER_FORM_TAB.first_header} | headers,
    )
    rows = [
        [None if record.get(name) is None else str(record[name]) for name in columns]
        for record in forms
    ]
    return grid(
        workbook_id,
        ORDER_FORM_TAB.name,
        [[headers.get(name, name) for name in columns], *rows],
    )


# Serial date 45292 is 1 January 2024, 45323 is 1 February and 45352 is 1 March.
EXAMPLE = {
    schemas.ACCOUNTS: [(1078,), (2000,)],
    schemas.PROJECTS: [(10, 0), (11, 1)],
    schemas.TASK_TYPES: [(100, 1), (101, 5), (102, 2), (103, 7), (104, None)],
    schemas.CATEGORIES: [(1, "TYPE X"), (2, "Type 1"), (5, "Internal"), (7, "Ad hoc")],
    schemas.RUNS: [(50, "2024-01-01", "2024-01-31")],
    schemas.RESPONSES: [(900, 1), (901, 1)],
    schemas.DEVICES: [
        (900, "Orbit 8"),
        (900, "eNova 15"),
        (900, "Orbit 8"),
        (900, None),
        (901, None),
        (902, "Lost"),
    ],
    schemas.TEAMS: [(1078, "Blue")],
    schemas.USERS: [
        (1, "BR", "lead", 3, None),
        (2, "US", "staff", 1, "Senior Testing Manager"),
        (3, "PT", "staff", 9, "testing manager"),
        (4, "DE", "customer", 1, None),
    ],
    schemas.TASKS: [
        task(
            1,
            "8",
            created_by=2,
            foreign_key=900,
            foreign_key_type="task_list_response",
            test_cycle_id=50,
        ),
        task(2, "4.5", project_id=None, foreign_key_type="time_reporting"),
        task(
            3,
            "6",
            task_type_id=102,
            created_by=3,
            foreign_key=901,
            foreign_key_type="task_list_response",
        ),
        task(
            4,
            "2",
            task_type_id=103,
            created_by=4,
            foreign_key=900,
            approved_at="2024-02-01 00:00",
        ),
        task(5, "99", project_id=11),
        task(6, "99", task_type_id=101),
        task(7, "99", task_type_id=104),
        task(
            8,
            "3",
            created_by=None,
            assigned_to_user_id=None,
            is_done=0,
            is_approved=0,
            approved_at=None,
        ),
        task(9, "99", approved_at="2023-12-31 23:00"),
        task(
            10,
            "7",
            is_billable=0,
            foreign_key=902,
            foreign_key_type="task_list_response",
        ),
        task(11, "5", is_approved=0, approved_at=None),
        task(12, "7", account_id=2000),
    ],
    schemas.ORDER_FORMS: [
        form(1078, "45292,45323", "Monthly", type_x=(10, 100, 150), type_1=(5, 80)),
        form(1078, " 45292, 45323, 45352", "Per term", type_1=(10, 90, 120)),
        form(2000, "45292, ,soon", "Quarterly", type_x=(30, 50, 60)),
        form(2000, None, "Monthly", type_x=(1, 1, 1)),
        form(2000, "45292,,45352", "Per term", type_x=(9, 50, 60)),
    ],
}
