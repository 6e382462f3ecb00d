"""Small tables of edge cases: nulls, duplicates, boundary values and near-duplicates.

All rows are synthetic, and many strings are deliberately malformed. IDs start at `BASE_ID` to avoid collisions
with the sample tables, so the two datasets can be combined.
"""

from datetime import date, timedelta
from random import Random

from hourbook.sheets.layout import TABS, Tab
from hourbook.sources import schemas
from tests.support import grid

BASE_ID = 9_000_000_000
UNKNOWN_ID = BASE_ID + 999_999

ACCOUNTS = [BASE_ID + offset for offset in range(8)]
USERS = [BASE_ID + offset for offset in range(12)]
RESPONSES = [BASE_ID + offset for offset in range(40)]
WORKBOOKS = [BASE_ID + offset for offset in range(40)]
TITLES = [
    "Type X",
    "type x",
    "TYPE 1",
    "Type 1",
    "Type 1",
    "Type 2",
    "Type 2 ",
    "Type 3",
    "Type 4",
    "Type 5",
    "",
    None,
]
TYPES = [BASE_ID + offset for offset in range(len(TITLES) + 3)]

TIMES = [
    None,
    "0001-01-09 00:00",
    "1582-10-10 12:00",
    "1969-12-31 23:59:59.5",
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00",
    "2024-01-01 00:15",
    "2024-01-03 00:15",
    "2024-01-05 00:15:00.000001",
    "2024-01-31 23:59:59.999999",
    "2024-02-01 00:00",
    "2024-02-29 12:00",
    "2024-03-09 02:30",
    "2024-03-10 02:30",
    "2024-03-12 03:00",
    "2024-11-03 01:30",
    "2025-06-30 23:59:59.999999",
    "2025-07-01 00:00",
    "2025-07-15 00:00",
    "2025-10-02 23:59:59",
    "2025-10-03 00:00",
    "2025-12-02 08:00",
    "2025-12-25 00:00",
    "2025-12-31 23:59:59",
    "2026-01-01 00:00",
]
DAYS = [
    None,
    "2024-01-01",
    "2024-01-31",
    "2024-02-01",
    "2024-02-29",
    "2024-03-01",
    "2025-12-31",
    "2026-01-01",
]
LAST_DAYS = [*DAYS, "2026-03-31", "2026-04-01"]
AMOUNTS = [
    None,
    "-1.25",
    "0",
    "0.01",
    "0.05",
    "0.25",
    "1",
    "1",
    "2.5",
    "10",
    "480",
    "99999999.99",
]
FLAGS = [1] * 8 + [0, 0, 2, None]

SIXTY_MONTHS = ",".join(str(45300 + round(30.44 * month)) for month in range(60))
MONTH_LISTS = [
    None,
    "",
    " ",
    ",",
    "45292",
    "45292,45323,45352",
    " 45352 , 45292",
    ",45292,45323,",
    "45292,,45352",
    "45292, ",
    "45292,45322",
    "045292,45839",
    "45292\n,\t45323,-45352,4.5e4,1234567,４５２９２,Jan,45992",
    SIXTY_MONTHS,
    "," * 50 + "45292",
]

# The first two names sort differently by UTF-8 bytes than by UTF-16 code units.
NAMES = [
    "＊Nova 8",
    "📱 Nova 8",
    "Nova 8",
    "nova 8",
    " Nova  8 ",
    "Növa 8",
    "NÖVA 8",
    "a, b",
    "",
    " ",
    None,
]
DEVICE_TYPOS = [
    "Nva 8",
    "Novaa 8",
    "Nova 9",
    "Nova8",
    "Nov📱 8",
    "Noav 8",
    "Orbit",
    "Orbi",
    "x" * 1500,
]

CELLS_BY_TYPE = {
    schemas.ID: (
        ["7", " 8 ", "-0", "007", "9" * 18],
        ["9" * 19, "+7", "7.0", "7\n", "\u00a07", "٧", "#REF!"],
    ),
    schemas.DAY: (
        ["2024-02-29", " 2024-01-01 ", "1582-10-10", "9999-12-31"],
        ["2023-02-29", "2024-1-1", "2024-01-01T00", "0000-01-01", "01/02/2024"],
    ),
    schemas.DECIMAL: (
        [
            "1",
            " 2.5 ",
            "0.005",
            "-0.005",
            "-0.004",
            "99999999.994",
            "0" * 50 + "3",
            "0." + "4" * 60,
        ],
        [
            "99999999.995",
            "-100000000",
            "9" * 60,
            "1.",
            ".5",
            "1e3",
            "1,000",
            "$5",
            "NaN",
        ],
    ),
    schemas.TEXT: (
        ["Monthly", "Per term", " padded ", "45292,45323", "📱" * 100],
        ["x" * 101, "x" * 1001, "x" * 1025],
    ),
}
BLANKS = [None, "", " ", "\t", "\u00a0\u3000"]


def _task(rng: Random, task_id: int) -> dict:
    pick = rng.choice
    return {
        "id": task_id,
        "account_id": pick([*ACCOUNTS, *ACCOUNTS[:2] * 3, 1078, UNKNOWN_ID, None]),
        "project_id": pick(
            [
                None,
                None,
                BASE_ID,
                BASE_ID,
                BASE_ID,
                BASE_ID,
                BASE_ID + 1,
                BASE_ID + 2,
                UNKNOWN_ID,
            ]
        ),
        "task_type_id": pick([*TYPES, *TYPES[:3] * 3, UNKNOWN_ID, None]),
        "test_cycle_id": pick(
            [BASE_ID, BASE_ID + 1, BASE_ID + 2, BASE_ID + 3, UNKNOWN_ID, None]
        ),
        "foreign_key": pick([*RESPONSES, None]),
        "foreign_key_type": pick(
            [*["task_list_response", "time_reporting"] * 3, "Time_Reporting", "", None]
        ),
        **{
            name: pick([*USERS, UNKNOWN_ID, None])
            for name in ("created_by", "approved_by", "assigned_to_user_id")
        },
        **{
            name: pick(TIMES)
            for name in ("created_at", "starts_at", "done_at", "due_at", "approved_at")
        },
        **{name: pick(FLAGS) for name in ("is_done", "is_approved", "is_billable")},
        "hours": pick(AMOUNTS),
    }


def _user(rng: Random, user_id: int | None) -> tuple:
    titles = [
        None,
        "Testing Coordinator, Testing Manager",
        "testing manager",
        "Engagement Manager",
        "x" * 100 + " ",
    ]
    return (
        user_id,
        rng.choice(NAMES),
        rng.choice(NAMES),
        rng.choice([1, 2, 3, None]),
        rng.choice(titles),
    )


def _order_form(rng: Random) -> dict:
    pick = rng.choice
    amount_cols = [
        field.name
        for field in schemas.SCHEMAS[schemas.ORDER_FORMS]
        if field.dataType == schemas.DECIMAL
    ]
    return {
        "account_id": pick([*ACCOUNTS, *ACCOUNTS[:2], UNKNOWN_ID, None]),
        "order_form_id": pick([*range(BASE_ID, BASE_ID + 60), 7, 8, None, None, None]),
        "start_date": pick(DAYS[:6]),
        "end_date": pick(LAST_DAYS),
        "lookup_months": pick(MONTH_LISTS),
        "hours_usage": pick(
            [*["Monthly", "Per term"] * 4, "monthly", "Per term ", "", None]
        ),
        **{name: pick(AMOUNTS) for name in amount_cols},
    }


def _order_forms(rng: Random) -> list[dict]:
    """Generate random order forms, one open-ended form, and a long run of consecutive weekly forms."""
    week_starts = [date(2024, 1, 1) + timedelta(weeks=offset) for offset in range(20)]
    weekly_forms = [
        {
            "account_id": ACCOUNTS[2],
            "order_form_id": form_id,
            "start_date": start,
            "end_date": start + timedelta(6),
        }
        for form_id, start in zip(rng.sample(range(-20, 0), 20), week_starts)
    ]
    open_ended = {
        "account_id": ACCOUNTS[1],
        "start_date": "0001-01-01",
        "end_date": "9999-12-31",
    }
    return [
        *(_order_form(rng) for _ in range(60)),
        _order_form(rng) | open_ended,
        *weekly_forms,
    ]


def _tab_cells(rng: Random, workbook_id: int, tab: Tab) -> list[tuple]:
    def generate_cell(name: str) -> str | None:
        valid, invalid = CELLS_BY_TYPE[
            tab.schema[name].dataType if name in tab.schema.names else schemas.TEXT
        ]
        return rng.choice(
            rng.choices([valid, BLANKS, invalid], [len(columns), 4, 0.6])[0]
        )

    first, *others = tab.schema.names
    others += rng.choice(
        [[]] * 8
        + [["Notes"], ["2025 Région"], ["İ"], ["---"], [others[0].upper()], [" "]]
    )
    rng.shuffle(others)
    columns = [first, *others[rng.random() < 0.1 :]]
    format_header = rng.choice(
        [
            str,
            lambda name: f" {name.replace('_', ' - ').replace('included', 'INLCUDED')} *",
        ]
    )
    header = [
        rng.choice([tab.first_header] * 12 + [tab.first_header.lower()]),
        *map(format_header, columns[1:]),
    ]
    records = [
        [*map(generate_cell, columns), None, "aside"][: rng.choice([3, 99, 99, 99])]
        for _ in range(8)
    ]
    preamble = rng.choice([[]] * 10 + [["A note"], [None, tab.first_header]])
    top = rng.choice([0] * 8 + [1, 1, 1, 99, 100])
    left = rng.choice([1] * 10 + [2, 27 - len(columns), 28 - len(columns)])
    tab_name = rng.choice([tab.name] * 15 + [tab.name.upper(), "Other " + tab.name])
    return grid(
        workbook_id, tab_name, [preamble, header, *records, [], header], top, left
    )


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every source table. The output is deterministic for a given seed."""
    rng = Random(seed)
    pick = rng.choice

    def add_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 8)

    categories = list(zip(TYPES, TITLES))
    devices = [
        (pick([*RESPONSES, None]), pick([*NAMES, *["Nova 8", "Orbit"] * 4]))
        for _ in range(160)
    ]
    return {
        schemas.TASKS: add_duplicates(
            [_task(rng, BASE_ID + offset) for offset in range(900)]
        ),
        schemas.ACCOUNTS: [(account_id,) for account_id in ACCOUNTS],
        schemas.PROJECTS: [(BASE_ID, 0), (BASE_ID + 1, 1), (BASE_ID + 2, None)],
        schemas.TASK_TYPES: list(
            zip(
                TYPES,
                [*(category_id for category_id, _ in categories), 5, UNKNOWN_ID, None],
            )
        ),
        schemas.CATEGORIES: categories,
        schemas.RUNS: [
            (BASE_ID + offset, pick(DAYS), pick(DAYS)) for offset in range(5)
        ],
        schemas.RESPONSES: [(response_id, None) for response_id in RESPONSES[5:]],
        schemas.DEVICES: devices
        + [(pick(RESPONSES), typo) for typo in DEVICE_TYPOS]
        + [(UNKNOWN_ID, None)],
        schemas.TEAMS: add_duplicates(
            [(pick([*ACCOUNTS, UNKNOWN_ID, None]), pick(NAMES)) for _ in range(12)]
        ),
        schemas.USERS: add_duplicates(
            [
                _user(rng, user_id)
                for user_id in [*USERS, *USERS[:3], 7, 8, 8, None, None]
            ]
        ),
        schemas.ORDER_FORMS: add_duplicates(_order_forms(rng)),
        schemas.CELLS: [
            cell
            for workbook in WORKBOOKS
            for tab in TABS
            for cell in _tab_cells(rng, workbook, tab)
        ],
    }
