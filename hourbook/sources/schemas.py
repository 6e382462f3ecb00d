"""Source table schemas. Timestamps are timezone-naive UTC; flags are 0, 1 or null."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
FLAG = IntegerType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
DECIMAL = DecimalType(10, 2)

TASKS = "mysql_project_tasks"
ACCOUNTS = "mysql_accounts"
PROJECTS = "mysql_projects"
TASK_TYPES = "mysql_task_types"
CATEGORIES = "mysql_task_type_categories"
RUNS = "mysql_runs"
RESPONSES = "mysql_task_list_responses"
DEVICES = "mysql_task_list_response_devices"
TEAMS = "mysql_primary_tms"
USERS = "sheets_users"
ORDER_FORMS = "sheets_order_forms"
CELLS = "sheet_cells"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    TASKS: _build_schema(
        id=ID,
        account_id=ID,
        project_id=ID,
        task_type_id=ID,
        test_cycle_id=ID,
        foreign_key=ID,
        foreign_key_type=TEXT,
        created_by=ID,
        approved_by=ID,
        assigned_to_user_id=ID,
        created_at=TIME,
        starts_at=TIME,
        done_at=TIME,
        due_at=TIME,
        approved_at=TIME,
        is_done=FLAG,
        is_approved=FLAG,
        is_billable=FLAG,
        hours=DECIMAL,
    ),
    ACCOUNTS: _build_schema(id=ID),
    PROJECTS: _build_schema(id=ID, managed_by_user=FLAG),
    TASK_TYPES: _build_schema(id=ID, task_type_category_id=ID),
    CATEGORIES: _build_schema(id=ID, title=TEXT),
    RUNS: _build_schema(id=ID, start_date=DAY, end_date=DAY),
    RESPONSES: _build_schema(id=ID, task_list_id=ID),
    DEVICES: _build_schema(task_list_response_id=ID, description=TEXT),
    TEAMS: _build_schema(account_id=ID, team_name=TEXT),
    # The two tables loaded from spreadsheets, with columns in storage order.
    USERS: _build_schema(
        id=ID, user_country=TEXT, user_type=TEXT, user_type_id=ID, job_title=TEXT
    ),
    ORDER_FORMS: _build_schema(
        account_id=ID,
        order_form_id=ID,
        start_date=DAY,
        end_date=DAY,
        lookup_months=TEXT,
        type=TEXT,
        hours_usage=TEXT,
        type_x_hours_included=DECIMAL,
        type_x_hourly_rate=DECIMAL,
        type_x_overage_fee=DECIMAL,
        type_1_hours_included=DECIMAL,
        type_1_rate=DECIMAL,
        type_1_overage_fee=DECIMAL,
        type_3_hours_included=DECIMAL,
        type_5_hours_included=DECIMAL,
        type_2_hours_included=DECIMAL,
        type_2_rate=DECIMAL,
        type_2_overage_fee=DECIMAL,
        type_4_hours_included=DECIMAL,
        type_4_rate=DECIMAL,
        type_3_overage_fee=DECIMAL,
    ),
    CELLS: _build_schema(
        workbook_id=ID, tab=TEXT, row_no=IntegerType(), col_no=IntegerType(), value=TEXT
    ),
}
