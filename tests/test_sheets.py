"""Test header detection, record loading and sheet table management. Cells are synthetic, some deliberately invalid."""

from dataclasses import replace
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, inline
from pyspark.sql.types import StructType

from hourbook.definitions import with_dependencies
from hourbook.functions.text import column_name_for
from hourbook.sheets.catalog import (
    SheetTables,
    create_sheet_tables,
    roll_back_sheet_tables,
)
from hourbook.sheets.changes import MERGED_USERS_TABLE, upsert_users
from hourbook.sheets.headers import find_headers
from hourbook.sheets.layout import USERS_TAB, Tab
from hourbook.sheets.loader import RejectedTabsError, load_tabs
from hourbook.sheets.misplaced import explain_missed_headers
from hourbook.sheets.renames import load_repaired_workbooks, match_renamed_headers
from hourbook.sources.schemas import CELLS, DAY, DECIMAL, TEXT, USERS
from tests.example import form, order_form_cells
from tests.support import (
    assert_same_rows,
    row_multiset,
    make_dataframe,
    grid,
    lines,
    run_sql,
    stored_files,
    write_tables,
)

HEADER = ["ID", "User Country", "User Type", "User Type ID", "Job Title"]

PRICE_COLUMNS = (
    StructType()
    .add("no", "integer")
    .add("day", DAY)
    .add("price", DECIMAL)
    .add("note", TEXT)
)
PRICES = Tab("Prices", "No", "prices", PRICE_COLUMNS)
OFFICES = Tab(
    "Offices", "City", "offices", StructType().add("city", TEXT), long_texts={"city": 6}
)


def test_column_name_normalisation(spark):
    expected = {
        "Account ID": "account_id",
        " Type X Hours Inlcuded ": "type_x_hours_included",
        "Type 1 - Rate ($/h)": "type_1_rate_h",
        "2024 Hours": "col_2024_hours",
        "__ID__": "id",
        "Région": "r_gion",
        "Job\nTitle": "job_title",
        "---": None,
        "": None,
        None: None,
    }
    headers_df = spark.createDataFrame(
        [(header,) for header in expected], "header string"
    )
    normalised_name = column_name_for(col("header"))

    assert dict(headers_df.select("header", normalised_name).collect()) == expected
    assert (
        dict(headers_df.select("header", column_name_for(normalised_name)).collect())
        == expected
    )


def test_header_regions(spark):
    cells = [
        *grid(
            1,
            "Users",
            [["note"], [], [None, "ID", "Job Title", "  ", "aside"], ["ID", "later"]],
        ),
        *grid(2, "Users", [["ID", "a", "b"]], top=100, left=25),
        *grid(3, "Users", [["ID"]], top=101),
        *grid(4, "Users", [["ID"]], left=27),
        *grid(5, "Users", [["id", "ID "]]),
        *grid(6, "users", [["ID"]]),
        *grid(7, "Order Form", [["ID", "Account ID"]]),
    ]
    headers_df = find_headers(make_dataframe(spark, CELLS, cells))

    assert lines(
        headers_df, "workbook_id", "header_row", "start_col", "end_col", "column_names"
    ) == [
        "1 | 3 | 2 | 3 | ['id', 'job_title']",
        "2 | 100 | 25 | 26 | ['id', 'a']",
        "7 | 1 | 2 | 2 | ['account_id']",
    ]


def test_loads_custom_tabs(spark, warehouse):
    header = ["No", "Price", "Extra", "Day", "Note"]
    records = [
        [" 1 ", "2.345", "ignored", "2024-02-29", " kept "],
        ["2"],
        [" ", None, "only an extra cell"],
        ["3", "$4", None, "2023-02-29"],
        ["4000000000", "99999999.995"],
    ]
    cities = [["City"], ["Lisbon"], ["Valencia"]]
    cells = [
        *grid(1, "Prices", [header, *records]),
        *grid(1, "Prices", [["5"]], top=50_000),
        *grid(2, "Prices", [header[:-1], ["1"]]),
        *grid(3, "Prices", [[*header, "PRICE"], ["1"]]),
        *grid(4, "Prices", [[*header, "PRICE", "?"], ["1"]]),
        *grid(6, "Prices", [header]),
        *(
            cell
            for workbook_id in (1, 2, 5)
            for cell in grid(workbook_id, "Offices", cities)
        ),
    ]
    result = load_tabs(
        make_dataframe(spark, CELLS, cells), warehouse, [PRICES, OFFICES]
    )

    assert lines(result.tables["prices"]) == [
        "1 | 2 | 1 | 2024-02-29 | 2.35 |  kept ",
        "1 | 3 | 2 | - | - | -",
        "1 | 50000 | 5 | - | - | -",
    ]
    assert lines(result.tables["offices"]) == ["1 | 2 | Lisbon"]
    assert result.rejected_rows.filter("row_no = 5").first()["values"] == {
        "no": "3",
        "price": "$4",
        "day": "2023-02-29",
    }
    assert lines(
        result.rejected_rows.select("row_no", inline("faults")),
        "row_no",
        "value",
        "reason",
    ) == [
        "3 | Valencia | too_long",
        "5 | $4 | not_decimal",
        "5 | 2023-02-29 | not_date",
        "6 | 4000000000 | out_of_range",
        "6 | 99999999.995 | out_of_range",
    ]
    assert lines(result.log.drop("tab")) == [
        "1 | offices | loaded | 1 | 1",
        "1 | prices | loaded | 3 | 2",
        "2 | offices | skipped | 0 | 0",
        "2 | prices | missing_column | 0 | 0",
        "3 | offices | skipped | 0 | 0",
        "3 | prices | repeated_name | 0 | 0",
        "4 | offices | skipped | 0 | 0",
        "4 | prices | empty_name | 0 | 0",
        "5 | offices | skipped | 0 | 0",
        "5 | prices | no_header | 0 | 0",
        "6 | offices | no_header | 0 | 0",
        "6 | prices | loaded | 0 | 0",
    ]


def test_causes_of_missed_headers(spark):
    cells = [
        *grid(0, "Users", [HEADER]),
        *grid(1, "USERS ", [HEADER]),
        *grid(2, "Users", [HEADER], top=101),
        *grid(3, "Users", [HEADER], left=23),
        *grid(4, "Users", [["Id", *HEADER[1:]]]),
        *grid(5, "Users", [["ID", "is the staff number"], HEADER]),
        *grid(6, "Users", [HEADER[::-1]]),
        *grid(7, "Users", [[*HEADER[:2], None, *HEADER[2:]]]),
        *grid(8, "Users", [HEADER[:-1]]),
    ]
    assert lines(
        explain_missed_headers(make_dataframe(spark, CELLS, cells)),
        "workbook_id",
        "row_no",
        "cause",
    ) == [
        "1 | 1 | tab_misnamed",
        "2 | 101 | too_far_down",
        "3 | 1 | too_far_right",
        "4 | 1 | first_header_respelt",
        "5 | 2 | other_row_taken",
        "6 | 1 | columns_before_first_header",
        "7 | 1 | gap",
    ]


@pytest.fixture(scope="module")
def renamed_dir(tmp_path_factory) -> str:
    """Write test workbooks: 1 to 4 have renamed headers, 5 is missing a column, and the rest are valid."""
    users = [
        ["1001", "BR", "Tester", "2", "Senior Tester", "on leave"],
        ["1002", "PT", "Test Lead", "3", "Testing Manager", "ask finance"],
        ["1003", "DE", "Customer", "1", "Product Owner", "new"],
    ]
    headers = {
        1: ["ID", "User Contry", "User Type", "User Type ID", "Title of Job"],
        2: ["ID", "Land", "User Type", "Stufe", "Job Title"],
        3: ["Id", *HEADER[1:]],
        4: ["Staff No", *HEADER[1:]],
        **dict.fromkeys(range(10, 20), HEADER),
    }
    cells = [
        cell
        for workbook_id, row in headers.items()
        for cell in grid(workbook_id, "Users", [[*row, "Notes"], *users])
    ]
    cells += grid(
        5, "Users", [row[:4] + row[5:] for row in [[*HEADER, "Notes"], *users]]
    )
    return write_tables(tmp_path_factory.mktemp("renamed"), {CELLS: cells})


def test_renamed_headers_are_matched_by_name_or_values(spark, renamed_dir):
    matches_df = match_renamed_headers(spark, renamed_dir)

    assert lines(
        matches_df, "workbook_id", "header", "suggested_header", "tab_would_load"
    ) == [
        "1 | Title of Job | job_title | True",
        "1 | User Contry | user_country | True",
        "2 | Land | user_country | True",
        "2 | Stufe | user_type_id | True",
        "3 | Id | ID | True",
        "4 | Staff No | ID | True",
    ]


def test_only_confident_matches_are_loaded(spark, renamed_dir):
    log_df = load_repaired_workbooks(spark, renamed_dir).filter(
        "tab = 'Users' AND workbook_id <= 10"
    )

    assert lines(log_df, "workbook_id", "status", "rows_loaded") == [
        "1 | loaded | 3",
        "10 | loaded | 3",
        "2 | missing_column | 0",
        "3 | loaded | 3",
        "4 | no_header | 0",
        "5 | missing_column | 0",
    ]


def test_matching_precision_and_recall_on_corrupted_headers(spark, samples, tmp_path):
    data_dir, random = samples["medium"], Random(3)
    valid_headers_sql = """-- uses: sheet_column_names sheet_header_regions header_status declared_columns
        SELECT workbook_id, tab, header_row, col_no, column_name
        FROM sheet_column_names
        JOIN sheet_header_regions USING (workbook_id, tab)
        JOIN header_status USING (workbook_id, tab)
        JOIN declared_columns USING (tab, column_name)
        WHERE status = 'loaded'
    """
    header_cells = sorted(
        row_multiset(run_sql(data_dir, with_dependencies(valid_headers_sql)))
    )
    ground_truth = {
        cell[:4]: cell[4]
        for cell in random.sample(header_cells, len(header_cells) // 10)
    }

    def corrupt_header(name: str) -> str:
        words = name.split("_")
        return " ".join(
            random.choice(
                [
                    ["new", *words],
                    [*words[::-1], "2025"],
                    [*(word[:4] for word in words), "z"],
                ]
            )
        )

    cells = row_multiset(run_sql(data_dir, "SELECT * FROM sheet_cells"))
    cells = [
        (
            (*cell[:4], corrupt_header(ground_truth[cell[:4]]))
            if cell[:4] in ground_truth
            else cell
        )
        for cell in cells
    ]
    matches_df = match_renamed_headers(spark, write_tables(tmp_path, {CELLS: cells}))

    suggested = set(
        row_multiset(
            matches_df.select("workbook_id", "tab", "col_no", "suggested_column")
        )
    )
    true_positives = suggested & {
        (workbook_id, tab, col_no, name)
        for (workbook_id, tab, _, col_no), name in ground_truth.items()
    }
    assert len(true_positives) >= 0.95 * len(suggested)
    assert len(true_positives) >= 0.9 * len(ground_truth)


def test_header_repair_searches_entire_tab_and_never_matches_across_order_types(
    spark, tmp_path
):
    forms = [form(n, "45292", "Monthly", type_1=(10, 80 + n, 120)) for n in range(5)]
    users = [[str(n), "BR", "tester", "2", "Tester"] for n in range(1, 4)]
    cells = [
        *grid(1, "Users", [HEADER, *users]),
        *grid(2, "Users", [HEADER, *users], top=150),
        *grid(3, "Users", [[*HEADER[:-1], "Job Titel"], *users], left=25),
        *order_form_cells(1, forms),
        *order_form_cells(2, forms, type_1_rate="Type 3 Rate"),
        *order_form_cells(3, forms, type_1_rate="Type 1 Rates"),
    ]
    log_df = load_repaired_workbooks(spark, write_tables(tmp_path, {CELLS: cells}))
    assert lines(log_df.filter("rows_loaded = 0"), "workbook_id", "tab", "status") == [
        "2 | Order Form | missing_column"
    ]


def test_strict_load_fails_before_overwriting_unless_header_search_is_widened(
    spark, warehouse
):
    load_tabs(
        make_dataframe(spark, CELLS, grid(1, "Offices", [["City"], ["Oslo"]])),
        warehouse,
        [OFFICES],
    )
    files_before = stored_files(warehouse, "")
    offset_cells_df = make_dataframe(
        spark, CELLS, grid(1, "Offices", [["City"], ["Rome"]], top=150)
    )

    with pytest.raises(RejectedTabsError, match="Offices of workbook 1: no_header"):
        load_tabs(offset_cells_df, warehouse, [OFFICES], strict=True)
    assert stored_files(warehouse, "") == files_before
    result = load_tabs(
        offset_cells_df, warehouse, [replace(OFFICES, header_rows=150)], strict=True
    )
    assert lines(result.tables["offices"]) == ["1 | 151 | Rome"]


def test_matching_handles_empty_input(spark, empty_dir):
    assert match_renamed_headers(spark, empty_dir).isEmpty()


def test_catalog_table_lifecycle(spark, tmp_path, warehouse):
    users = [
        (1, "x" * 1000),
        (1, "x" * 1000),
        (2, "x" * 1001),
        (3, None, "x" * 100 + " "),
    ]
    create_sheet_tables(
        spark, write_tables(tmp_path / "data", {USERS: users}), warehouse.root
    )
    tables = SheetTables.of(warehouse)

    tables.create()
    assert lines(tables.read(USERS_TAB), "id") == ["1", "1"]
    assert lines(spark.read.parquet(warehouse.path("sheets_users_too_long")), "id") == [
        "2",
        "3",
    ]
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        make_dataframe(spark, USERS, [users[2]]).write.insertInto(
            tables.name(USERS_TAB)
        )

    assert lines(roll_back_sheet_tables(spark, warehouse.root), "dropped") == [
        "True",
        "True",
    ]
    assert lines(roll_back_sheet_tables(spark, warehouse.root), "dropped") == [
        "False",
        "False",
    ]
    tables.create()
    assert tables.read(USERS_TAB).isEmpty()


def test_rollback_is_noop_before_tables_exist(spark, warehouse):
    assert lines(roll_back_sheet_tables(spark, warehouse.root), "dropped") == [
        "False",
        "False",
    ]


def test_new_catalog_registers_existing_data_and_preserves_it_on_rollback(
    spark, warehouse
):
    warehouse.save(USERS, make_dataframe(spark, USERS, [(1, "BR")]))
    tables = SheetTables.of(warehouse)

    tables.create()
    assert lines(tables.read(USERS_TAB), "id", "user_country") == ["1 | BR"]
    assert "sheets_users | True | True" in lines(
        roll_back_sheet_tables(spark, warehouse.root)
    )
    assert list(Path(warehouse.root, USERS).glob("*.parquet"))


def test_upsert_users_is_idempotent(spark, awkward_dir, warehouse):
    expected = upsert_users(spark, awkward_dir, warehouse.root).drop("action").toArrow()
    files_before = stored_files(warehouse, MERGED_USERS_TABLE)
    rerun_df = upsert_users(spark, awkward_dir, warehouse.root)

    assert stored_files(warehouse, MERGED_USERS_TABLE) == files_before
    assert set(lines(rerun_df, "action")) == {"kept", "unchanged"}
    assert_same_rows(
        spark.read.parquet(warehouse.path(MERGED_USERS_TABLE)).drop("block"), expected
    )
