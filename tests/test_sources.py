"""Test loading fetched responses and updating stored tables."""

import json
from itertools import count
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from hourbook.sheets.headers import sheet_header_regions
from hourbook.sources.layered import LayeredTable
from hourbook.sources.partitioned import PartitionedTable
from hourbook.sources.responses import load_fetched_responses, load_responses
from hourbook.sources.tables import Sources
from tests.support import (
    Stopped,
    lines,
    get_physical_plan,
    settings,
    interrupt_before_write,
    inject_failure,
    stored_files,
)

STOCK_SCHEMA = "item int, amount int, shelf int"


def write_responses(responses_dir: Path, *responses: dict) -> str:
    responses_dir.mkdir()
    for i, response in enumerate(responses):
        (responses_dir / f"{i}.json").write_text(json.dumps(response), encoding="utf-8")
    return str(responses_dir)


def test_responses_are_loaded_into_cells_table(spark, tmp_path, warehouse):
    responses_dir = write_responses(
        tmp_path / "responses",
        {
            "workbook_id": 1,
            "tab": "Users",
            "values": [[], ["", "ID", ' "é"\n'], ["007", "", " "]],
        },
        {"workbook_id": 1, "tab": "Users", "first_row": 1001, "values": [[], ["far"]]},
        {
            "workbook_id": 1,
            "tab": "Users",
            "first_row": 9,
            "first_col": 3,
            "values": [["C9", "", "E9"]],
        },
        {"workbook_id": 2, "tab": "Users"},
    )
    cells_df = load_fetched_responses(spark, responses_dir, warehouse.root)

    assert lines(cells_df, "row_no", "col_no", "value") == [
        "1002 | 1 | far",
        "2 | 2 | ID",
        '2 | 3 |  "é"\n',
        "3 | 1 | 007",
        "3 | 3 |  ",
        "9 | 3 | C9",
        "9 | 5 | E9",
    ]
    assert lines(sheet_header_regions(spark, warehouse.root).dropna()) == [
        "1 | Users | 2 | 2 | 3"
    ]


def test_late_responses_are_loaded_on_retry(tmp_path, warehouse):
    responses_dir = tmp_path / "responses"
    retry_delays = []

    def fake_sleep(seconds: float) -> None:
        retry_delays.append(seconds)
        write_responses(
            responses_dir, {"workbook_id": 1, "tab": "Users", "values": [["ID"]]}
        )

    assert load_responses(str(responses_dir), warehouse, sleep=fake_sleep).count() == 1
    assert retry_delays == [1]


def test_malformed_response_fails_after_three_attempts_and_preserves_existing_cells(
    spark, tmp_path, warehouse
):
    responses_dir = write_responses(
        tmp_path / "responses", {"workbook_id": 1, "tab": "Users", "values": [["ID"]]}
    )
    retry_delays = []
    load_responses(responses_dir, warehouse)
    # Simulate a truncated response.
    Path(responses_dir, "broken.json").write_text(
        '{"workbook_id": 2, "values": [["ID"', encoding="utf-8"
    )

    with pytest.raises((PySparkException, Py4JJavaError)):
        load_responses(responses_dir, warehouse, sleep=retry_delays.append)
    assert retry_delays == [1, 2]
    assert spark.read.parquet(warehouse.path("sheet_cells.parquet")).count() == 1


@pytest.fixture
def stock(spark, warehouse) -> PartitionedTable:
    table = PartitionedTable(
        warehouse, "stock", StructType.fromDDL(STOCK_SCHEMA), "shelf"
    )
    table.fill_once(
        spark.createDataFrame(
            [(1, 10, 1), (2, 20, 1), (None, 30, 1), (4, 40, 2), (5, 50, None)],
            STOCK_SCHEMA,
        )
    )
    return table


def test_initial_load_runs_only_once(spark, stock):
    assert not stock.fill_once(spark.createDataFrame([(9, 9, 1)], STOCK_SCHEMA))
    assert stock.read().count() == 5


def test_merge_rewrites_only_affected_partitions(spark, stock):
    unaffected_files = stored_files(stock.warehouse, "stock/shelf=2")
    updates_df = spark.createDataFrame(
        [(1, 11, 1), (None, 31, 1), (5, 51, 3)], STOCK_SCHEMA
    )
    replaced_keys_df = updates_df.union(
        spark.createDataFrame([(5, 50, None)], STOCK_SCHEMA)
    ).drop("amount")

    for _ in range(2):
        stock.merge(updates_df, replaced_keys_df)
        assert lines(stock.read()) == [
            "- | 31 | 1",
            "1 | 11 | 1",
            "2 | 20 | 1",
            "4 | 40 | 2",
            "5 | 51 | 3",
        ]
    assert stored_files(stock.warehouse, "stock/shelf=2") == unaffected_files


def test_merge_interrupted_during_partition_overwrite_loses_no_rows(spark, stock):
    updates_df = spark.createDataFrame([(1, 11, 1)], STOCK_SCHEMA)
    with inject_failure(PartitionedTable, "overwrite_partitions"), pytest.raises(
        Stopped
    ):
        stock.merge(updates_df, updates_df.drop("amount"))
    # Simulate the worst-case failure: the old partition is deleted but its replacement is not yet committed.
    stock.warehouse.save("stock/shelf=1", updates_df.drop("shelf").limit(0))

    stock.recover()
    assert lines(stock.read_partitions([1])) == [
        "- | 30 | 1",
        "1 | 11 | 1",
        "2 | 20 | 1",
    ]


def test_merge_that_empties_partition_recovers_from_failure_before_any_write(
    spark, warehouse
):
    old_df, new_df = (
        spark.sql(f"SELECT 1 AS item, 10 AS amount, {shelf} AS shelf")
        for shelf in (1, 2)
    )
    for write_no in count(1):
        table = PartitionedTable(
            warehouse, f"stock_{write_no}", StructType.fromDDL(STOCK_SCHEMA), "shelf"
        )
        table.fill_once(old_df)
        interrupted = interrupt_before_write(
            write_no, table.merge, new_df, old_df.union(new_df)
        )
        table.recover()
        assert lines(table.read()) in (lines(old_df), lines(new_df))
        if not interrupted:
            break
    assert write_no > 4 and lines(table.read()) == lines(new_df)


def test_layered_table_upserts_deletes_and_compacts(spark, warehouse):
    initial_df = spark.range(50_000).selectExpr("nullif(id, 0) AS item", "id AS amount")
    table = LayeredTable.first_holding(
        initial_df, warehouse, "stock", "item", replacing=True
    )
    base_layer_files = stored_files(warehouse, "stock")
    changes = [
        (1, 11),
        (None, 12),
        (2, None),
        (1, 13),
        (3, None),
        (4, 14),
        (3, 15),
        (None, None),
        (4, 16),
    ]
    for batch_id, (item, amount) in enumerate(changes):
        change_df = spark.sql(
            "SELECT CAST(? AS long) AS item, CAST(? AS long) AS amount", [item, amount]
        )
        interrupt_before_write(
            batch_id % 4 + 1,
            table.add,
            change_df.dropna(subset="amount"),
            batch_id,
            change_df,
        )
        table.add(change_df.dropna(subset="amount"), batch_id, removing=change_df)
    table.add(initial_df, batch_id=0)

    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        result_df = table.read_for(initial_df.filter("amount <= 5"))
        assert lines(result_df) == [
            "1 | 13",
            "3 | 15",
            "4 | 16",
            "5 | 5",
        ] and "LessThanOrEqual(item,5)" in get_physical_plan(result_df)
    assert table.read().count() == 49_998
    assert set(base_layer_files) < set(stored_files(warehouse, "stock"))
    assert len(list(Path(warehouse.root, "stock").glob("layer_*"))) <= 7


def test_truncated_metadata_file_is_treated_as_missing(warehouse):
    warehouse.write_note("whole", {"layers": [1, 2]})
    # Simulate a partially written metadata file.
    Path(warehouse.root, "cut").write_text('{"layers": [1,')
    assert [warehouse.read_note(name) for name in ("whole", "cut", "absent")] == [
        {"layers": [1, 2]},
        None,
        None,
    ]


def test_sources_load_tables_lazily(spark, tmp_path):
    accounts_df = spark.range(3)
    sources = Sources(spark, str(tmp_path)).using(accounts=accounts_df)

    assert sources.accounts is accounts_df
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        sources.tasks.count()
    with pytest.raises(TypeError, match="invoices"):
        sources.using(invoices=accounts_df)
