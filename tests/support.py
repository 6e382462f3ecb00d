"""Test helpers for building small tables and comparing results with reference SQL or with each other."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from hourbook.sources import schemas
from hourbook.sources.partitioned import PartitionedTable
from hourbook.sources.warehouse import Warehouse

_PARSERS = {
    schemas.DAY: date.fromisoformat,
    schemas.TIME: datetime.fromisoformat,
    schemas.DECIMAL: Decimal,
}


def arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build a source table from dicts or tuples. Missing columns are null; dates and decimals may be strings."""
    schema = schemas.SCHEMAS[name]

    def parse_value(column: str, value):
        parse = _PARSERS.get(schema[column].dataType)
        return parse(str(value)) if parse and value is not None else value

    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    records = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in row_dicts
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a source table with `arrow_table` and return it as a Spark DataFrame."""
    return spark.createDataFrame(arrow_table(name, rows), schemas.SCHEMAS[name])


def write_tables(
    output_dir: Path, tables: Mapping[str, Iterable], added_to: str | None = None
) -> str:
    """Write all source tables as Parquet, prepending the rows from the `added_to` data directory if given."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.SCHEMAS:
        table = arrow_table(name, tables.get(name, []))
        if added_to:
            table = pa.concat_tables(
                [
                    pq.read_table(f"{added_to}/{name}.parquet", schema=table.schema),
                    table,
                ]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def grid(
    workbook_id: int,
    tab: str,
    rows: Sequence[Sequence[str | None]],
    top: int = 1,
    left: int = 1,
) -> list:
    """Convert rows to cell records starting at row `top` and column `left`, skipping None values."""
    return [
        (workbook_id, tab, row_no, col_no, value)
        for row_no, row in enumerate(rows, top)
        for col_no, value in enumerate(row, left)
        if value is not None
    ]


def run_sql(data_dir: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in `data_dir` and any named `extra_tables`."""
    with duckdb.connect() as conn:
        for name in schemas.SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in extra_tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(statement))


def query_single_row(data_dir: str, statement: str, **extra_tables: pa.Table) -> dict:
    """Run a SQL statement that must produce exactly one row and return that row as a dict."""
    (row,) = run_sql(data_dir, statement, **extra_tables).to_pylist()
    return row


def _normalise_value(value):
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def row_multiset(table: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, keyed by a tuple of its normalised values."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(
        zip(*(map(_normalise_value, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables contain the same rows, including duplicates, in any order."""
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that `result` matches the SQL statement's columns, types and rows. Return the row count."""
    expected = run_sql(data_dir, statement)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.dtypes == [
        (column.name, column.dataType.simpleString()) for column in expected_schema
    ]
    assert_same_rows(result, expected)
    return expected.num_rows


def lines(df: DataFrame, *columns: str) -> list[str]:
    """Format rows as sorted, pipe-delimited strings, with '-' for null, for readable assertions."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        " | ".join("-" if value is None else str(value) for value in row)
        for row in selected_df.collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After `df` has been collected, this is the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def inject_failure(
    target_class: type,
    method_name: str,
    should_fail: Callable[..., bool] = lambda *_: True,
):
    """Return a patch that makes a method raise `Stopped` instead of running when `should_fail(*args)` is true."""
    original = getattr(target_class, method_name)

    def wrapper(*args):
        if should_fail(*args):
            raise Stopped
        return original(*args)

    return patch.object(target_class, method_name, wrapper)


def interrupt_before_write(write_number: int, func: Callable, *args) -> bool:
    """Call `func`, aborting before warehouse write `write_number` (1-based). Return whether it was interrupted."""
    write_counter = count(1)

    def is_target_write(*_) -> bool:
        return next(write_counter) == write_number

    with (
        inject_failure(Warehouse, "save", is_target_write),
        inject_failure(Warehouse, "write_note", is_target_write),
        inject_failure(PartitionedTable, "overwrite_partitions", is_target_write),
    ):
        try:
            func(*args)
        except Stopped:
            return True
    return False


def stored_files(warehouse: Warehouse, name: str) -> list[Path]:
    """List the Parquet files of a table or partition. Spark generates new file names on every rewrite."""
    files = sorted(Path(warehouse.root, name).rglob("*.parquet"))
    assert files
    return files
