"""Catalog tables that expose sheet data to SQL users and enforce text length limits."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, length, lit, struct

from hourbook.jobs import job
from hourbook.sheets.layout import TABS, Tab
from hourbook.sources.tables import read_table
from hourbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class SheetTables:
    """Manages the tabs' target tables in a catalog database located in the warehouse directory."""

    warehouse: Warehouse
    database: str
    tabs: Sequence[Tab] = TABS

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        database: str | None = None,
        tabs: Sequence[Tab] = TABS,
    ) -> Self:
        """Create an instance. `database` defaults to a name derived from a hash of the warehouse path."""
        digest = hashlib.sha256(warehouse.path("").encode()).hexdigest()
        return cls(warehouse, database or f"hourbook_{digest[:12]}", tabs)

    def name(self, tab: Tab) -> str:
        """Return the qualified name of a tab's table, quoted for SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(tab.table)}"

    def create(self) -> None:
        """Create any missing tables, preserving existing data. An existing directory becomes an external table."""
        sql = self.warehouse.spark.sql
        root_path = _quote_literal(self.warehouse.path(""))
        sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {root_path}"
        )
        for tab in self.tabs:
            types = {
                column.name: column.dataType.simpleString() for column in tab.schema
            }
            types |= {
                name: f"varchar({limit})" for name, limit in tab.text_limits.items()
            }
            columns_ddl = ", ".join(
                f"{_quote_identifier(name)} {data_type}"
                for name, data_type in types.items()
            )
            table_path = _quote_literal(self.warehouse.path(tab.table))
            location_clause = (
                f"LOCATION {table_path}" if self.warehouse.exists(tab.table) else ""
            )
            sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(tab)} ({columns_ddl}) USING parquet {location_clause}"
            )

    def roll_back(self) -> None:
        """Drop the tables if they exist. Data files of external or unregistered tables are not deleted."""
        for tab in reversed(self.tabs):
            self.warehouse.spark.sql(f"DROP TABLE IF EXISTS {self.name(tab)}")
            if self.warehouse.exists(tab.table):
                logger.warning(
                    "The files of %s remain, and its rows come back if it is created again.",
                    tab.table,
                )

    def refresh(self) -> None:
        """Refresh cached table metadata after the loader writes new files."""
        for tab in self.tabs:
            self.warehouse.spark.catalog.refreshTable(self.name(tab))

    def read(self, tab: Tab) -> DataFrame:
        """Read a tab's table from the catalog."""
        return self.warehouse.spark.table(self.name(tab))

    def fill(self, tab: Tab, df: DataFrame) -> None:
        """Overwrite a tab's table, quarantining rows that exceed a text length limit in `<table>_too_long`."""
        is_too_long = lit(False)
        for name, limit in tab.text_limits.items():
            is_too_long |= col(name).isNotNull() & (length(name) > limit)
        self.warehouse.save(f"{tab.table}_too_long", df.filter(is_too_long))
        df.filter(~is_too_long).select(*tab.schema.names).write.insertInto(
            self.name(tab), overwrite=True
        )

    def describe(self, tab: Tab) -> DataFrame:
        """Return one row per table column with its position, length limit, row count and non-null count."""
        table_df = self.read(tab)
        column_stats = [
            struct(
                lit(tab.table).alias("table_name"),
                lit(name).alias("column_name"),
                lit(position).alias("position"),
                lit(tab.text_limits.get(name)).cast("int").alias("max_length"),
                count("*").alias("row_count"),
                count(name).alias("filled_count"),
            )
            for position, name in enumerate(table_df.columns, start=1)
        ]
        return table_df.agg(array(*column_stats).alias("columns")).select(
            inline("columns")
        )


@job
def create_sheet_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the users and order forms tables in the catalog and populate them from the data directory.

    Existing tables are not recreated. Rows that exceed a column's text length limit are quarantined in
    `<table>_too_long`. Returns one row per table column with its length limit and non-null count.
    """
    tables = SheetTables.of(Warehouse.open(spark, warehouse_dir), database)
    tables.create()
    for tab in tables.tabs:
        tables.fill(tab, read_table(spark, data_dir, tab.table))
    return reduce(
        lambda acc, df: acc.unionByName(df), map(tables.describe, tables.tabs)
    )


@job
def roll_back_sheet_tables(
    spark: SparkSession, warehouse_dir: str, database: str | None = None
) -> DataFrame:
    """Roll back `create_sheet_tables` by dropping both tables from the catalog.

    Tables missing from the catalog are ignored. Returns one row per table with `dropped` and `files_remain` flags.
    Data files remain if the table was created by an earlier session without a metastore.
    """
    tables = SheetTables.of(Warehouse.open(spark, warehouse_dir), database)
    table_existed = {
        tab.table: spark.catalog.tableExists(tables.name(tab)) for tab in tables.tabs
    }
    tables.roll_back()
    results = [
        (name, dropped, tables.warehouse.exists(name))
        for name, dropped in table_existed.items()
    ]
    return spark.createDataFrame(
        results, "table_name string, dropped boolean, files_remain boolean"
    )
