"""Partitioned tables updated incrementally with dynamic partition overwrite."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod
from pyspark.sql.types import StructType

from hourbook.operators.joins import look_up
from hourbook.sources.warehouse import Warehouse

# The directory name Spark uses for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def id_block(id_column: str, block_size: int, num_blocks: int = 1024) -> Column:
    """Map ranges of consecutive IDs to partition numbers so that new rows touch few partitions."""
    return pmod(floor(col(id_column) / block_size), lit(num_blocks)).cast("int")


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by `column`, where updates rewrite only the affected partitions.

    `column` must have low cardinality, such as a month or an `id_block`, because its values are collected to the
    driver. Each file is sorted by `sorted_by` to enable data skipping for filters on those columns.
    """

    warehouse: Warehouse
    name: str
    schema: StructType
    column: str
    sorted_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self.warehouse.read(self.name, self.schema)

    def partitions_of(self, df: DataFrame) -> set:
        """Return the distinct partition values in `df`."""
        return {row[0] for row in df.select(self.column).distinct().collect()}

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions, using partition pruning to skip the rest."""
        data_type = self.schema[self.column].dataType
        values = [
            lit(str(value)).cast(data_type) for value in partitions if value is not None
        ]
        partition_filter = col(self.column).isin(values)
        if None in partitions:
            partition_filter |= col(self.column).isNull()
        return self.read().filter(partition_filter)

    def fill_once(self, df: DataFrame) -> bool:
        """Perform the initial load unless an earlier run already has. Return True if `df` was written."""
        marker_name = f"{self.name}/_FILLED"
        if self.warehouse.read_note(marker_name):
            return False
        self.overwrite_partitions(df)
        self.warehouse.write_note(marker_name, {"filled": True})
        return True

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        rebalanced = df.select(*self.schema.names).hint("rebalance", self.column)
        writer = rebalanced.sortWithinPartitions(self.column, *self.sorted_by).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.warehouse.path(self.name), mode="overwrite", partitionBy=self.column
        )

    def merge(self, df: DataFrame, replacing: DataFrame) -> None:
        """Delete existing rows that match `replacing` on all of its columns, then insert `df`.

        `replacing` must include the partition column and match every row of `df`, which makes the merge idempotent.
        """
        if self.fill_once(df):
            return
        self.recover()
        affected = self.partitions_of(replacing)
        if not affected:
            return
        unchanged = look_up(
            self.read_partitions(affected),
            replacing,
            replacing.columns,
            "left_anti",
            match_nulls=True,
        )
        staged = self.warehouse.save(
            self._staged, unchanged.unionByName(df.select(*self.schema.names))
        )
        emptied = [
            _NULL_PARTITION if value is None else str(value)
            for value in affected - self.partitions_of(staged)
        ]
        self.warehouse.write_note(self._pending, {"emptied": emptied})
        self.recover()

    def recover(self) -> None:
        """Publish a staged merge that is pending or only partially applied.

        Spark replaces partitions one at a time. The table is not modified until all of them are staged and a pending
        marker is written, so recovery after a crash yields either the old table or the new one.
        """
        if pending := self.warehouse.read_note(self._pending):
            staged = self.warehouse.read(self._staged, self.schema)
            self.overwrite_partitions(staged)
            for value in pending["emptied"]:
                self.warehouse.save(
                    f"{self.name}/{self.column}={value}",
                    staged.drop(self.column).limit(0),
                )
            self.warehouse.write_note(self._pending, None)

    @property
    def _staged(self) -> str:
        return f"staged/{self.name}"

    @property
    def _pending(self) -> str:
        return f"{self.name}/_MERGE_PENDING"
