"""The warehouse directory of Parquet tables written by jobs."""

import json
import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hourbook.folders import get_hadoop_fs_and_path, new_shared_path
from hourbook.operators.together import run_concurrently

logger = logging.getLogger(__name__)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


@dataclass(frozen=True)
class Warehouse:
    """A store of named tables, each in a subdirectory of `root`. Nothing else under `root` is modified."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Open the warehouse at `root`, defaulting to a new, empty one in the cluster's shared directory."""
        return cls(spark, root.rstrip("/") if root else new_shared_path(spark))

    def path(self, name: str) -> str:
        """Return a table's fully qualified path, including the file system scheme."""
        file_system, path = self._locate(name)
        return file_system.makeQualified(path).toString()

    def exists(self, name: str) -> bool:
        """Return True if a file or directory exists under this name."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        if not self.exists(name):
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the saved table."""
        path = self.path(name)
        df.write.parquet(path, mode="overwrite")
        logger.info("Stored %s", path)
        return self.read(name, df.schema)

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save several tables concurrently. None of the DataFrames may read from another's target table."""
        writes = [partial(self.save, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def size(self, name: str) -> int:
        """Return a table's size in bytes."""
        file_system, path = self._locate(name)
        return file_system.getContentSummary(path).getLength()

    def write_note(self, name: str, metadata: dict | None) -> None:
        """Write a small JSON metadata file for later runs. Pass None to clear it."""
        file_system, path = self._locate(name)
        with closing(file_system.create(path)) as file:
            file.writeBytes(json.dumps(metadata))

    def read_note(self, name: str) -> dict | None:
        """Read a JSON metadata file. Return None if it is missing, cleared or only partially written."""
        file_system, path = self._locate(name)
        if not file_system.exists(path):
            return None
        with closing(file_system.open(path)) as file:
            content = bytes(file.readAllBytes())
        return json.loads(content) if content.endswith(b"}") else None

    def _locate(self, name: str) -> tuple[JavaObject, JavaObject]:
        return get_hadoop_fs_and_path(self.spark, f"{self.root}/{name}")
