"""Readers for source tables, each stored in the data directory as a Parquet file or directory `<name>.parquet`."""

from copy import copy
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hourbook.sources import schemas

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a source table's existing and new files, at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.schema(schemas.SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def _lazy_table(name: str) -> cached_property[DataFrame]:
    return cached_property(
        lambda sources: read_table(sources.spark, sources.data_dir, name)
    )


class Sources:
    """The billing source tables in a data directory. Tables are loaded lazily, so unused ones need not exist."""

    tasks = _lazy_table(schemas.TASKS)
    accounts = _lazy_table(schemas.ACCOUNTS)
    projects = _lazy_table(schemas.PROJECTS)
    task_types = _lazy_table(schemas.TASK_TYPES)
    categories = _lazy_table(schemas.CATEGORIES)
    runs = _lazy_table(schemas.RUNS)
    responses = _lazy_table(schemas.RESPONSES)
    devices = _lazy_table(schemas.DEVICES)
    teams = _lazy_table(schemas.TEAMS)
    users = _lazy_table(schemas.USERS)
    order_forms = _lazy_table(schemas.ORDER_FORMS)

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def using(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given tables overridden, e.g. `using(tasks=stream)`."""
        if unknown := [
            name
            for name in overrides
            if not isinstance(getattr(Sources, name, None), cached_property)
        ]:
            raise TypeError(f"There is no source table called {', '.join(unknown)}.")
        sources = copy(self)
        vars(sources).update(overrides)
        return sources
