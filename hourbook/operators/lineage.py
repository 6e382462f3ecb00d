"""Checkpoint intermediate results so that they are computed once and survive executor loss."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hourbook.folders import get_hadoop_fs_and_path, new_shared_path

_clean_up: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def _register_cleanup(spark: SparkSession, folder: str) -> None:
    file_system, path = get_hadoop_fs_and_path(spark, folder)
    if (cleanup_stack := _clean_up.get()) is not None:
        cleanup_stack.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in shared storage, with the same lifetime as the tables written by `materialise`."""
    folder = new_shared_path(spark)
    file_system, path = get_hadoop_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    _register_cleanup(spark, folder)
    return folder


def materialise(df: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Write `df` to a temporary Parquet table in the cluster's shared folder and read it back.

    This truncates the lineage, lets several steps reuse the result, and gives Spark an accurate size for deciding
    whether to broadcast it. The table is deleted when the application or an enclosing `short_lived_tables` block ends.
    The result belongs to the session `read_in`, if one is given.
    """
    spark = df.sparkSession
    folder = new_shared_path(spark)
    # The write fails if the folder exists, so cleanup can never delete pre-existing data.
    df.write.parquet(folder, mode="errorifexists")
    _register_cleanup(spark, folder)
    return (read_in or spark).read.schema(df.schema).parquet(folder)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the tables that `materialise` wrote within the block. Needed for long-running streams."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_clean_up.reset, _clean_up.set(cleanup_stack))
        yield
