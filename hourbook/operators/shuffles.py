"""Scale the number of shuffle partitions with the input row count to keep partition sizes bounded."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Spark measures these in compressed bytes. Sorting the rows takes several times as much memory.
PARTITION_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

# Sized for the widest rows (tasks joined to all their lookups), which take about 100 bytes each in a shuffle.
ROWS_PER_PARTITION = 150_000


@contextmanager
def shuffles_sized_for(*tables: DataFrame) -> Iterator[None]:
    """Set the shuffle partition count for actions in the block from the total row count of the stored `tables`.

    Adaptive query execution coalesces small partitions and splits skewed ones, but does nothing if all are too large.
    The initial partition count therefore scales with the row count, with the session's own setting as the minimum.
    Unlike `repartition`, this adds no shuffle, and Spark can still broadcast a small table or split a skewed key.

    Values already set by the caller or an enclosing block take precedence. The rest apply to the whole session,
    including other threads, until the block exits.
    """
    conf = tables[0].sparkSession.conf
    settings = {
        name: size
        for name, size in PARTITION_SIZES.items()
        if conf.get(name, None) is None
    }
    if conf.get(INITIAL_PARTITIONS, None) is None:
        row_count = reduce(
            DataFrame.union, (table.select() for table in tables)
        ).count()
        min_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        settings[INITIAL_PARTITIONS] = str(
            max(min_partitions, math.ceil(row_count / ROWS_PER_PARTITION))
        )
    with ExitStack() as cleanup_stack:
        for name, value in settings.items():
            conf.set(name, value)
            cleanup_stack.callback(conf.unset, name)
        yield
