"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

_MAX_PARTITIONS = 2**24
_HAS_KEY = "_has_key"


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` to an aggregated `table` in a way that lets Spark split a skewed key across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a shuffle, and a table
    that was just grouped by the join key is not shuffled again. Coalescing to more partitions than it has moves no
    data, but discards its known output partitioning, so Spark plans a new shuffle for the join. A table that Spark
    estimates to be small is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    table = table.coalesce(_MAX_PARTITIONS)
    if not match_nulls:
        return rows.join(table, keys, how)
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def look_up_optional(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str = "id"
) -> DataFrame:
    """Run a left `look_up` on a `key` that is often null, salting the null keys to avoid skew.

    A shuffle sends every null to the same partition. AQE splits that partition only once it is very large, and
    never within a single map task's output. Null keys are therefore salted with `spread_by`, a high-cardinality
    column of the key's type, and flagged so that they match nothing.
    """
    salted = rows.withColumn(_HAS_KEY, col(key).isNotNull()).withColumn(
        key, coalesce(key, spread_by)
    )
    joined = look_up(salted, table.withColumn(_HAS_KEY, lit(True)), [key, _HAS_KEY])
    return joined.withColumn(key, when(col(_HAS_KEY), col(key))).drop(_HAS_KEY)


def never_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that may be far larger than Spark estimates.

    Spark estimates a table's size from its compressed files and does not account for exploded rows.
    """
    return table.hint("merge")
