"""Stratified sampling of training data, with a sample size independent of corpus size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    create_map,
    lit,
    xxhash64,
)

from hourbook.operators.lineage import materialise
from hourbook.operators.ordering import top_ranked


def sample_per_label(
    df: DataFrame, label_col: str, id_col: str, sample_size: int, max_labels: int
) -> DataFrame:
    """Sample the `sample_size` ids with the lowest hashes per non-null label, returning one row each with its `rank`.

    The sampled ids do not depend on row order or partitioning. Hashes far too high to be selected are filtered out
    before the shuffle, so the task that ranks a label receives about 1.5 times `sample_size` rows.
    """
    hashed = df.filter(col(label_col).isNotNull()).withColumn("draw", xxhash64(id_col))
    counts = (
        hashed.groupBy(label_col)
        .agg(approx_count_distinct("draw"))
        .take(max_labels + 1)
    )
    if len(counts) > max_labels:
        raise ValueError(f"The column {label_col} has more than {max_labels} values.")
    fraction = lit(1.0)
    if fractions := {
        label: (1.5 * sample_size + 50) / count
        for label, count in counts
        if count > sample_size
    }:
        fraction_map = create_map(
            *(lit(part) for entry in fractions.items() for part in entry)
        )
        fraction = coalesce(fraction_map[col(label_col)], fraction)
    candidates = hashed.filter(
        col("draw") / 2.0**64 + 0.5 <= fraction
    ).dropDuplicates([label_col, "draw"])
    return materialise(top_ranked(candidates, [label_col], ["draw"], sample_size))
