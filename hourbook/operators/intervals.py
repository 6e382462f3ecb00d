"""Find overlapping intervals without a full pairwise comparison within each group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_set,
    explode,
    length,
    sequence,
    struct,
)

from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise

# Cell width grows by a factor of eight at each grid level.
_BITS_PER_GRID = 3


def _grid_cell(position: Column) -> Column:
    return call_function("shiftright", position, col("grid"))


def overlapping_pairs(intervals: DataFrame, key: str) -> DataFrame:
    """Return each pair of overlapping intervals with the same `key` once, as the structs `earlier` and `later`.

    Rows need a unique `id` and integer bounds `start` < `end`; the end is exclusive.

    Two intervals overlap when the later one starts inside the earlier. Each interval is indexed in the finest grid
    whose cells are at least as wide as it is, so it covers one or two cells regardless of its length. Each start then
    probes one cell in every grid that its key uses, so only nearby intervals are compared.
    """
    length_bits = length(F.bin(col("end") - col("start")))
    grid = (ceil(length_bits / _BITS_PER_GRID) * _BITS_PER_GRID).cast("int")
    spans = materialise(
        intervals.select(
            key, grid.alias("grid"), struct(*intervals.columns).alias("span")
        )
    )

    cells = sequence(_grid_cell(col("span.start")), _grid_cell(col("span.end") - 1))
    indexed = spans.select(
        key, "grid", explode(cells).alias("cell"), col("span").alias("earlier")
    )
    grids_by_key = spans.groupBy(key).agg(collect_set("grid").alias("grids"))
    probes = (
        look_up(spans, grids_by_key, key, "inner")
        .select(key, explode("grids").alias("grid"), col("span").alias("later"))
        .withColumn("cell", _grid_cell(col("later.start")))
    )
    is_ordered = struct("earlier.start", "earlier.id") < struct(
        "later.start", "later.id"
    )
    return (
        indexed.join(probes, [key, "grid", "cell"])
        .filter(is_ordered & (col("later.start") < col("earlier.end")))
        .select(key, "earlier", "later")
    )
