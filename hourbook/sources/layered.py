"""Merge-on-read tables that store each change as a delta layer, so write cost scales with the size of the change."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from hourbook.operators.joins import look_up
from hourbook.operators.ranges import build_range_filter
from hourbook.sources.warehouse import Warehouse, empty_dataframe

_LAYERS_TO_COMPACT = 4


class _Manifest(NamedTuple):
    """The last committed batch ID and the IDs of the table's active layers, oldest first."""

    version: int = 0
    batch_id: int = -1
    layers: Sequence[int] = ()


@dataclass(frozen=True)
class LayeredTable:
    """A table stored as Parquet layers sorted by `keys`, with a manifest listing the active layers.

    With `replacing`, a layer's rows supersede older rows with the same key (upsert); otherwise they are appended.
    Commits are atomic: a layer is visible only once a manifest lists it, and writes alternate between two manifest
    files, so a crash leaves either the old or the new state. Similarly sized layers are compacted, which keeps the
    layer count and write amplification logarithmic. Unreferenced directories are overwritten by later layers.
    """

    warehouse: Warehouse
    name: str
    schema: StructType
    keys: Sequence[str] = ()
    replacing: bool = False

    @classmethod
    def first_holding(
        cls,
        initial_df: DataFrame,
        warehouse: Warehouse,
        name: str,
        *keys: str,
        replacing: bool = False,
    ) -> Self:
        """Open the table `name`, initialising it with `initial_df` if it does not exist yet."""
        table = cls(warehouse, name, initial_df.schema, keys, replacing)
        if not table._manifest().version:
            table.overwrite(initial_df)
        return table

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the table, pushing an optional filter on the key columns down to every layer."""
        return (
            self._resolved(self._manifest().layers, key_filter)
            .filter(col("_removed").isNull())
            .drop("_removed")
        )

    def read_for(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Read the rows that match `df` on `keys`, a prefix of the table's keys (all of them by default)."""
        keys = keys or self.keys
        if not self._manifest().layers:
            return self.read()
        candidates = self.read(build_range_filter(df, keys[0]))
        return look_up(
            candidates, df.select(*keys).distinct(), keys, "left_semi", match_nulls=True
        )

    def holds(self, batch_id: int) -> bool:
        """Return True if this batch has already been committed."""
        return batch_id <= self._manifest().batch_id

    def overwrite(self, df: DataFrame) -> None:
        """Atomically replace all rows. `df` may be derived from the table itself."""
        self._write(df.select(*self.schema.names), below=())

    def add(
        self, df: DataFrame, batch_id: int, removing: DataFrame | None = None
    ) -> None:
        """Commit a batch idempotently. Existing rows for keys in `removing` are deleted even without replacements."""
        if self.holds(batch_id):
            return
        df = df.select(*self.schema.names)
        layers = self._manifest().layers
        if removing is not None and layers:
            tombstones = removing.select(*self.keys, lit(True).alias("_removed"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._write(df, layers, batch_id)
        self._compact()

    def _compact(self) -> None:
        layers = self._manifest().layers
        sizes = [self.warehouse.size(self._folder(layer)) for layer in layers]
        start = len(layers) - 1
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if len(layers) - start >= _LAYERS_TO_COMPACT:
            self._write(
                self._resolved(layers[start:]) if start else self.read(), layers[:start]
            )

    def _resolved(
        self, layers: Sequence[int], key_filter: Column | str = "true"
    ) -> DataFrame:
        """Merge `layers` and return the rows and tombstones that have not been superseded."""
        schema = StructType(list(self.schema)).add("_removed", "boolean")
        layer_dfs = [
            self.warehouse.read(self._folder(layer), schema)
            .filter(key_filter)
            .withColumn("_level", lit(level))
            for level, layer in enumerate(layers)
        ]
        df = (
            reduce(DataFrame.union, layer_dfs)
            if layer_dfs
            else empty_dataframe(self.warehouse.spark, schema)
        )
        if self.replacing and len(layer_dfs) > 1:
            max_levels = (
                reduce(DataFrame.union, layer_dfs[1:])
                .groupBy(*self.keys)
                .agg(F.max("_level").alias("_top"))
            )
            df = look_up(df, max_levels, self.keys, match_nulls=True).filter(
                col("_level") == zeroifnull("_top")
            )
        return df.select(*schema.names)

    def _write(self, df: DataFrame, below: Sequence[int], batch_id: int = -1) -> None:
        previous = self._manifest()
        layer = next(
            layer_id for layer_id in count() if layer_id not in previous.layers
        )
        if self.keys:
            # The row hash acts as a salt so that a skewed key can be split across tasks.
            df = df.orderBy(*self.keys, F.hash(*self.schema.names))
        self.warehouse.save(self._folder(layer), df)
        manifest = _Manifest(
            previous.version + 1, max(batch_id, previous.batch_id), [*below, layer]
        )
        self.warehouse.write_note(
            f"{self.name}/_manifest_{manifest.version % 2}", manifest._asdict()
        )

    def _manifest(self) -> _Manifest:
        return max(
            _Manifest(**self.warehouse.read_note(f"{self.name}/_manifest_{slot}") or {})
            for slot in (0, 1)
        )

    def _folder(self, layer: int) -> str:
        return f"{self.name}/layer_{layer}"
