"""Incremental maintenance of stored tables from streams.

Approvals can arrive months late and must still be counted, so these streams have no watermark. Additive totals are
incremented by each micro-batch. Results that late data can invalidate are recomputed for the affected keys from a
ledger of all rows received so far. In both cases a batch reads and writes only its own keys, and each batch is applied
to a table exactly once, so a stream can be stopped and resumed at any time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise, short_lived_tables
from hourbook.sources.layered import LayeredTable

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a reader for the table it maintains."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the stored table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new rows every `interval` until the returned query is stopped."""
        return self.writer.trigger(processingTime=interval).start()


def for_each_batch(
    stream: DataFrame,
    table: LayeredTable,
    preprocess: Step,
    write_batch: Callable[[DataFrame, int], None],
) -> LiveTable:
    """Maintain `table` by calling `write_batch` with each non-empty result of `preprocess` and its batch ID.

    The preprocessed rows are materialised first, so a stateful plan runs only once and downstream steps can use
    adaptive query execution, which Spark disables in stateful streams. The checkpoint is stored in the warehouse,
    alongside the table.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_tables():
            rows = materialise(preprocess(batch), read_in=table.warehouse.spark)
            if not rows.isEmpty():
                write_batch(rows, batch_id)

    writer = stream.writeStream.option(
        "checkpointLocation", table.warehouse.path(f"checkpoints/{table.name}")
    )
    return LiveTable(writer.foreachBatch(process_batch), table.read)


def ledger_for(table: LayeredTable, schema: StructType) -> LayeredTable:
    """Return the ledger of input rows from which `table` is derived."""
    return LayeredTable(table.warehouse, f"ledgers/{table.name}", schema, table.keys)


def maintain_totals(
    stream: DataFrame,
    table: LayeredTable,
    preprocess: Step,
    agg_exprs: Sequence[Column],
    expand: Step = lambda df: df,
) -> LiveTable:
    """Maintain running totals by key in `table`. `agg_exprs` must also be able to merge their own partial results.

    `preprocess` aggregates a batch, and `expand` converts those materialised totals to rows with the table's columns.
    """

    def upsert_totals(batch_totals: DataFrame, batch_id: int) -> None:
        rows = expand(batch_totals).select(*table.schema.names)
        table.add(
            table.read_for(rows).union(rows).groupBy(*table.keys).agg(*agg_exprs),
            batch_id,
        )

    return for_each_batch(stream, table, preprocess, upsert_totals)


def maintain_derived_table(
    stream: DataFrame,
    table: LayeredTable,
    preprocess: Step,
    derive: Callable[[DataFrame, DataFrame], DataFrame],
    repeats_count: bool = False,
) -> LiveTable:
    """Maintain `table` as the result of `derive` over all rows received. `derive` must process keys independently.

    `preprocess` converts a batch to ledger rows, which must include the table's keys. Rows already in the ledger are
    skipped unless `repeats_count` is set. `derive` receives all rows for the affected keys, then only the new rows.
    """

    def recompute_affected_keys(rows: DataFrame, batch_id: int) -> None:
        ledger = ledger_for(table, rows.schema)
        history = ledger.read_for(rows)
        if batch_id > 0 and not repeats_count:
            rows = materialise(rows.subtract(history))
            history = look_up(
                history,
                rows.select(*table.keys).distinct(),
                table.keys,
                "left_semi",
                match_nulls=True,
            )
        if not rows.isEmpty():
            # Write the ledger last so that a retried batch still reads its previous state.
            affected_keys = rows.select(*table.keys).distinct()
            table.add(
                derive(history.union(rows), rows), batch_id, removing=affected_keys
            )
            ledger.add(rows, batch_id)

    return for_each_batch(stream, table, preprocess, recompute_affected_keys)
