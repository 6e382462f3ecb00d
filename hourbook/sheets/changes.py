"""Change detection and upserts between the current sheets and the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    max_by,
    struct,
    when,
)

from hourbook.jobs import job
from hourbook.operators.lineage import materialise
from hourbook.sheets.layout import ORDER_FORM_TAB, USERS_TAB
from hourbook.sheets.loader import typed_records
from hourbook.sources.partitioned import PartitionedTable, id_block
from hourbook.sources.schemas import CELLS, ORDER_FORMS, USERS
from hourbook.sources.tables import read_table
from hourbook.sources.warehouse import Warehouse

MERGED_USERS_TABLE = "merged_users"
MERGE_ACTIONS_TABLE = "merged_user_actions"
USERS_PER_BLOCK = 1_000_000


def _collapse_versions(
    df: DataFrame, key: str, columns: list[str], side: str
) -> DataFrame:
    """Deduplicate by non-null key, keeping the maximum row as struct `side`. `<side>_varies` flags conflicting rows."""
    row = struct(*columns)
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(row).alias(side), (F.min(row) != F.max(row)).alias(f"{side}_varies"))
    )


def resolve_users(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return one row per user id with its merged values and merge `action`.

    Source rows are deduplicated by id, keeping the row with the highest `workbook_id`, then the highest `row_no`.
    """
    value_columns = [name for name in USERS_TAB.schema.names if name != "id"]
    latest_df = (
        source_df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            max_by(struct(*value_columns), struct("workbook_id", "row_no")).alias("new")
        )
    )
    old, new = col("old"), col("new")
    action = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when((old == new) & ~col("old_varies"), "unchanged")
        .otherwise("updated")
    )
    return (
        _collapse_versions(target_df, "id", value_columns, "old")
        .join(latest_df, "id", "full")
        .select(
            "id",
            *(coalesce(new, old)[name].alias(name) for name in value_columns),
            action.alias("action"),
        )
    )


def merge_users(
    warehouse: Warehouse, source_df: DataFrame, seed_df: DataFrame
) -> DataFrame:
    """Upsert `source_df` into the merged users table and return the merge actions.

    The table is initialised from `seed_df` on the first run. Only partitions containing inserted, updated or
    duplicate users are rewritten.
    """
    block = id_block("id", USERS_PER_BLOCK)
    table = PartitionedTable(
        warehouse,
        MERGED_USERS_TABLE,
        seed_df.withColumn("block", block).schema,
        "block",
    )
    table.fill_once(seed_df.filter(col("id").isNotNull()).withColumn("block", block))
    table.recover()
    actions_df = warehouse.save(
        MERGE_ACTIONS_TABLE, resolve_users(table.read(), source_df)
    )
    duplicates_df = table.read().groupBy("id").count().filter(col("count") > 1)
    needs_write = col("action").isin("inserted", "updated") | col("count").isNotNull()
    changed_df = materialise(
        actions_df.join(duplicates_df, "id", "left")
        .filter(needs_write)
        .withColumn("block", block)
    )
    table.merge(changed_df, replacing=changed_df.select("block", "id"))
    return actions_df


def compare_order_forms(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per order form id that was added, removed or changed, or that has conflicting rows."""
    columns = ORDER_FORM_TAB.schema.names
    old, new = col("old"), col("new")

    def name_if_changed(name: str) -> Column:
        return when(
            (col("change") == "changed") & ~old[name].eqNullSafe(new[name]), name
        )

    change_type = (
        when(col("old_varies") | col("new_varies"), "ambiguous")
        .when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    changed_columns = array_compact(array(*map(name_if_changed, columns)))
    return (
        _collapse_versions(old_df, "order_form_id", columns, "old")
        .join(
            _collapse_versions(new_df, "order_form_id", columns, "new"),
            "order_form_id",
            "full",
        )
        .withColumn("change", change_type)
        .filter(col("change").isNotNull())
        .select("order_form_id", "change", changed_columns.alias("changed_columns"))
    )


@job
def upsert_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the Users tabs into `merged_users`, a copy of the users table deduplicated by id.

    A sheet row replaces all stored rows with the same id, and users absent from the sheets are retained. Returns
    each user's merged values and action: 'inserted', 'updated', 'unchanged' or 'kept'. Rows with a null id are
    dropped.
    """
    source_df = typed_records(read_table(spark, data_dir, CELLS), USERS_TAB)
    return merge_users(
        Warehouse.open(spark, warehouse_dir),
        source_df,
        read_table(spark, data_dir, USERS),
    )


@job
def order_form_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order forms that differ between the stored table and the current sheets.

    Returns one row per form id that was 'added', 'removed' or 'changed'. Changed forms include the names of the
    columns that differ. An id with conflicting rows on either side is 'ambiguous'. A form whose row no longer loads
    counts as removed.
    """
    current_df = typed_records(read_table(spark, data_dir, CELLS), ORDER_FORM_TAB)
    return compare_order_forms(read_table(spark, data_dir, ORDER_FORMS), current_df)
