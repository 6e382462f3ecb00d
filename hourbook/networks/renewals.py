"""Renewal chains: consecutive order forms with no gap between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, struct, when

from hourbook.billing.orders import form_terms
from hourbook.jobs import job
from hourbook.operators.graphs import connected_components
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.sources.schemas import ORDER_FORMS
from hourbook.sources.tables import read_table


def _with_handovers(terms: DataFrame) -> DataFrame:
    """Add `source` and `target`: the handovers at a form's start and end, or null where there is none.

    A handover is an (account, day) pair where one form starts and another ended the previous day.
    """
    boundary_dates = {"source": col("start_date"), "target": date_add("end_date", 1)}
    starts, ends = (
        terms.select("account_id", day.alias("day")).distinct()
        for day in boundary_dates.values()
    )
    handovers = starts.join(ends, ["account_id", "day"])
    for col_name, day in boundary_dates.items():
        nodes = handovers.withColumn(col_name, struct("account_id", "day"))
        terms = look_up(
            terms.withColumn("day", day), nodes, ["account_id", "day"]
        ).drop("day")
    return terms


def chain_forms(forms: DataFrame) -> DataFrame:
    """Assign each form to a chain of consecutive forms, identified by the chain's minimum form id.

    Many forms can end and start on the same day, so they are not linked pairwise. Instead, handovers are the graph's
    nodes and each form is an edge between its start and end handovers. A form with neither is a singleton chain.
    """
    edges = materialise(
        _with_handovers(form_terms(forms)).withColumn(
            "node", coalesce("source", "target")
        )
    )
    component = coalesce("component", "node")
    singleton_id = when(component.isNull(), col("order_form_id"))
    chain_key = struct(
        "account_id", component.alias("component"), singleton_id.alias("own_id")
    )
    members = materialise(
        look_up(edges, connected_components(edges), "node").withColumn(
            "chain", chain_key
        )
    )
    chains = members.groupBy("chain").agg(
        F.min("order_form_id").alias("chain_id"),
        count("*").alias("chain_forms"),
        F.min("start_date").alias("chain_start"),
        F.max("end_date").alias("chain_end"),
    )
    return look_up(
        members.select("chain", "account_id", "order_form_id"), chains, "chain"
    ).drop("chain")


@job
def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each account's consecutive order forms into chains that represent periods of continuous coverage.

    Two forms are linked if one starts the day after the other ends. Returns one row per form, with the id, size,
    start date and end date of its chain.
    """
    return chain_forms(read_table(spark, data_dir, ORDER_FORMS))
