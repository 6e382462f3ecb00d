"""All-pairs set similarity join, based on Xiao, Wang, Lin and Yu, "Efficient similarity joins" (2008).

Uses prefix filtering: with members sorted by ascending frequency, similar sets must share a member in their prefixes,
where enough members remain to reach the threshold. Sets are joined only on those prefixes, so very frequent members
sort last and do not inflate the number of candidate pairs. No set is ever collected into a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, least

from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.operators.ordering import with_rank

_PAIR = ["smaller", "larger", "size", "larger_size"]


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """True if two sets of these sizes sharing `overlap` members have a Jaccard similarity of at least `min_percent`."""
    return overlap * 100 >= (size + other_size - overlap) * min_percent


def _prefix_members(
    memberships: DataFrame, min_percent: int, min_size: int
) -> DataFrame:
    """Return each set's prefix members that also occur in another set, with the count `remaining` from each one on."""
    size = col("size")
    remaining = col("remaining")
    sizes = (
        memberships.groupBy("set_id")
        .agg(count("*").alias("size"))
        .filter(size >= min_size)
    )
    frequencies = memberships.groupBy("member").agg(count("*").alias("sets"))
    enriched = look_up(
        look_up(memberships, sizes, "set_id", "inner"), frequencies, "member", "inner"
    )
    return (
        with_rank(enriched, ["set_id"], ["sets", "member"])
        .withColumn("remaining", size - col("rank") + 1)
        .filter(
            (col("sets") > 1)
            & _meets_jaccard_threshold(remaining, size, remaining, min_percent)
        )
        .select("member", "set_id", size, remaining)
    )


def _candidate_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return the pairs that share a prefix member and would meet the threshold if all later members matched."""
    size = col("size")
    remaining = col("remaining")
    larger_size = col("larger_size")
    smaller = prefixes.filter(
        _meets_jaccard_threshold(remaining, size, size, min_percent)
    ).withColumnRenamed("set_id", "smaller")
    larger = prefixes.withColumnsRenamed(
        {"set_id": "larger", "size": "larger_size", "remaining": "larger_remaining"}
    )
    return (
        smaller.join(larger, "member")
        .filter(
            (size < larger_size)
            | ((size == larger_size) & (col("smaller") < col("larger")))
        )
        .filter(
            _meets_jaccard_threshold(
                least(remaining, "larger_remaining"), size, larger_size, min_percent
            )
        )
        .select(*_PAIR)
        .distinct()
    )


def similar_sets(
    memberships: DataFrame, min_percent: int, least_size: int = 1
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least `min_percent`, from rows of `set_id` and `member`.

    Returns `smaller` and `larger` set ids, the number of `shared` members and the `similarity`, all exact.
    """
    memberships = materialise(memberships.select("set_id", "member").distinct())
    prefixes = materialise(_prefix_members(memberships, min_percent, least_size))
    size = col("size")
    larger_size = col("larger_size")
    overlap = col("shared")
    return (
        _candidate_pairs(prefixes, min_percent)
        .join(memberships.withColumnRenamed("set_id", "smaller"), "smaller")
        .join(memberships.withColumnRenamed("set_id", "larger"), ["larger", "member"])
        .groupBy(*_PAIR)
        .agg(count("*").alias("shared"))
        .filter(_meets_jaccard_threshold(overlap, size, larger_size, min_percent))
        .select(
            "smaller",
            "larger",
            overlap,
            (overlap / (size + larger_size - overlap)).alias("similarity"),
        )
    )
