"""Fuzzy-match names to higher-weight names at edit distance 1, without pairwise comparison."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    left,
    length,
    levenshtein,
    lit,
    md5,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from hourbook.functions.text import digits_of
from hourbook.operators.joins import look_up, never_broadcast
from hourbook.operators.lineage import materialise

_PATTERN_KEYS = ["position", "form"]


def _sorted_characters(text: Column) -> Column:
    return sort_array(split(text, ""))


def _with_wildcard_patterns(names: DataFrame, swaps: bool) -> DataFrame:
    """Explode each name into hashed patterns with one wildcard, either inserted or replacing a character.

    Two different names are one insertion, deletion or substitution apart if and only if they share a pattern.
    With `swaps`, a wildcard can also match two specific adjacent characters in either order.
    """
    position = col("position")
    width = col("width")
    affixes = [left("name", position), substr("name", position + width + 1)]
    sorted_pair = when(
        width == 2, _sorted_characters(substr("name", position + 1, width))
    )
    return (
        names.withColumn("position", explode(sequence(lit(0), col("length"))))
        .withColumn("width", explode(lit([0, 1, 2] if swaps else [0, 1])))
        .filter(position + width <= col("length"))
        .select(
            "name_id",
            "weight",
            "position",
            xxhash64("model", *affixes, sorted_pair).alias("form"),
        )
    )


def _with_nearby_weights(names: DataFrame) -> DataFrame:
    """Add the min (`lightest`) and max (`heaviest`) weight among names with the same model and a length within 1.

    These bounds prune most names as typo or correction candidates before any wildcard patterns are generated.
    """
    weight_bounds = (
        names.withColumn(
            "length", explode(sequence(col("length") - 1, col("length") + 1))
        )
        .groupBy("model", "length")
        .agg(F.min("weight").alias("lightest"), F.max("weight").alias("heaviest"))
    )
    return look_up(names, weight_bounds, ["model", "length"], "inner")


def _best_per_pattern(patterns: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return the highest-weight name for each pattern as the struct `best`. Better candidates sort first."""
    sort_key = struct((-col("weight")).alias("order"), "name", "weight")
    return (
        patterns.join(name_lookup, "name_id")
        .groupBy(*_PATTERN_KEYS)
        .agg(F.min(sort_key).alias("best"))
    )


def find_spelling_corrections(
    names: DataFrame,
    dominance: int,
    blocking_key: Callable[[Column], Column] = digits_of,
    swaps: bool = False,
) -> DataFrame:
    """Match distinct `name`s with a `weight` to the highest-weight `original` one edit away, and its `original_weight`.

    A correction must have at least `dominance` (greater than 1) times the name's weight and the same `blocking_key`,
    the part of a name in which a difference is not a typo. With `swaps`, transposing adjacent characters also counts
    as one edit. Ties go to the first name in sort order. Names without a correction are omitted.
    """
    features = {
        "model": blocking_key(col("name")),
        "length": length("name"),
        "name_id": unhex(md5("name")),
    }
    names = materialise(_with_nearby_weights(materialise(names.withColumns(features))))
    typos = _with_wildcard_patterns(
        names.filter(col("weight") * dominance <= col("heaviest")), swaps
    )
    corrections = _with_wildcard_patterns(
        names.filter(col("weight") >= col("lightest") * dominance), swaps
    )

    # The number of patterns grows with a name's length, so its text is joined back only to the patterns that match.
    name_lookup = names.select("name_id", "name")
    matches = look_up(
        corrections,
        never_broadcast(typos.select(*_PATTERN_KEYS).distinct()),
        _PATTERN_KEYS,
        "left_semi",
    )
    return (
        look_up(
            typos,
            never_broadcast(_best_per_pattern(matches, name_lookup)),
            _PATTERN_KEYS,
            "inner",
        )
        .filter(col("best.weight") >= col("weight") * dominance)
        .join(name_lookup, "name_id")
        .filter(levenshtein("name", "best.name", 2 if swaps else 1) > 0)
        .groupBy("name", "weight")
        .agg(F.min("best").alias("best"))
        .select(
            "name",
            "weight",
            col("best.name").alias("original"),
            col("best.weight").alias("original_weight"),
        )
    )
