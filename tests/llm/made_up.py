"""Synthetic texts and tables for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er ing on an re ed nd ha at ou sh wh ly".split(),
    "de": "sch ung ein ge ver keit lich ü ä tz pf be ch zu".split(),
    "fr": "eau que ment oi é è ç eux ier aux elle tre vi pa".split(),
    "ru": "ов ст ни ра ко то на ли ен по го ще жи вы".split(),
}

# Whitespace variants, non-ASCII characters, and texts too short for an n-gram.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c d",
    "no\u00a0break\u2003wide\x1cseparator\x85next",
    "É é İ ß 😀 漢字 \x00 end",
    "line\r\nline\r\nline\n\n \nline",
    "12 34 #$% <&> |*|",
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`, coalesced to three partitions. Missing trailing values are null."""
    spark_schema = StructType.fromDDL(schema)
    arrow = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow, spark_schema).coalesce(3)


def generate_prose(
    rng: random.Random,
    n_words: int,
    syllables: Sequence[str] = SYLLABLES["en"],
    per_line: int = 40,
) -> str:
    """Generate sentences of random words."""
    text = ""
    for i in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        text += word.capitalize() if i % 8 == 0 else word + "." if i % 8 == 7 else word
        text += "\n" if i % per_line == per_line - 1 else " "
    return text.rstrip()
