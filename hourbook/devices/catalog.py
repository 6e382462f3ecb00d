"""Entity resolution of free-text device descriptions to canonical device names."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from hourbook.functions.text import ascii_lower
from hourbook.jobs import job
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.operators.spelling import find_spelling_corrections
from hourbook.sources.schemas import DEVICES
from hourbook.sources.tables import read_table
from hourbook.sources.warehouse import Warehouse

CATALOG_TABLE = "device_catalog"
ALIASES_TABLE = "device_aliases"

# A name is treated as a typo only if its correction is at least this many times as frequent.
MIN_FREQUENCY_RATIO = 10

# Annotations that testers add to device names.
ANNOTATION_PATTERNS = (
    r"[(\[（][^)\]）]*[)\]）]?",  # a remark in brackets
    r"#\S*",  # an inventory tag
    r"(?:[,;](?![0-9])|\s[-–—]\s).*",  # a remark after a comma or a dash
)
# A bracketed year or generation, which is kept as part of the name.
EDITION_PATTERN = r"[(\[（] *((?:19|20)[0-9]{2}|[0-9]+(?:st|nd|rd|th) gen(?:eration)?|gen ?[0-9]+) *[)\]）]"
# Words that identify a model variant after a model number. Any other word starts a remark.
MODEL_WORDS = (
    "air",
    "edge",
    "flip",
    "fold",
    "lite",
    "max",
    "mini",
    "neo",
    "note",
    "plus",
    "pro",
    "ultra",
)


def find_spelling_variants(devices: DataFrame) -> DataFrame:
    """Find names one edit away from a name at least ten times as frequent, which is returned as `original`."""
    normalised_name = trim(regexp_replace(ascii_lower(col("description")), " +", " "))
    name_counts = (
        devices.groupBy("description")
        .count()
        .groupBy(normalised_name.alias("name"))
        .agg(F.sum("count").alias("weight"))
        .filter(col("name") != "")
    )
    return find_spelling_corrections(name_counts, MIN_FREQUENCY_RATIO).toDF(
        "name", "uses", "original", "original_uses"
    )


def _clean_description(description: Column) -> Column:
    """Strip remarks, tags, symbols and extra whitespace from a description, preserving case."""
    text = regexp_replace(description, f"(?i){EDITION_PATTERN}", " $1 ")
    text = regexp_replace(text, "(?s)" + "|".join(ANNOTATION_PATTERNS), " ")
    return array_join(
        regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+(?:[.,][0-9]+)?\+?"), 0), " "
    )


def _extract_model_code(name: Column) -> Column:
    """Extract the numbers in a name along with any one- or two-letter prefix or suffix, e.g. 'a21' or '6s'."""
    pattern = lit(
        r"(?<!\p{L})[a-z]{1,2}(?=[0-9])|[0-9]+|(?<=[0-9])[a-z]{1,2}(?!\p{L})|\+"
    )
    return array_join(regexp_extract_all(name, pattern, 0), "")


def _find_single_edit_typos(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find names one edit (including a missing space) away from a name whose rarest word is much more frequent.

    A typo produces a rare word, whereas even a rarely tested device shares words, such as its brand, with
    other devices. Word frequency can therefore identify the correct spelling when name frequency cannot.
    """
    min_word_counts = (
        look_up(words, vocabulary, "word", "inner")
        .groupBy("name")
        .agg(F.min("weight").alias("weight"))
    )
    return find_spelling_corrections(
        min_word_counts, MIN_FREQUENCY_RATIO, _extract_model_code
    ).select("name", "original")


def _find_word_typos(
    name_counts: DataFrame, words: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Find names that match a known name after each word is corrected independently."""
    alpha_words = vocabulary.filter(col("word").rlike(r"\A\p{L}{3,}\z")).toDF(
        "name", "weight"
    )
    typos = find_spelling_corrections(
        alpha_words, MIN_FREQUENCY_RATIO, swaps=True
    ).select(col("name").alias("word"), "original")
    ordered_words = sort_array(
        collect_list(struct("place", coalesce("original", "word").alias("word")))
    )
    corrected = (
        look_up(words, typos, "word")
        .groupBy("name")
        .agg(array_join(ordered_words["word"], " ").alias("original"))
    )
    known_names = name_counts.select(col("name").alias("original"))
    return (
        corrected.filter(col("name") != col("original"))
        .join(known_names, "original")
        .select("name", "original")
    )


def _find_trailing_remarks(name_counts: DataFrame) -> DataFrame:
    """Find names that match a much more frequent name once the text after the model number is removed."""
    pattern = rf"\A(.*[0-9]\S*) (?!(?:{'|'.join(MODEL_WORDS)})\b)\p{{L}}{{3}}[^0-9]*\z"
    truncated = name_counts.withColumn(
        "original", regexp_extract("name", pattern, 1)
    ).filter(col("original") != "")
    candidates = truncated.join(
        name_counts.toDF("original", "original_uses"), "original"
    )
    return candidates.filter(
        col("original_uses") >= MIN_FREQUENCY_RATIO * col("uses")
    ).select("name", "original")


def _resolve_corrections(spellings: DataFrame) -> DataFrame:
    """Map each misspelt `name` to its canonical `original`, resolving chained corrections transitively."""
    name_counts = materialise(
        spellings.groupBy("name").agg(F.sum("uses").alias("uses"))
    )
    words = name_counts.select(
        "*", posexplode(split("name", " ")).alias("place", "word")
    )
    vocabulary = (
        words.filter(col("word").rlike(r"\p{L}"))
        .groupBy("word")
        .agg(F.sum("uses").alias("weight"))
    )
    candidate_dfs = [
        _find_single_edit_typos(words, vocabulary),
        _find_word_typos(name_counts, words, vocabulary),
        _find_trailing_remarks(name_counts),
    ]
    candidates = reduce(
        DataFrame.union,
        (
            df.withColumn("way", lit(priority))
            for priority, df in enumerate(candidate_dfs)
        ),
    )
    corrections = materialise(
        candidates.groupBy("name").agg(min_by("original", "way").alias("original"))
    )
    while True:
        chained = corrections.join(
            corrections.toDF("original", "further"), "original", "left"
        )
        if chained.filter(col("further").isNotNull()).isEmpty():
            return corrections
        corrections = materialise(
            chained.select("name", coalesce("further", "original").alias("original"))
        )


def resolve_descriptions(devices: DataFrame) -> DataFrame:
    """Return one row per description that names a device, with its `uses`, canonical device and `match` type.

    `device` is the most frequent correct spelling. `device_id` is a hash of the lowercased name, so it is
    stable across runs.
    """
    spellings = materialise(
        devices.groupBy("description")
        .agg(count("*").alias("uses"))
        .withColumn("spelling", _clean_description(col("description")))
        .withColumn("name", lower("spelling"))
    ).filter(col("name") != "")
    resolved = spellings.join(_resolve_corrections(spellings), "name", "left")
    resolved = resolved.withColumn("entry", coalesce("original", "name"))
    canonical_names = (
        spellings.groupBy(col("name").alias("entry"), "spelling")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("entry")
        .agg(min_by("spelling", struct(-col("uses"), "spelling")).alias("device"))
    )
    match_type = (
        when(col("original").isNotNull(), "corrected")
        .when(col("description") == col("device"), "exact")
        .otherwise("tidied")
    )
    return look_up(resolved, canonical_names, "entry", "inner").select(
        "description",
        xxhash64("entry").alias("device_id"),
        "device",
        match_type.alias("match"),
        "uses",
    )


@job
def device_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt device names and their likely corrections.

    Case and extra spaces are ignored. A correction is one edit away, has the same digits, and is at least ten times
    as frequent. If several candidates qualify, the most frequent is returned.
    """
    return find_spelling_variants(read_table(spark, data_dir, DEVICES))


@job
def build_device_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve free-text device descriptions to a catalogue with one entry per canonical device.

    Removes remarks, inventory tags and symbols, and corrects typos. Writes the entries to `device_catalog`, and
    writes and returns `device_aliases`, which maps each description to its entry with a match type of
    'exact', 'tidied' or 'corrected'. Join on `description` to normalise any table of devices.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    aliases = warehouse.save(
        ALIASES_TABLE, resolve_descriptions(read_table(spark, data_dir, DEVICES))
    )
    agg_exprs = [count("*").alias("descriptions"), F.sum("uses").alias("uses")]
    warehouse.save(
        CATALOG_TABLE, aliases.groupBy("device_id", "device").agg(*agg_exprs)
    )
    return aliases
