"""Fuzzy matching of renamed or misspelt headers to declared columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    log1p,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from hourbook.functions.amounts import zero_if_null
from hourbook.functions.text import column_name_for
from hourbook.jobs import job
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.sheets.headers import (
    LOADED,
    non_blank_cells,
    find_headers,
    explode_header_cells,
    header_status,
    read_headers,
    header_search_cells,
)
from hourbook.sheets.layout import (
    ROW_KEYS,
    TAB_KEYS,
    TABS,
    Tab,
    declared_names,
    first_header,
)
from hourbook.sheets.loader import accepted_headers, load_tabs
from hourbook.sheets.misplaced import recognise_headers
from hourbook.sheets.records import body_cells
from hourbook.sources.schemas import CELLS
from hourbook.sources.tables import read_table
from hourbook.sources.warehouse import Warehouse

RENAMES_TABLE = "sheet_renames"

# A row is treated as a header if it matches more than this fraction of the declared columns.
HEADER_MATCH_THRESHOLD = 0.25

# Minimum scores for suggesting a match and for applying it without manual review.
MIN_SUGGESTION_SCORE = 0.5
TRUSTED_SCORE = 0.6

FULL_SEARCH_TABS = tuple(tab.searched_whole() for tab in TABS)

_COLUMN_KEYS = [*TAB_KEYS, "col_no"]


def _find_missed_headers(
    cells: DataFrame, found_headers: DataFrame, tabs: Sequence[Tab]
) -> DataFrame:
    """Detect headers for tabs missing from `found_headers` by matching their other column names.

    Each header starts at the cell that names its first column, falling back to where the row's contiguous cells begin.
    """
    recognised = recognise_headers(
        header_search_cells(cells, tabs), tabs, HEADER_MATCH_THRESHOLD
    )
    header_rows = materialise(recognised.join(found_headers, TAB_KEYS, "left_anti"))
    row_cells = materialise(non_blank_cells(cells, tabs).join(header_rows, ROW_KEYS))
    cols_desc = sort_array(collect_list("col_no"), asc=False)
    contiguous_cols = F.filter(
        cols_desc, lambda col_no, index: col_no == col("first_col") - index
    )
    header_starts = (
        row_cells.filter(col("col_no") <= col("first_col"))
        .groupBy(*ROW_KEYS, "key_col", "first_col")
        .agg(coalesce("key_col", array_min(contiguous_cols)).alias("start_col"))
    )
    return read_headers(row_cells, header_starts.select(*ROW_KEYS, "start_col"), tabs)


def headers_to_repair(cells: DataFrame, tabs: Sequence[Tab] = TABS) -> DataFrame:
    """Return the headers the loader accepts, plus those found by a full search of the remaining tabs.

    If such a header's first cell was renamed, its column name is set to null so it is matched like any other cell.
    """
    accepted, tabs = accepted_headers(cells, tabs), [
        tab.searched_whole() for tab in tabs
    ]
    cells = look_up(cells, accepted.select(TAB_KEYS), TAB_KEYS, "left_anti")
    found = materialise(find_headers(cells, tabs))
    names_with_null_first = transform(
        "column_names", lambda name, index: when(index > 0, name)
    )
    missed = _find_missed_headers(cells, found, tabs).withColumn(
        "column_names", names_with_null_first
    )
    return accepted.unionByName(found).unionByName(materialise(missed))


def _name_similarity(found: Column, declared: Column) -> Column:
    """Score two column names from 0 to 1: the higher of Levenshtein similarity (for typos) and token overlap."""
    edit_score = 1 - levenshtein(found, declared) / greatest(
        length(found), length(declared)
    )
    tokens = [array_distinct(split(name, "_")) for name in (found, declared)]
    token_score = (
        2 * size(array_intersect(*tokens)) / (size(tokens[0]) + size(tokens[1]))
    )
    return greatest(edit_score, token_score)


def _has_order_type_conflict(found: Column, declared: Column) -> Column:
    """Check whether both names specify an order type and the types differ.

    Such names differ by one character and hold similar values, but prices are not interchangeable between order types.
    """
    pattern = lit(
        "(?<=type_?)(?:[0-9]{2}(?![0-9])|[a-z](?![a-z]))|(?<![0-9])[0-9](?![0-9])|(?<![a-z])x(?![a-z])"
    )
    order_types = [regexp_extract_all(name, pattern, 0) for name in (found, declared)]
    return (size(order_types[1]) > 0) & (size(array_except(*order_types)) > 0)


def _value_features(value: Column) -> Column:
    """Extract three increasingly specific features of a string: character classes, shape, and words with magnitudes.

    For 'Rate 42.50' these are 'a9.', 'a99.99' and 'rate 49.99'.
    """
    text = lower(trim(value))
    shape = regexp_replace(regexp_replace(text, r"\p{L}[\p{L} ]*", "a"), "[0-9]", "9")
    char_classes = array_join(array_distinct(split(shape, "")), "")
    magnitude = regexp_replace(text, "(?<=[0-9.])[0-9]", "9")
    return array(char_classes, shape, magnitude)


def _candidate_mappings(headers: DataFrame, tabs: Sequence[Tab]) -> DataFrame:
    """Pair each unmatched header cell with each declared column missing from its tab.

    `seen_together` is the co-occurrence rate: the fraction of tabs with that header that also have the column.
    A header like 'Notes' nearly always appears alongside the column, so it is not an alias for it.
    """
    name_keys = ["tab", "found_name"]
    is_unmatched = col("problem").isNotNull() | ~array_contains(
        declared_names(tabs), col("column_name")
    )
    unmatched = (
        explode_header_cells(headers)
        .filter(is_unmatched)
        .withColumn("found_name", coalesce(column_name_for(col("header")), lit("")))
        .withColumn("lacking", array_except(declared_names(tabs), "column_names"))
    )
    candidates = unmatched.select(
        *_COLUMN_KEYS,
        "header",
        "found_name",
        explode("lacking").alias("suggested_column"),
    )
    name_counts = unmatched.groupBy(*name_keys).agg(count("*").alias("uses"))
    missing_counts = candidates.groupBy(*name_keys, "suggested_column").agg(
        count("*").alias("apart")
    )
    name_stats = missing_counts.join(name_counts, name_keys).filter(
        col("found_name") != ""
    )
    cooccurrence_rate = (col("uses") - col("apart")) / (col("uses") + 1)
    return (
        look_up(candidates, name_stats, [*name_keys, "suggested_column"])
        .withColumn("seen_together", zero_if_null(cooccurrence_rate))
        .drop("uses", "apart")
    )


def _count_features(body: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `cells` per feature level (`look`) and hash (`trait`), extracting features once per distinct value."""
    return (
        body.groupBy(*keys, "value")
        .count()
        .select(
            *keys,
            "count",
            posexplode(_value_features(col("value"))).alias("look", "text"),
        )
        .groupBy(*keys, "look", xxhash64("text").alias("trait"))
        .agg(F.sum("count").alias("cells"))
    )


def _feature_frequencies(body: DataFrame, tabs: Sequence[Tab]) -> DataFrame:
    """Compute log-scaled feature frequencies per declared column across all workbooks, with 1 for the most common."""
    level_keys = ["tab", "suggested_column", "look"]
    declared = body.filter(array_contains(declared_names(tabs), col("column_name")))
    counts = materialise(
        _count_features(
            declared.withColumnRenamed("column_name", "suggested_column"),
            level_keys[:-1],
        )
    )
    max_counts = counts.groupBy(*level_keys).agg(F.max("cells").alias("most_cells"))
    frequency = log1p("cells") / log1p("most_cells")
    return look_up(counts, max_counts, level_keys).select(
        *level_keys, "trait", frequency.alias("usualness")
    )


def _value_scores(
    body: DataFrame, candidates: DataFrame, tabs: Sequence[Tab]
) -> DataFrame:
    """Score each candidate from 0 to 1 by how typical the values under its header are of the declared column."""
    return (
        _count_features(body.join(candidates, _COLUMN_KEYS, "left_semi"), _COLUMN_KEYS)
        .join(candidates, _COLUMN_KEYS)
        .transform(
            look_up,
            _feature_frequencies(body, tabs),
            ["tab", "suggested_column", "look", "trait"],
        )
        .groupBy(*_COLUMN_KEYS, "suggested_column")
        .agg(
            (F.sum(zero_if_null("usualness") * col("cells")) / F.sum("cells")).alias(
                "value_score"
            )
        )
    )


def _match_greedily(scored: DataFrame) -> DataFrame:
    """Greedily match header cells to columns one-to-one within each tab, in descending score order.

    The candidates collected per tab are bounded by its header cells times its declared columns.
    """
    non_key_columns = [name for name in scored.columns if name not in TAB_KEYS]
    ranked_candidates = sort_array(
        collect_list(struct((-col("score")).alias("order"), *non_key_columns))
    )

    def append_if_unmatched(acc: Column, candidate: Column) -> Column:
        has_conflict = array_contains(
            acc["col_no"], candidate["col_no"]
        ) | array_contains(acc["suggested_column"], candidate["suggested_column"])
        return when(has_conflict, acc).otherwise(array_append(acc, candidate))

    return (
        scored.groupBy(*TAB_KEYS)
        .agg(ranked_candidates.alias("options"))
        .select(
            *TAB_KEYS,
            inline(aggregate("options", F.slice("options", 1, 0), append_if_unmatched)),
        )
        .drop("order")
    )


def suggest_columns(
    cells: DataFrame, headers: DataFrame, tabs: Sequence[Tab] = FULL_SEARCH_TABS
) -> DataFrame:
    """Suggest the best-matching header cell, with a `score`, for each declared column missing from a tab.

    Name and value similarity are weighted equally; an empty column is scored on its name alone. A column that
    was deleted rather than renamed gets no suggestion, and no header is matched to another order type's column.
    """
    has_type_conflict = _has_order_type_conflict(
        col("found_name"), col("suggested_column")
    )
    candidates = materialise(
        _candidate_mappings(headers, tabs).filter(~has_type_conflict)
    )
    value_scores_df = _value_scores(body_cells(cells, headers, tabs), candidates, tabs)
    wording_score = col("wording_score")
    value_score = col("value_score")
    score = (
        (wording_score + coalesce(value_score, wording_score))
        / 2
        * (1 - col("seen_together"))
    )
    scored = (
        candidates.join(value_scores_df, [*_COLUMN_KEYS, "suggested_column"], "left")
        .withColumn(
            "wording_score",
            _name_similarity(col("found_name"), col("suggested_column")),
        )
        .withColumn("score", score)
        .select(
            *_COLUMN_KEYS,
            "header",
            "suggested_column",
            *(
                F.round(name, 4).alias(name)
                for name in ("wording_score", "value_score", "score")
            ),
        )
    )
    return _match_greedily(scored.filter(col("score") >= MIN_SUGGESTION_SCORE))


def rename_columns(headers: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Apply the suggested column names, dropping headers whose first cell is still unnamed."""
    renames = suggestions.groupBy(*TAB_KEYS).agg(
        map_from_entries(collect_list(struct("col_no", "suggested_column"))).alias(
            "renames"
        )
    )
    names = transform(
        "column_names",
        lambda name, i: coalesce(col("renames")[col("start_col") + i], name),
    )
    return (
        headers.join(renames, TAB_KEYS, "left")
        .withColumn("column_names", names)
        .filter(get("column_names", 0).isNotNull())
        .drop("renames")
    )


@job
def match_renamed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a declared column for each renamed or misspelt header so that its tab can be loaded.

    Returns one row per header cell with a suggestion. `wording_score` compares the header text with the column name,
    `value_score` compares its values with that column's values in other workbooks, and `score` combines the two.
    `suggested_header` is the text to enter in the cell, and `tab_would_load` indicates whether the header passes
    validation once all its cells are corrected. The header search covers the whole tab.
    """
    cells = read_table(spark, data_dir, CELLS)
    headers = headers_to_repair(cells)
    suggestions = materialise(suggest_columns(cells, headers))
    statuses = rename_columns(headers, suggestions).select(
        *TAB_KEYS, header_status(TABS).alias("status")
    )
    column = col("suggested_column")
    first_label = first_header(TABS)
    return suggestions.join(statuses, TAB_KEYS, "left").select(
        *suggestions.columns,
        when(column == column_name_for(first_label), first_label)
        .otherwise(column)
        .alias("suggested_header"),
        col("status").eqNullSafe(LOADED).alias("tab_would_load"),
    )


@job
def load_repaired_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    least_score: float = TRUSTED_SCORE,
) -> DataFrame:
    """Apply high-confidence header renames, then load the workbooks as `load_workbooks` does.

    Tabs rejected only because of a renamed, misspelt or misplaced header then load without a manual fix from
    their owners. The applied renames are saved to `sheet_renames`. Returns the load log.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    cells = read_table(spark, data_dir, CELLS)
    headers = headers_to_repair(cells)
    renames = warehouse.save(
        RENAMES_TABLE,
        suggest_columns(cells, headers).filter(col("score") >= least_score),
    )
    return load_tabs(
        cells, warehouse, FULL_SEARCH_TABS, headers=rename_columns(headers, renames)
    ).log
