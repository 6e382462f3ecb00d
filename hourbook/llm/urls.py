"""URL allowlists and blocklists, using only built-in Spark functions.

A rule is a host followed by a path prefix, such as `example.com/en/`. It matches that host and its subdomains.
`*` matches any characters (a host wildcard cannot extend into the path), and a trailing `$` anchors the path's end.

To avoid a cross join of rules and URLs, each rule is indexed by one literal token that every matching URL must
contain, choosing the token that occurs in the fewest URLs. An equi-join on a URL's tokens finds its candidate rules,
and regular expressions are evaluated only for those candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
)

from hourbook.functions.text import ascii_lower
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise

ALLOW, BLOCK = "allow", "block"

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Added to every URL's tokens as the join key for rules that have no literal token.
_MATCH_ALL_TOKEN = ""


def _tokenize(text: Column) -> Column:
    return array_union(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), array(lit(_MATCH_ALL_TOKEN))
    )


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased `host` after the first `://`, and the `path` up to any query or fragment."""
    url_pattern = r"://([^/?#]*)([^?#]*)"
    url = coalesce(url, lit(""))
    return {
        "host": ascii_lower(regexp_extract(url, url_pattern, 1)),
        "path": regexp_extract(url, url_pattern, 2),
    }


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))


def compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule (`rule`, `verdict`) to a `regex` over host and path, with one row per candidate index `token`.

    Tokens next to a wildcard or at the unanchored end of a path are excluded, as they may be part of a longer token in
    the URL. Rules that are null or empty, or whose verdict is neither allow nor block, are ignored.
    """
    rule = col("rule")
    is_anchored = rule.endswith("$")
    body = regexp_replace(rule, r"\$\z", "")
    host = ascii_lower(substring_index(body, "/", 1))
    path = regexp_extract(body, "(?s)/.*", 0)
    suffix = when(is_anchored, r"\z").when(path == "", r"(?:/|\z)").otherwise("")
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        _wildcard_to_regex(path, ".*"),
        suffix,
    )
    glob_pattern = concat(host, path, when(suffix == "", "*").otherwise(""))
    literals = regexp_replace(glob_pattern, r"[A-Za-z0-9]*\*[A-Za-z0-9*]*", "*")
    valid_rules = rules.filter((rule != "") & col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.select(
        "rule",
        "verdict",
        regex.alias("regex"),
        explode(_tokenize(literals)).alias("token"),
    )


def _url_tokens(pages: DataFrame) -> DataFrame:
    parsed_urls = pages.select("url").withColumns(parse_host_and_path(col("url")))
    return parsed_urls.select(
        "host", "path", explode(_tokenize(concat("host", "path"))).alias("token")
    )


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one `compile_rules` row per rule, choosing the token that occurs in the fewest URLs in `pages`."""
    compiled = materialise(compile_rules(rules))
    matched_tokens = look_up(
        _url_tokens(pages), compiled.select("token").distinct(), "token", "left_semi"
    )
    frequencies = matched_tokens.groupBy("token").agg(count("*").alias("urls"))
    sort_key = struct(coalesce("urls", lit(0)), -length("token"), "token")
    with_frequency = look_up(compiled, frequencies, "token")
    return materialise(
        with_frequency.groupBy("rule", "verdict", "regex").agg(
            F.min(sort_key)["token"].alias("token")
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the longest matching `rule`, and that rule's `verdict`.

    Ties on length prefer block, then the rule that sorts last. If no rule matches, `rule` is null and `verdict` is
    `default`. A null URL, or one without `://`, has an empty host and path. All rows are preserved, including
    duplicates, and the four new columns replace any with the same names. Spark broadcasts the index only if its
    materialised size is small, and otherwise splits partitions skewed by frequent tokens. Empty input gives an empty
    result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default verdict must be {ALLOW} or {BLOCK}, not {default}."
        )
    candidates = _url_tokens(pages).join(index_rules(rules, pages), "token")
    best_matches = (
        candidates.filter(regexp_like(concat("host", "path"), col("regex")))
        .groupBy("host", "path")
        .agg(F.max(struct(length("rule"), "verdict", "rule")).alias("winner"))
    )
    join_keys = [
        column.alias(name) for name, column in parse_host_and_path(col("url")).items()
    ]
    keyed_pages = pages.drop("host", "path", "rule", "verdict").select(
        struct("*").alias("row"), *join_keys
    )
    return look_up(keyed_pages, best_matches, ["host", "path"]).select(
        "row.*",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )
