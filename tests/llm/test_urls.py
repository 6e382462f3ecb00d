"""Test indexed URL rule matching against brute-force evaluation of every rule."""

import random
from collections import Counter
from fnmatch import fnmatchcase

from hourbook.llm.urls import index_rules, apply_url_rules
from tests.llm.made_up import table
from tests.support import lines, get_physical_plan

RULE_SCHEMA = "rule string, verdict string"


def matches_rule(rule: str, host: str, path: str) -> bool:
    rule_host, slash, rule_path = rule.removesuffix("$").partition("/")
    host_matches = fnmatchcase(host, rule_host.lower()) or fnmatchcase(
        host, f"*.{rule_host.lower()}"
    )
    return host_matches and fnmatchcase(
        path, slash + rule_path + ("" if rule.endswith("$") else "*")
    )


def test_random_rules_match_brute_force(spark):
    rng = random.Random(3)

    def generate_host_path(labels: list[str], segments: list[str]) -> tuple[str, str]:
        path = "".join(
            f"/{segment}" for segment in rng.choices(segments, k=rng.randint(0, 3))
        )
        return ".".join(rng.choices(labels, k=rng.randint(1, 3))), path

    labels = ["a", "ab", "ads", "bad", "x-y", "com", "é"]
    segments = ["", "en", "end", "a.b", "a+b", "(x", "ads", "EN"]
    host_paths = [generate_host_path(labels, segments) for _ in range(600)]
    patterns = [
        "".join(
            generate_host_path([*labels, "a*", "*d", "ADS"], [*segments, "e*", "*"])
        )
        for _ in range(120)
    ]
    rules = [
        (pattern + rng.choice(["", "", "$"]), rng.choice(["allow", "block"]))
        for pattern in patterns
    ]
    rules += [("*/*+*", "block"), ("ab/en", "allow"), ("ab/en", "block")]

    def build_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule), verdict, rule)
            for rule, verdict in rules
            if matches_rule(rule, host, path)
        ]
        return host, path, *max(matching_rules, default=(0, "allow", None))[:0:-1]

    pages = table(
        spark,
        "url string",
        [(f"https://{host}{path}?to=/ads#x",) for host, path in host_paths],
    )
    result = apply_url_rules(pages, table(spark, RULE_SCHEMA, rules)).drop("url")
    assert Counter(map(tuple, result.collect())) == Counter(
        build_expected_row(*host_path) for host_path in host_paths
    )
    assert not any(
        node in get_physical_plan(result)
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_handles_url_and_rule_edge_cases_and_column_collisions(spark):
    long_path = "/" + "x/" * 50_000
    urls = [None, "", "a.com/", "http://A.COM", "http://A.COM/", "http://A.COM/"]
    urls += ["x://É.com?/", "http://xcom/", "://com/"]
    pages = table(
        spark,
        "url string, host int, verdict int, row int, winner int",
        [(url, 1, 2, 3, 4) for url in urls],
    )
    rules = table(
        spark,
        RULE_SCHEMA,
        [
            ("com/", "allow"),
            ("com/", "allow"),
            (None, "allow"),
            ("", "allow"),
            ("xcom", None),
        ],
    )
    assert lines(
        apply_url_rules(pages, rules, default="block"),
        "host",
        "path",
        "rule",
        "verdict",
        "row",
    ) == sorted(
        [
            *[" |  | - | block | 3"] * 3,
            "a.com |  | - | block | 3",
            *["a.com | / | com/ | allow | 3"] * 2,
            "É.com |  | - | block | 3",
            "xcom | / | - | block | 3",
            "com | / | com/ | allow | 3",
        ]
    )
    long_page = table(spark, "url string", [(f"http://a.com{long_path}",)])
    assert lines(apply_url_rules(long_page, rules), "path", "rule") == [
        f"{long_path} | com/"
    ]
    assert lines(apply_url_rules(long_page, rules.limit(0)), "rule", "verdict") == [
        "- | allow"
    ]
    assert apply_url_rules(pages.limit(0), rules).collect() == []


def test_rules_are_indexed_by_rarest_complete_token(spark):
    pages = table(
        spark,
        "url string",
        [("http://shop.com/en/",), ("http://news.com/en/",), ("http://shop.org/en/",)],
    )
    rules = table(
        spark,
        RULE_SCHEMA,
        [
            (rule, "block")
            for rule in ("news.com/en/", "shop.org/rare", "ra*re.com", "*a*")
        ],
    )
    assert lines(index_rules(rules, pages), "rule", "token") == [
        "*a* | ",
        "news.com/en/ | news",
        "ra*re.com | com",
        "shop.org/rare | org",
    ]
