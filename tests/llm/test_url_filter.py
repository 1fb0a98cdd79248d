"""Tests for token-indexed URL filtering against brute-force matching of every rule on every URL."""

import random
import re

import pytest

from gradeloom.llm import queries, recipe, sql
from gradeloom.llm.url_filter import index_rules, judge_urls, build_rule_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, assert_same_table

PAGE_SCHEMA = "page_id long, url string"


def matches_url_pattern(pattern, host, path_and_query):
    def to_regex(part):
        return "".join(
            {"*": ".*", "^": r"(?!(?<=[a-z0-9])[a-z0-9])"}.get(char, re.escape(char))
            for char in part
        )

    host_pattern, slash, path_pattern = pattern.partition("/")
    return re.fullmatch(rf"(.*\.)?{to_regex(host_pattern)}", host) and re.match(
        to_regex(slash + path_pattern), path_and_query
    )


def test_report_matches_reference_sql(spark, corpus, corpus_sql):
    assert_same_table(queries.url_verdicts(spark, corpus), corpus_sql(sql.URL_VERDICTS))


@pytest.mark.usefixtures("without_broadcasts")
def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_url_part(extra_chars, max_tokens):
        return "".join(
            rng.choices(
                ["ad", "ads", "x", "7", ".", "-", *extra_chars],
                k=rng.randint(1, max_tokens),
            )
        )

    patterns = {
        generate_url_part("**^", 4)
        + rng.choice(["", "/" + generate_url_part("*^/?(+\\", 4)])
        for _ in range(500)
    }
    rules = [
        (pattern, rng.choice(["allow", "block"]), rng.randrange(2))
        for pattern in sorted(patterns)
    ]
    urls = [
        (
            generate_url_part("", 5),
            rng.choice(["", "/" + generate_url_part("/?(+\\", 5)]),
        )
        for _ in range(400)
    ] + [("ads.x", "/7")] * 200
    expected = []
    for page_id, url in enumerate(urls):
        matching_rules = [
            (priority, len(pattern), verdict, pattern)
            for pattern, verdict, priority in rules
            if matches_url_pattern(pattern, *url)
        ]
        expected.append((page_id, *max(matching_rules, default=("allow", None))[-2:]))
    pages = table(
        spark,
        enumerate(
            f"http://{host}{path_and_query}#ads" for host, path_and_query in urls
        ),
        PAGE_SCHEMA,
    )
    assert_same_rows(
        judge_urls(pages, build_rule_table(spark, rules)).select(
            "page_id", "verdict", "rule"
        ),
        expected,
    )


def test_indexes_rule_by_least_frequent_complete_token(spark):
    expected_keys = {
        "Example.com/en/": "en",
        "example.com/en": "example",
        "*ample.com/": "com",
        "*ads*": "",
    }
    postings = table(spark, zip(["com"] * 3 + ["example"] * 2 + ["en"]), "token string")
    index = index_rules(
        build_rule_table(spark, [(pattern, "block", 0) for pattern in expected_keys]),
        postings,
    )
    assert_same_rows(index.select("pattern", "key"), expected_keys.items())


def test_handles_edge_case_rows(spark):
    long_path = "/es/" + "a" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.COM/en/1",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://É.example.com/en/\n?a",
            "É.example.com",
            "/en/\n",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("http://casino.example.com/", "casino.example.com", "/", "com/", "allow"),
        ("http://my-casino.org#/", "my-casino.org", "", "*^casino^*", "block"),
        ("http://my-casino.org#/", "my-casino.org", "", "*^casino^*", "block"),
        ("http://roads.org/ads/", "roads.org", "/ads/", None, "allow"),
        (f"://net{long_path}", "net", long_path, "net/es/", "block"),
    ]
    rules = [
        *recipe.URL_RULES * 2,
        (None, "block", 9),
        ("org", None, 9),
        ("net/*a*a*a*a*a*a*b", "allow", None),
    ]
    pages = add_conflicting_columns(
        table(spark, [(None, case[0]) for case in cases], PAGE_SCHEMA),
        "winner address token host",
    )
    result_df = judge_urls(pages, build_rule_table(spark, rules))
    assert_same_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert_conflicting_columns_preserved(result_df.collect(), "winner address token")


@pytest.mark.parametrize("pages", [[], [(1, "http://a.org/")]])
def test_uses_default_verdict_without_rules(spark, pages):
    result_df = judge_urls(
        table(spark, pages, PAGE_SCHEMA), build_rule_table(spark, []), default="block"
    )
    assert_same_rows(result_df.select("verdict"), [("block",)] * len(pages))
