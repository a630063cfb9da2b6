"""Tests for URL rule matching, checked against a brute-force search. The URLs are synthetic."""

import re
from random import Random

from shoreledger.llm.url_filter import (
    filter_allowed_pages,
    classify_urls,
    build_rule_index,
)
from tests.llm.support import sorted_rows, table, with_clashing_columns


def make_pages_df(spark, urls):
    return with_clashing_columns(
        table(spark, enumerate(urls), page_id="int64", url="string")
    )


def make_rules_df(spark, rules):
    return table(spark, rules, rule="string", verdict="string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rules = [
        ("org/", "allow"),
        ("example.org/en/1", "block"),
        ("Ads.net", "block"),
        ("a.io/x", "allow"),
        ("a.io/x", "block"),
        ("org/", "allow"),
        (None, "block"),
        ("com/", None),
    ]
    expected = {
        "https://WWW.Example.ORG/en/12?x=/y#z": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "http://example.org?/en/1": ("example.org", "", None, "allow"),
        "http://example.org:80/en/1": ("example.org:80", "/en/1", None, "allow"),
        "http://b.com/example.org/en/1": ("b.com", "/example.org/en/1", None, "allow"),
        "x://É.ads.net#://org/": ("É.ads.net", "", "Ads.net", "block"),
        "http://ads.network/": ("ads.network", "/", None, "allow"),
        "http://a.io/x\ny"
        + "z" * 200_000: ("a.io", "/x\ny" + "z" * 200_000, "a.io/x", "block"),
        "example.org/en/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_pages_df(spark, [*expected] * 2), make_rules_df(spark, rules)
    )
    assert sorted_rows(
        classified_df, "page.url", "host", "path", "rule", "verdict"
    ) == sorted_rows([(url, *r) for url, r in expected.items()] * 2)


def test_indexed_lookup_matches_brute_force(spark, without_broadcasts):
    rng = Random(1)

    def random_host(wildcards: list[str]) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", *wildcards], k=rng.randint(1, 3))
        )

    def random_path(wildcards: list[str]) -> str:
        return "/" + "".join(
            rng.choices(
                ["a", "b", "/", ".", "+", "(", "\\", "$", *wildcards],
                k=rng.randint(0, 4),
            )
        )

    rules = {
        random_host(["*", "a*"]) + random_path(["*"]): rng.choice(["allow", "block"])
        for _ in range(300)
    }
    addresses = [(random_host([]), random_path([])) for _ in range(400)]

    def matches_rule(rule: str, url_host: str, url_path: str) -> bool:
        rule_host, rule_path = (
            re.escape(part).replace(r"\*", ".*") for part in rule.split("/", 1)
        )
        return bool(
            re.fullmatch(rf"(.*\.)?{rule_host}", url_host)
            and re.match(f"/{rule_path}", url_path)
        )

    expected_rules = [
        max(
            (rule for rule in rules if matches_rule(rule, *address)),
            key=lambda rule: (len(rule), rules[rule], rule),
            default=None,
        )
        for address in addresses
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [f"http://{h}{p}" for h, p in addresses]),
        make_rules_df(spark, rules.items()),
        "block",
    )
    assert len(set(expected_rules)) > 30
    assert sorted_rows(classified_df, "page.page_id", "rule", "verdict") == sorted_rows(
        (page_id, rule, rules.get(rule, "block"))
        for page_id, rule in enumerate(expected_rules)
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = table(
        spark, [("com",)] * 5 + [("news",)] * 2 + [("shop",)] * 3, token="string"
    )
    rules_df = make_rules_df(
        spark,
        [("shop.com/news/unseen", "block"), ("un*.com/", "block"), ("*/x", "block")],
    )
    assert dict(
        sorted_rows(build_rule_index(rules_df, tokens_df), "rule", "token")
    ) == {"shop.com/news/unseen": "news", "un*.com/": "com", "*/x": ""}


def test_allowed_pages_preserve_all_columns(spark):
    pages_df = make_pages_df(spark, ["http://a.com/", "http://b.com/", None])
    allowed_df = filter_allowed_pages(
        pages_df, make_rules_df(spark, [("b.com", "block")])
    )
    assert (allowed_df.columns, sorted_rows(allowed_df)) == (
        pages_df.columns,
        sorted_rows(pages_df.filter("page_id <> 1")),
    )
    assert sorted_rows(
        filter_allowed_pages(
            pages_df,
            make_rules_df(spark, [("com", "allow"), ("b.com", "block")]),
            "block",
        ),
        "page_id",
    ) == [(0,)]
