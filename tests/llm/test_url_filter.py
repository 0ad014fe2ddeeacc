"""Tests for URL filtering against a brute-force reference that checks every rule for every URL."""

import random
import re

from loadstone.llm.settings import URL_RULES
from loadstone.llm.url_filter import apply_url_rules
from loadstone.llm.urls import canonical_url
from tests.llm.samples import with_conflicting_columns
from tests.support import evaluate_column_function, sort_rows, collect_sorted

RULES_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules, **options):
    urls_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    return apply_url_rules(
        urls_df, spark.createDataFrame(rules, RULES_SCHEMA), **options
    )


def reference_verdict(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (
            len(rule_host + rule_path),
            rule_host.count("."),
            rule_host + rule_path,
            verdict,
        )
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return max(matching_rules)[2:] if matching_rules else (None, "allow")


def test_nested_rules_across_many_ranges(spark):
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 3)))

    def generate_path(max_length):
        return "".join(
            ["/", *rng.choices("ab/.", k=max_length)][: rng.randint(0, max_length)]
        )

    rules = [
        (generate_host(), generate_path(4), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [
        f"http://{generate_host() if n % 3 else 'a.a'}{generate_path(7)}?q"
        for n in range(3000)
    ]
    expected = [(url, *reference_verdict(url, rules)) for url in urls]
    assert collect_sorted(
        run_url_filter(spark, urls, rules).select("url", "rule", "verdict")
    ) == sort_rows(expected)


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 20_000 + "net"
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        (
            "HTTP://É.Example.NET/en/#x",
            "É.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/\n", "example.net", "/EN/\n", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://internet/a://net/", "internet", "/a://net/", None, "allow"),
        ("x://io", "io", "", "io", "block"),
        (f"://{long_host}/", long_host, "/", "net/", "block"),
    ]
    edge_case_rules = [(None, "/", "block"), ("", "", "block"), ("IO", None, "block")]
    edge_case_rules += [("net", "/E", None), ("net", "?", "block")]
    result_df = run_url_filter(
        spark, [row[0] for row in expected], URL_RULES * 2 + edge_case_rules
    )
    assert collect_sorted(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(expected)
    assert result_df.first()["key"] == "mine"


def test_handles_empty_urls_or_rules(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
    assert collect_sorted(
        run_url_filter(spark, ["http://a/"], [], default="block").select(
            "rule", "verdict"
        )
    ) == [(None, "block")]


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://Example.COM:80": "http://example.com/",
        "https://example.com.:443/A?b=2&utm_source=x&a=1#top": "https://example.com/A?a=1&b=2",
        "http://Me@example.com:443/?": "http://Me@example.com:443/",
        "/relative": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, expected, canonical_url) == expected
