"""Tests for URL canonicalization, using synthetic URLs."""

from string import ascii_letters, digits

from loadstone.llm.urls import canonical_url
from tests.support import evaluate_column_function

NORMALIZATION_CASES = {
    "HTTP://Example.COM.:80": "http://example.com/",
    "https://a:443/P?b=2&utm_source=x&a=1#top": "https://a/P?a=1&b=2",
    "https://User@a:80/": "https://User@a:80/",
    "http://a/b/c/./../../g": "http://a/g",
    "http://a/b/c/..": "http://a/b/",
    "http://a/b/.": "http://a/b/",
    "http://a/../../g/": "http://a/g/",
    "http://a//b//../c": "http://a//b/c",
    "http://a/..b/c./...?x=/../": "http://a/..b/c./...?x=/../",
    "http://a/b/%2e%2E/%7euser%2fx?q=%c3%a9%26%41": "http://a/~user%2Fx?q=%C3%A9%26A",
    "http://a/100%/%zz/%2541%4": "http://a/100%/%zz/%2541%4",
    "/relative": None,
    "": None,
    None: None,
}


def test_normalizes_urls_to_canonical_form(spark):
    assert (
        evaluate_column_function(spark, NORMALIZATION_CASES, canonical_url)
        == NORMALIZATION_CASES
    )


def test_canonicalization_is_idempotent(spark):
    assert evaluate_column_function(
        spark, NORMALIZATION_CASES.values(), canonical_url
    ) == {url: url for url in NORMALIZATION_CASES.values()}


def test_only_unreserved_characters_are_decoded(spark):
    unreserved = ascii_letters + digits + "-._~"
    expected = {
        f"http://a/x%{code:02x}": "http://a/x"
        + (chr(code) if chr(code) in unreserved else f"%{code:02X}")
        for code in range(256)
    }
    assert evaluate_column_function(spark, expected, canonical_url) == expected
