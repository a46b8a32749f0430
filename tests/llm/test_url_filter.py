"""Tests for URL filtering against hand-labelled cases and a regex reference. URLs are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dnsrollup.llm.jobs import URL_RULES
from dnsrollup.llm.url_filter import (
    SOFT_TERMS,
    STRICT_TERMS,
    Rule,
    RuleIndex,
    TermBlocklist,
    classify_urls,
)

CASES = [
    (
        "http://A.Example.NET/en/x?q#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://example.com?to=http://a.net/", "example.com", "", None, "allow"),
    ("http://É.example.com:80#/de/", "É.example.com:80", "", None, "allow"),
    ("http://casino.example.org/fr/", "casino.example.org", "/fr/", "org/fr/", "allow"),
    ("http://casino.example.org/en/", "casino.example.org", "/en/", None, "block"),
    ("http://example.org/%43asino7", "example.org", "/%43asino7", None, "block"),
    (
        "http://essex.example.org/alphabets",
        "essex.example.org",
        "/alphabets",
        None,
        "allow",
    ),
    ("http://example.org/pills/pills", "example.org", "/pills/pills", None, "allow"),
    ("http://cheap-pills.example.org/", "cheap-pills.example.org", "/", None, "block"),
    ("http://example.org/free/hot-tea", "example.org", "/free/hot-tea", None, "allow"),
    ("x://h/" + "a\n" * 50_000 + "?xxx", "h", "/" + "a\n" * 50_000, None, "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_classify_urls_matches_expected_verdicts(spark):
    rows = [(url, 1, 2) for url, *_ in CASES]
    pages = spark.createDataFrame(rows, "url STRING, host INT, rule INT")
    classified = classify_urls(pages, URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert list(map(tuple, classified.collect())) == CASES


@given(
    st.lists(st.sampled_from([*STRICT_TERMS, *SOFT_TERMS, *"-/.7s" * 8])).map("".join)
)
def test_blocklist_matches_whole_terms(url):
    tokens = set(re.findall("[a-z]+", url))
    weights = [SOFT_TERMS[term] for term in tokens & set(SOFT_TERMS)]
    assert TermBlocklist().hits(url) == (
        len(tokens & set(STRICT_TERMS)),
        len(weights),
        sum(weights),
    )


def test_rule_index_breaks_ties_and_rejects_unknown_verdicts():
    rules = [
        Rule("allow", "a.org", "/"),
        Rule("block", "org", "/x/"),
        Rule("block", "a.org", "/"),
    ]
    assert RuleIndex(rules[:2]).longest("a.org", "/x/") == rules[0]
    assert RuleIndex(rules).longest("a.org", "/x/") == rules[2]
    with pytest.raises(ValueError, match="verdict"):
        RuleIndex([Rule("maybe", "org", "/")])


def test_very_long_host_matches_suffix_at_label_boundary():
    rule = Rule("block", "example.net", "/")
    assert RuleIndex([rule]).longest("a." * 1_000_000 + "example.net", "/") == rule
    assert RuleIndex([rule]).longest("a." * 1_000_000 + "badexample.net", "/") is None


def test_empty_blocklist_matches_nothing():
    assert TermBlocklist([], {}).hits("http://casino.example.org/") == (0, 0, 0)
