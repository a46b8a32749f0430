"""Tests for deriving a domain's site, level and CDN with small and large CDN lists."""

import pytest

from dnsrollup.operators.sites import SiteRules
from tests.support.plans import get_query_plan
from tests.support.tables import make_df, collect_sorted_rows

CDN_DOMAINS = [("testedge.com",), ("examplecdn.net",), ("cdn.test",)]
DEEP = "a." * 20_000 + "example.com"

CASES = [
    ("example.com", "example.com", 1, None),
    ("a.b.example.com", "example.com", 3, None),
    ("www.example.com.cn", "example.com.cn", 2, None),
    ("www.example.co.uk", "example.co.uk", 2, None),
    ("www.example.gov.com.cn", "example.gov.com.cn", 2, None),
    ("www.so.com", "www.so.com", 1, None),
    ("com.cn", "com.cn", 1, None),
    ("a..com", ".com", 2, None),
    ("www.example.com.mirror.net", "mirror.net", 4, None),
    ("a.com.b.com.cn", "b.com.cn", 3, None),
    ("example.ru", "example.ru", -1, None),
    ("a.cdn.test", "a.cdn.test", -1, None),
    ("cdn.test.example.com", "example.com", 3, None),
    ("d1.examplecdn.net", "examplecdn.net", 2, "examplecdn.net"),
    ("example.com.examplecdn.net", "example.com", 1, "examplecdn.net"),
    ("www.compass.com.mytestedge.com", "compass.com", 2, "testedge.com"),
    ("a.gov.com.cn.testedge.com.examplecdn.net", "a.gov.com", 1, "examplecdn.net"),
    (DEEP, "example.com", 20_001, None),
]


@pytest.mark.parametrize("more_cdns", [0, 20_000])
def test_derives_site_level_and_cdn_without_shuffle(spark, more_cdns):
    unmatched_cdns = [(f"edge{i}.example.org",) for i in range(more_cdns)]
    rules = SiteRules(
        make_df(
            spark, [*CDN_DOMAINS, ("testedge.com.e",), *unmatched_cdns], "cdn_domains"
        )
    )
    enriched_df = rules.with_site(
        make_df(spark, [case[:1] for case in CASES * 2], "domain STRING")
    )
    assert collect_sorted_rows(
        enriched_df, "domain", "site", "level", "cdn_domain"
    ) == sorted(CASES * 2)
    assert "Exchange" not in get_query_plan(enriched_df)
