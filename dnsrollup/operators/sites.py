"""Resolve a domain's *site*: its registered domain or, for a CDN alias, that of its origin."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.functions.domains import (
    domain_from_first_suffix,
    domain_from_last_suffix,
    label_count,
    origin_domain,
)
from dnsrollup.plans.columns import with_computed

NO_LEVEL = -1


class SiteRules:
    """Tags each ``domain`` in a DataFrame with its site, given a list of CDN domains.

    The CDN list is configuration data. It is compiled into a single trie-based regex, so tagging
    needs no shuffle and the cost per domain is roughly independent of the list size.
    """

    def __init__(self, cdn_domains: DataFrame) -> None:
        self._any_cdn = _build_trie_pattern(
            sorted({row.cdn_domain for row in cdn_domains.collect()})
        )

    def with_site(self, df: DataFrame) -> DataFrame:
        """Add ``site``, ``level`` and ``cdn_domain``.

        ``a.b.example.com.cn`` has site ``example.com.cn`` and level 3, the one-based position of
        the site's first label. A domain without a known suffix is its own site, at level -1.

        CDN domains are matched starting at the label before the first suffix. On a match,
        ``cdn_domain`` is the lexicographically smallest one and the site ends at that first suffix:
        ``www.example.com.somecdn.net`` maps to ``example.com``.
        """
        domain = F.col("domain")
        registered_domain = F.col("_registered")
        has_no_suffix = registered_domain == ""
        is_cdn = F.isnotnull("cdn_domain")
        df = self._with_cdn_domain(df).withColumn(
            "_registered",
            F.when(is_cdn, domain_from_first_suffix(domain)).otherwise(
                domain_from_last_suffix(domain)
            ),
        )
        site = (
            F.when(has_no_suffix, domain)
            .when(is_cdn, origin_domain(domain))
            .otherwise(registered_domain)
        )
        level = F.when(has_no_suffix, NO_LEVEL).otherwise(
            label_count(domain) - label_count(registered_domain) + 1
        )
        return (
            with_computed(df, site=site).withColumn("level", level).drop("_registered")
        )

    def _with_cdn_domain(self, df: DataFrame) -> DataFrame:
        # Check for a CDN match first: most domains have none, and it is cheaper than finding the suffix.
        domain = F.col("domain")
        domain_tail = F.when(
            domain.rlike(self._any_cdn), domain_from_first_suffix(domain)
        )
        cdn_matches = F.regexp_extract_all("_tail", F.lit(f"(?=({self._any_cdn}))"), 1)
        cdn_domain = F.when(F.col("_tail") != "", F.array_min(cdn_matches))
        return with_computed(
            df.withColumn("_tail", domain_tail), cdn_domain=cdn_domain
        ).drop("_tail")


def _build_trie_pattern(strings: Sequence[str]) -> str:
    """Build a Java regex that matches the shortest of ``strings`` at a given position.

    ``strings`` must be sorted.
    """
    if not strings:
        return "(?!)"
    prefix = commonprefix(strings)
    escaped_prefix = re.escape(prefix)
    if prefix == strings[0]:
        return escaped_prefix
    branches = groupby(
        (string[len(prefix) :] for string in strings), key=lambda suffix: suffix[0]
    )
    return f"{escaped_prefix}(?:{'|'.join(_build_trie_pattern(list(suffixes)) for _, suffixes in branches)})"


def get_cdn_names(tagged_domains: DataFrame) -> DataFrame:
    """Return the domains that belong to a CDN. ``is_alias`` is false for the CDN's own hosts."""
    return (
        with_computed(tagged_domains, is_alias=F.expr("NOT contains(site, cdn_domain)"))
        .filter("is_alias IS NOT NULL")
        .selectExpr(
            "domain", "cdn_domain", "site AS origin_domain", "is_alias", "line_count"
        )
    )


def find_unlisted_cdns(tagged_domains: DataFrame, min_origins: int = 3) -> DataFrame:
    """Find sites that are not on the CDN list but whose subdomains embed other sites' domains.

    In ``www.example.com.somecdn.net`` the origin is ``example.com``. Until ``somecdn.net`` is
    listed, all its customers' traffic is attributed to it.
    """
    domain = F.col("domain")
    is_unlisted_alias = F.isnull("cdn_domain") & (
        F.length(domain_from_first_suffix(domain)) > F.length("site")
    )
    return (
        tagged_domains.filter(is_unlisted_alias)
        .withColumn("origin", origin_domain(domain))
        .groupBy("site")
        .agg(
            F.expr("count(DISTINCT origin) AS origins"),
            F.expr("count(*) AS aliases"),
            F.expr("sum(line_count) AS line_count"),
            F.expr("min(domain) AS example"),
        )
        .filter(f"origins >= {min_origins}")
    )
