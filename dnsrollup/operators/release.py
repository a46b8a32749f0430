"""Anonymize traffic statistics for release: drop addresses and mask names with few clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrollup.operators.sites import SiteRules
from dnsrollup.plans.joins import join_skewed
from dnsrollup.plans.scratch import materialize

MIN_CLIENTS = 5

_GROUP_KEYS = ["day", "province"]


def generalize_rare_names(
    lookups: DataFrame, sites: SiteRules, min_clients: int
) -> DataFrame:
    """Count ``lookups`` and distinct ``clients`` per day, ``province``, ``grain`` and ``name``.

    Domains with at least ``min_clients`` clients keep their name. The remaining lookups roll up to
    their site if they alone meet the threshold there, and otherwise to ``*`` with grain ``other``.
    """
    lookups_per_client = lookups.groupBy(*_GROUP_KEYS, "domain", "client").agg(
        F.expr("count(*) AS lookups")
    )
    by_domain, remaining = _split_by_min_clients(
        lookups_per_client, "domain", min_clients
    )
    lookups_per_client = (
        sites.with_site(remaining)
        .groupBy(*_GROUP_KEYS, "site", "client")
        .agg(_sum_lookups())
    )
    by_site, remaining = _split_by_min_clients(lookups_per_client, "site", min_clients)
    other_groups = remaining.groupBy(*_GROUP_KEYS, F.lit("other"), F.lit("*"))
    return by_domain.union(by_site).union(
        other_groups.agg(_sum_lookups(), F.count_distinct("client"))
    )


def validate_release(release: DataFrame, min_clients: int) -> None:
    """Raise ``RuntimeError`` if a row names a domain or site with too few clients."""
    if not release.filter(f"grain != 'other' AND clients < {min_clients}").isEmpty():
        raise RuntimeError(
            f"the release names something with fewer than {min_clients} clients"
        )


def _split_by_min_clients(
    lookups_per_client: DataFrame, grain: str, min_clients: int
) -> tuple[DataFrame, DataFrame]:
    """Return totals for names with at least ``min_clients`` clients, and the remaining input rows.

    The input must have one row per name and client within each day and province.
    """
    lookups_per_client = materialize(lookups_per_client, f"{grain}-clients")
    totals = lookups_per_client.groupBy(*_GROUP_KEYS, grain).agg(
        _sum_lookups(), F.expr("count(*) AS clients")
    )
    eligible = totals.filter(F.col("clients") >= min_clients)
    published = eligible.selectExpr(
        *_GROUP_KEYS, f"'{grain}' AS grain", f"{grain} AS name", "lookups", "clients"
    )
    return published, join_skewed(
        lookups_per_client, eligible, [*_GROUP_KEYS, grain], "left_anti"
    )


def _sum_lookups() -> Column:
    return F.expr("sum(lookups) AS lookups")
