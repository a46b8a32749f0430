"""Resolve analyst-assigned domain labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.functions.domains import clean_domain
from dnsrollup.plans.columns import with_computed


def resolve_labels(domain_labels: DataFrame) -> DataFrame:
    """Return one ``label`` per normalized domain (``site``): true if anyone marked it malicious."""
    normalized = with_computed(domain_labels, site=clean_domain(F.col("domain_name")))
    return (
        normalized.filter("site IS NOT NULL AND is_malicious IS NOT NULL")
        .groupBy("site")
        .agg(F.bool_or("is_malicious").alias("label"))
    )


def build_watchlist(domain_labels: DataFrame) -> DataFrame:
    """Return every domain that any analyst marked malicious, as ``listed_domain``."""
    return resolve_labels(domain_labels.filter("is_malicious")).selectExpr(
        "site AS listed_domain"
    )
