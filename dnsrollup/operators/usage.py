"""Usage reports: daily site, client and CDN metrics, and retry rates.

``site_lookups`` are lookups tagged by ``SiteRules``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrollup.functions.times import DAY, HOUR, SLOT, from_epoch_seconds
from dnsrollup.operators.address_plan import AddressPlan, with_province
from dnsrollup.plans.ordering import heaviest, in_overlapping_stretches
from dnsrollup.sources.tables import MESSAGE_ID

RETRY_SECONDS = 5

_SLOT_WORDS = range(math.ceil(DAY / SLOT / 64))


def compute_daily_site_stats(site_lookups: DataFrame) -> DataFrame:
    """Compute lookups, exact client and domain counts, failures and max depth per day and site."""
    return site_lookups.groupBy("day", "site").agg(
        F.expr("count(*) AS lookups"),
        F.expr("count(DISTINCT client) AS clients"),
        F.expr("count(DISTINCT domain) AS domains"),
        F.expr("count_if(is_unanswered) AS unanswered"),
        F.expr("count_if(is_unanswered) / count(*) AS unanswered_rate"),
        F.expr("max(level) AS deepest_level"),
    )


def build_daily_client_profiles(
    site_lookups: DataFrame, plan: AddressPlan
) -> DataFrame:
    """Build one profile per day, province and client. Topics without a province are excluded.

    A day's 288 slots are encoded as a bitmap of five 64-bit words, so counting distinct slots
    needs no extra shuffle.
    """
    group_keys = ["day", "province", "client"]
    slot_bitmap_aggs = [
        F.expr(
            f"bit_or(if(slot DIV 64 = {word}, shiftleft(1L, slot % 64), 0)) AS slots_{word}"
        )
        for word in _SLOT_WORDS
    ]
    by_site = (
        with_province(site_lookups, plan.feeds)
        .filter("province IS NOT NULL")
        .selectExpr("*", f"int(second % {DAY} DIV {SLOT}) AS slot")
        .groupBy(*group_keys, "site")
        .agg(
            F.expr("count(*) AS site_lookups"),
            F.expr("count_if(is_unanswered) AS unanswered"),
            F.expr("min(event_time) AS first_time"),
            F.expr("max(event_time) AS last_time"),
            *slot_bitmap_aggs,
        )
    )
    active_slots = " + ".join(
        f"bit_count(bit_or(slots_{word}))" for word in _SLOT_WORDS
    )
    profiles = by_site.groupBy(*group_keys).agg(
        F.expr("sum(site_lookups) AS lookups"),
        F.expr("count(*) AS sites"),
        F.expr(f"bigint({active_slots}) AS active_slots"),
        F.expr("sum(unanswered) AS unanswered"),
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
        heaviest("site", "site_lookups").alias("top_site"),
    )
    metric_cols = profiles.columns[len(group_keys) :]
    enriched = plan.with_user_type(profiles, F.col("client"))
    return enriched.selectExpr(*group_keys, "user_type", *metric_cols)


def compute_daily_cdn_stats(site_lookups: DataFrame) -> DataFrame:
    """Compute lookups, origin sites, servers and share of all lookups per day and CDN."""
    exploded = site_lookups.selectExpr(
        "day",
        "cdn_domain",
        "if(NOT contains(site, cdn_domain), site, NULL) AS origin",
        "posexplode_outer(if(cdn_domain IS NULL, NULL, addresses)) AS (position, address)",
    )
    daily_total = F.sum("lookups").over(Window.partitionBy("day"))
    return (
        exploded.groupBy("day", "cdn_domain")
        .agg(
            F.expr("count_if(coalesce(position, 0) = 0) AS lookups"),
            F.expr("count(DISTINCT origin) AS origins"),
            F.expr("count(DISTINCT address) AS servers"),
        )
        .withColumn("share", F.col("lookups") / daily_total)
        .filter("cdn_domain IS NOT NULL")
    )


def count_retries(
    lookups: DataFrame, max_gap_seconds: int = RETRY_SECONDS
) -> DataFrame:
    """Count retries (same client and domain within ``max_gap_seconds``) per feed and hour.

    Redelivered messages are deduplicated. Lookups are pre-aggregated by second and topic before
    sorting, and the window is partitioned by hour, so neither a query flood nor a stuck clock
    causes task skew.
    """
    per_second_counts = (
        lookups.select(*MESSAGE_ID, "client", "domain", "second", "is_unanswered")
        .distinct()
        .groupBy("client", "domain", "second", "topic")
        .agg(
            F.expr("count(*) AS asked"),
            F.expr("count_if(is_unanswered) AS failed"),
            F.expr(
                "max_by(int(is_unanswered), struct(partition_id, msg_offset)) AS last_failed"
            ),
        )
    )
    window = Window.partitionBy("client", "domain", "stretch").orderBy(
        "second", "topic"
    )
    return (
        in_overlapping_stretches(per_second_counts, "second", max_gap_seconds, HOUR)
        .withColumn("before", F.lag(F.struct("second", "last_failed")).over(window))
        .filter("NOT is_copy")
        .selectExpr("*", f"second - before.second <= {max_gap_seconds} AS follows")
        .groupBy(
            "topic",
            from_epoch_seconds(F.expr(f"second - second % {HOUR}")).alias("hour_start"),
        )
        .agg(
            F.expr("sum(asked) AS lookups"),
            F.expr("sum(asked - if(follows, 0, 1)) AS retries"),
            F.expr(
                "sum(failed - last_failed + if(follows, before.last_failed, 0))"
                " AS retries_after_failure"
            ),
        )
        .selectExpr("*", "retries / lookups AS retry_rate")
    )
