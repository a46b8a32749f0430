"""Detect traffic patterns that indicate attacks or malware."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrollup.functions.addresses import network_prefix
from dnsrollup.functions.times import DAY, HOUR, SLOT, from_epoch_seconds
from dnsrollup.operators.lookups import explode_addresses
from dnsrollup.plans.columns import with_computed
from dnsrollup.plans.joins import broadcast_if_small, join_skewed
from dnsrollup.plans.ordering import in_overlapping_stretches
from dnsrollup.plans.scratch import materialize

# Rows are shuffled in the order of these keys, and compress better with the longer string first.
_DOMAIN_CLIENT_KEYS = ["domain", "client"]


def detect_spikes(
    lookups: DataFrame, min_lookups: int = 10, factor: int = 5
) -> DataFrame:
    """Find slots where a domain's lookups exceed ``factor`` times its mean over the prior hour."""
    lookback_slots = HOUR // SLOT
    slot_counts = lookups.groupBy("domain", F.expr(f"second DIV {SLOT} AS slot")).agg(
        F.expr("count(*) AS lookups"), F.expr("count(DISTINCT client) AS clients")
    )
    lookback_window = (
        Window.partitionBy("domain", "stretch")
        .orderBy("slot")
        .rangeBetween(-lookback_slots, -1)
    )
    return (
        in_overlapping_stretches(slot_counts, "slot", lookback_slots, DAY // SLOT)
        .withColumn(
            "earlier", F.coalesce(F.sum("lookups").over(lookback_window), F.lit(0))
        )
        .filter(f"NOT is_copy AND lookups >= {min_lookups}")
        .filter(f"lookups * {lookback_slots} > earlier * {factor}")
        .withColumn("slot_start", from_epoch_seconds(F.col("slot") * SLOT))
        .selectExpr(
            "domain",
            "slot_start",
            "lookups",
            "clients",
            f"earlier / {lookback_slots} AS baseline",
        )
    )


def detect_fast_flux(
    lookups: DataFrame,
    min_servers: int = 10,
    min_networks: int = 5,
    min_answer_sets: int = 5,
) -> DataFrame:
    """Find domains whose answers rotate through many addresses and /16 networks within a day."""
    answer_set = F.sort_array("addresses").alias("addresses")
    return (
        explode_addresses(lookups.groupBy("day", "domain", answer_set).count())
        .groupBy("day", "domain")
        .agg(
            F.expr("sum(if(position = 0, count, 0)) AS lookups"),
            F.expr("count(DISTINCT address) AS servers"),
            F.count_distinct(network_prefix("address", 2)).alias("networks"),
            F.expr("count_if(position = 0) AS answer_sets"),
        )
        .filter(f"servers >= {min_servers} AND networks >= {min_networks}")
        .filter(f"answer_sets >= {min_answer_sets}")
    )


def detect_tunnels(
    site_lookups: DataFrame, min_domains: int = 20, min_mean_length: int = 30
) -> DataFrame:
    """Find clients that query many long, distinct subdomains of one site within a day.

    A domain's *prefix* is its labels before the site, without the dots. ``entropy`` is in bits per
    character over a suspect's distinct prefixes; only those prefixes are exploded into characters.
    """
    group_keys = ["day", "client", "site"]
    prefix = F.expr(
        "replace(substring_index(domain, '.', greatest(level - 1, 0)), '.')"
    )
    with_prefix = with_computed(site_lookups, prefix=prefix).filter("prefix != ''")
    domain_counts = materialize(
        with_prefix.groupBy(*group_keys, "domain", "prefix").count(), "prefixes"
    )
    suspects = (
        domain_counts.groupBy(*group_keys)
        .agg(
            F.expr("sum(count) AS lookups"),
            F.expr("count(*) AS domains"),
            F.expr("sum(length(prefix)) AS prefix_chars"),
        )
        .filter(
            f"domains >= {min_domains} AND prefix_chars >= {min_mean_length} * domains"
        )
    )
    return (
        join_skewed(domain_counts.drop("count"), suspects, group_keys)
        .selectExpr(*suspects.columns, "explode(split(prefix, '')) AS letter")
        .groupBy(*suspects.columns, "letter")
        .count()
        .groupBy(*suspects.columns)
        .agg(
            F.expr("sum(count / prefix_chars * log2(prefix_chars / count)) AS entropy")
        )
    )


def detect_beacons(
    lookups: DataFrame, min_timestamps: int = 8, min_gap: int = 30
) -> DataFrame:
    """Find clients that query a domain at regular intervals.

    ``typical_gap`` is the lower median of the gaps, in seconds, between consecutive distinct
    timestamps. At least 80% of the gaps must be within 10% of it.
    """
    domain_client_window = Window.partitionBy(*_DOMAIN_CLIENT_KEYS)
    cumulative_gap_count = F.sum("gaps").over(domain_client_window.orderBy("gap"))
    return (
        _count_gaps(lookups)
        .withColumn("all_gaps", F.sum("gaps").over(domain_client_window))
        .filter(f"all_gaps + 1 >= {min_timestamps}")
        .withColumn("in_upper_half", cumulative_gap_count * 2 >= F.col("all_gaps"))
        .withColumn(
            "typical_gap",
            F.expr("min(if(in_upper_half, gap, NULL))").over(domain_client_window),
        )
        .groupBy("client", "domain")
        .agg(
            F.expr("sum(gaps) + 1 AS times"),
            from_epoch_seconds(F.min("opens")).alias("first_time"),
            from_epoch_seconds(F.max("closes")).alias("last_time"),
            F.expr("min(typical_gap) AS typical_gap"),
            F.expr(
                "sum(if(abs(gap - typical_gap) * 10 <= typical_gap, gaps, 0)) AS regular_gaps"
            ),
        )
        .filter(f"typical_gap >= {min_gap}")
        .filter("regular_gaps * 5 >= (times - 1) * 4")
    )


def detect_typosquats(site_lookups: DataFrame, top_n: int = 100) -> DataFrame:
    """Find sites one insertion, deletion, substitution or transposition away from a popular site.

    Both sides are expanded into variants, with ``*`` as a single-character wildcard, and matched
    with a hash join.
    """
    site_stats = materialize(
        site_lookups.groupBy("site").agg(
            F.expr("count(*) AS lookups"), F.expr("count(DISTINCT client) AS clients")
        ),
        "site-audiences",
    )
    top_sites = site_stats.orderBy(F.desc("clients"), "site").limit(top_n)
    typo_variants = (
        top_sites.selectExpr("*", "explode(sequence(0, length(site))) AS cut")
        .selectExpr("*", "left(site, cut) AS head", "substr(site, cut + 1) AS tail")
        .selectExpr(
            "site AS popular_site",
            "clients AS popular_clients",
            """explode(array(
                head || '*' || tail,
                head || substr(tail, 2),
                head || '*' || substr(tail, 2),
                head || reverse(left(tail, 2)) || substr(tail, 3))) AS variant""",
        )
    )
    return (
        site_stats.join(top_sites, "site", "left_anti")
        .selectExpr("*", "explode(sequence(0, length(site))) AS place")
        .selectExpr("*", "if(place = 0, site, overlay(site, '*', place)) AS variant")
        .join(broadcast_if_small(materialize(typo_variants, "typos")), "variant")
        .select("site", "popular_site", "lookups", "clients", "popular_clients")
        .distinct()
    )


def _count_gaps(lookups: DataFrame) -> DataFrame:
    """Count the occurrences (``gaps``) of each ``gap`` between lookups, per domain, client and day.

    A day has at most 86,400 distinct seconds, so they are sorted in a single array. The row for a
    day's first lookup holds that day's first and last timestamps (``opens`` and ``closes``), and
    its gap is measured from the previous active day. At most 415 distinct gaps fit in a day, so
    even a high-volume domain-client pair produces few rows, and the gaps are counted within the
    array without an extra shuffle.
    """
    daily_timestamps = lookups.groupBy(*_DOMAIN_CLIENT_KEYS, "day").agg(
        F.expr("sort_array(collect_set(second)) AS seconds")
    )
    gaps_sql = "transform(seconds, (second, place) -> second - get(seconds, place - 1))"
    previous_last_time = F.lag("closes").over(
        Window.partitionBy(*_DOMAIN_CLIENT_KEYS).orderBy("opens")
    )
    return (
        daily_timestamps.selectExpr("*", f"{gaps_sql} AS steps")
        .selectExpr("*", "explode(array_distinct(steps)) AS gap")
        .selectExpr(
            *_DOMAIN_CLIENT_KEYS,
            "gap",
            "if(gap IS NULL, 1, size(steps) - size(array_remove(steps, gap))) AS count",
            "if(gap IS NULL, seconds[0], NULL) AS opens",
            "if(gap IS NULL, element_at(seconds, -1), NULL) AS closes",
        )
        .withColumn("gap", F.coalesce("gap", F.col("opens") - previous_last_time))
        .selectExpr("*", "if(gap IS NULL, 0, count) AS gaps")
    )
