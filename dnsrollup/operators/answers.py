"""Reports on the addresses that domains resolve to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrollup.functions.addresses import (
    NO_ANSWER,
    ip_number,
    is_ipv4_address,
    network_prefix,
)
from dnsrollup.functions.keys import SEPARATOR
from dnsrollup.functions.times import SLOT, period_start
from dnsrollup.operators.address_plan import filter_valid_ranges
from dnsrollup.operators.lookups import aggregate_answers, explode_addresses
from dnsrollup.operators.traffic import SEGMENT_KEYS
from dnsrollup.plans.columns import with_computed
from dnsrollup.plans.intervals import AddressIndex
from dnsrollup.plans.ordering import heaviest

HISTORY_SCHEMA = (
    "domain STRING, address STRING, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ,"
    " sightings BIGINT, is_new BOOLEAN"
)

# Provinces are parsed from counter keys, so the key separator is a collision-free sentinel.
_WHOLE_NETWORK = SEPARATOR


def compute_locality(facts: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Compute the share of lookups resolving to the same province, another one, or off-network."""
    index = AddressIndex(
        filter_valid_ranges(ip_ranges).selectExpr(
            f"explode(array(string(location_code), '{_WHOLE_NETWORK}')) AS key",
            "int_startip AS first",
            "int_endip AS last",
            "true AS value",
        )
    )
    answer_ip = F.col("answer_ip")
    df = with_computed(facts, server=ip_number(answer_ip))
    df = index.attach(df, F.col("province"), "server", "in_province")
    df = index.attach(df, F.lit(_WHOLE_NETWORK), "server", "in_network")
    locality = (
        F.when(~is_ipv4_address(answer_ip), "no_address")
        .when(F.col("in_province"), "same_province")
        .when(F.col("in_network"), "other_province")
        .otherwise("outside")
    )
    segment_total = F.expr("sum(double(lookups))").over(
        Window.partitionBy(*SEGMENT_KEYS)
    )
    return (
        df.groupBy(*SEGMENT_KEYS, locality.alias("locality"))
        .agg(F.sum("cnt").alias("lookups"))
        .withColumn("share", F.try_divide("lookups", segment_total))
    )


def compute_top_answer_periods(facts: DataFrame) -> DataFrame:
    """Return the date ranges during which a domain's most frequent answer was unchanged.

    The window functions process one row per domain and day, so popular domains do not cause skew.
    """
    top_answers = (
        facts.filter(~F.col("answer_ip").isin(NO_ANSWER, ""))
        .groupBy("domain", "day", "answer_ip")
        .agg(F.sum("cnt").alias("lookups"))
        .groupBy("domain", "day")
        .agg(heaviest("answer_ip", "lookups").alias("answer_ip"))
    )
    domain_window = Window.partitionBy("domain")
    day_window = domain_window.orderBy("day")
    return (
        top_answers.withColumn(
            "moved", F.col("answer_ip") != F.lag("answer_ip").over(day_window)
        )
        .withColumn("moves", F.count_if("moved").over(day_window))
        .groupBy("domain", "moves", "answer_ip")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("count(*) AS active_days"),
        )
        .withColumn(
            "replaced_on", F.lead("first_day").over(domain_window.orderBy("moves"))
        )
        .select(
            "domain", "first_day", "last_day", "answer_ip", "active_days", "replaced_on"
        )
    )


def find_divergent_provinces(facts: DataFrame) -> DataFrame:
    """Find provinces whose answers for a domain and day share no /24 with any other province.

    A province is reported only if at least two other provinces do share a /24.
    """
    answer_counts = (
        facts.filter(is_ipv4_address(F.col("answer_ip")))
        .groupBy("day", "domain", "province", "answer_ip")
        .agg(F.sum("cnt").alias("lookups"))
    )
    province_count = F.count("*").over(Window.partitionBy("day", "domain", "network"))
    network_counts = (
        answer_counts.groupBy(
            "day", "domain", "province", network_prefix("answer_ip", 3).alias("network")
        )
        .agg(
            F.expr("sum(lookups) AS lookups"),
            F.expr("min(struct(-lookups, answer_ip)) AS main"),
        )
        .withColumn("is_shared", province_count > 1)
    )
    agreeing_count = F.count_if("agrees").over(Window.partitionBy("day", "domain"))
    return (
        network_counts.groupBy("day", "domain", "province")
        .agg(
            F.expr("sum(lookups) AS lookups"),
            F.expr("count(*) AS networks"),
            F.expr("min(main).answer_ip AS main_answer"),
            F.expr("bool_or(is_shared) AS agrees"),
        )
        .withColumn("agreeing_provinces", agreeing_count)
        .filter("NOT agrees AND agreeing_provinces >= 2")
        .drop("agrees")
    )


def summarize_hosting(site_answers: DataFrame) -> DataFrame:
    """Return lookup, domain and site counts and the top site for each server address.

    ``site_answers`` is the output of ``aggregate_answers`` with a ``site`` column added.
    """
    site_counts = (
        explode_addresses(site_answers)
        .groupBy("address", "site")
        .agg(
            F.expr("sum(lookups) AS site_lookups"),
            F.expr("sum(if(position = 0, lookups, 0)) AS first_listed"),
            F.expr("count(DISTINCT domain) AS domains"),
        )
    )
    return site_counts.groupBy("address").agg(
        F.expr("sum(site_lookups) AS lookups"),
        F.expr("sum(first_listed) AS first_listed"),
        F.expr("sum(domains) AS domains"),
        F.expr("count(*) AS sites"),
        heaviest("site", "site_lookups").alias("top_site"),
        F.expr("max(site_lookups) / sum(site_lookups) AS top_site_share"),
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Aggregate to one history row per domain and address. Sources may be merged in any order."""
    return sightings.groupBy("domain", "address").agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("sum(sightings) AS sightings"),
        F.expr("bool_and(is_new) AS is_new"),
    )


def get_answer_history_from_counters(facts: DataFrame) -> DataFrame:
    """Build answer history from the counters, which store only first answers, weighted by count."""
    return merge_sightings(
        facts.filter(is_ipv4_address(F.col("answer_ip"))).selectExpr(
            "domain",
            "answer_ip AS address",
            "slot_start AS first_seen",
            "slot_start AS last_seen",
            "cnt AS sightings",
            "false AS is_new",
        )
    )


def get_answer_history_from_log(lookups: DataFrame) -> DataFrame:
    """Build answer history from every address of every lookup, truncating times to slot starts."""
    return merge_sightings(
        explode_addresses(aggregate_answers(lookups)).select(
            "domain",
            "address",
            period_start(F.col("first_time"), SLOT).alias("first_seen"),
            period_start(F.col("last_time"), SLOT).alias("last_seen"),
            F.expr("lookups AS sightings"),
            F.expr("true AS is_new"),
        )
    )
