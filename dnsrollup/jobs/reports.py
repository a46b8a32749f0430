"""Traffic, audience and DNS answer reports built from the counter table and the log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dnsrollup.jobs.inputs import Data, Inputs, job_folder
from dnsrollup.operators import answers, caching, release, sketches, traffic, usage
from dnsrollup.operators.address_plan import with_province
from dnsrollup.plans.scratch import materialize
from dnsrollup.sinks.backfills import LogFingerprint, backfill
from dnsrollup.sinks.ledger import Ledger
from dnsrollup.sources.partitions import Days


def top_domains(spark: SparkSession, data: Data, places: int = 10) -> DataFrame:
    """Return the most queried domains per day, province and user type."""
    return traffic.get_top_domains(Inputs(spark, data).facts(), places)


def traffic_cube(spark: SparkSession, data: Data) -> DataFrame:
    """Build a cube of lookups, failures and distinct domains by day, province and user type."""
    return traffic.cube(Inputs(spark, data).facts())


def peak_slot_load(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each province's daily peak load, p95 load and busiest hour for capacity planning."""
    return traffic.compute_daily_peaks(Inputs(spark, data).facts())


def site_rank_movers(spark: SparkSession, data: Data, places: int = 100) -> DataFrame:
    """Return each day's top sites with their day-over-day rank change."""
    return traffic.compute_rank_changes(Inputs(spark, data).site_facts(), places)


def answer_locality(spark: SparkSession, data: Data) -> DataFrame:
    """Measure the traffic served in-province, elsewhere in the network and off-network."""
    inputs = Inputs(spark, data)
    return answers.compute_locality(inputs.facts(), inputs.ip_ranges())


def answer_change_history(spark: SparkSession, data: Data) -> DataFrame:
    """Return the validity periods of each domain's top answer IP to track hosting changes."""
    return answers.compute_top_answer_periods(Inputs(spark, data).facts())


def province_answer_divergence(spark: SparkSession, data: Data) -> DataFrame:
    """Find provinces with answers seen in no other, a sign of hijacking or local caching."""
    return answers.find_divergent_provinces(Inputs(spark, data).facts())


def answer_ip_hosting(spark: SparkSession, data: Data) -> DataFrame:
    """Return the number of hosted domains and the dominant site for each server IP."""
    return answers.summarize_hosting(Inputs(spark, data).site_answers())


def passive_dns_history(
    spark: SparkSession, data: Data, out_dir: str | None = None, load: str = "archive"
) -> DataFrame:
    """Maintain the history of which domain resolved to which address, and when.

    The table is seeded from the counters. ``load`` is the idempotency key for this log: each key is
    merged only once across reruns, so use a new key for each new log.
    """
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "passive_dns_history")
    history = Ledger(spark, folder, answers.HISTORY_SCHEMA, answers.merge_sightings)
    history.add(
        "opening-history", answers.get_answer_history_from_counters(inputs.facts())
    )
    history.add(load, answers.get_answer_history_from_log(inputs.lookups()))
    return history.read()


def site_daily_traffic(spark: SparkSession, data: Data) -> DataFrame:
    """Compute daily traffic, distinct clients, failure rate and subdomain depth per site."""
    return usage.compute_daily_site_stats(Inputs(spark, data).site_lookups())


def client_daily_profiles(spark: SparkSession, data: Data) -> DataFrame:
    """Build daily client profiles: user type, volume, breadth, active time, failures, top site."""
    inputs = Inputs(spark, data)
    return usage.build_daily_client_profiles(inputs.site_lookups(), inputs.address_plan)


def cdn_traffic_share(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each CDN's daily share of lookups, with its customer sites and server addresses."""
    return usage.compute_daily_cdn_stats(Inputs(spark, data).site_lookups())


def retry_rates(
    spark: SparkSession, data: Data, within: int = usage.RETRY_SECONDS
) -> DataFrame:
    """Compute each feed's hourly client retry rate; ``within`` is the retry window in seconds."""
    return usage.count_retries(Inputs(spark, data).lookups(), within)


def approx_distinct_clients(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Estimate each site's distinct clients per hour, per day and overall.

    Distinct counts are not additive, so a small mergeable sketch is stored per site and hour,
    partitioned by day, and longer periods are derived from all stored sketches. A rerun overwrites
    this log's output, and late-arriving lines from the next log are added to their day partitions.
    """
    inputs = Inputs(spark, data)
    sketches_df = sketches.build_hourly_audience_sketches(inputs.site_lookups())
    folder = job_folder(spark, out_dir, "approx_distinct_clients")
    fingerprint = LogFingerprint.of(inputs.lookup_messages())
    days = Days(first_day, last_day)
    return sketches.estimate_audiences(
        backfill(sketches_df, folder, ["day"], fingerprint, days)
    )


def approx_heavy_domains(
    spark: SparkSession, data: Data, min_share: float = 0.005
) -> DataFrame:
    """Find each feed's heavy-hitter domains, with memory use independent of domain cardinality."""
    return sketches.find_heavy_hitters(Inputs(spark, data).lookups(), min_share)


def arrival_delay_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate arrival delay quantiles per feed, to help choose a slot's allowed lateness."""
    return sketches.estimate_delay_quantiles(Inputs(spark, data).lookups())


def resolver_cache_sizing(
    spark: SparkSession, data: Data, lifetimes: Sequence[int] = caching.CACHE_TTLS
) -> DataFrame:
    """Simulate each resolver's cache to estimate its hits and size for each TTL."""
    return caching.simulate_caches(Inputs(spark, data).lookups(), lifetimes)


def anonymous_traffic_release(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    min_clients: int = release.MIN_CLIENTS,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Publish daily traffic per domain, generalizing domains queried by too few clients.

    The release is validated, then written partitioned by day and log. Distinct client counts are
    not additive, so each log has its own release. Returns the release for the current log.
    """
    inputs = Inputs(spark, data)
    lookups_df = with_province(inputs.lookups(), inputs.feeds).filter(
        "province IS NOT NULL"
    )
    release_df = materialize(
        release.generalize_rare_names(lookups_df, inputs.sites, min_clients), "release"
    )
    release.validate_release(release_df, min_clients)
    folder = job_folder(spark, out_dir, "anonymous_traffic_release")
    fingerprint = LogFingerprint.of(inputs.lookup_messages())
    days = Days(first_day, last_day)
    return (
        backfill(release_df, folder, ["day"], fingerprint, days)
        .filter(f"log = '{fingerprint.name}'")
        .drop("log")
    )
