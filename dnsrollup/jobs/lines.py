"""Jobs that validate the raw log and show how its fields are parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsrollup.feeds import ANSWERS, CLIENT, DOMAIN, TIME
from dnsrollup.functions.lines import field_at
from dnsrollup.jobs.inputs import Data, Inputs, job_folder
from dnsrollup.operators import fields
from dnsrollup.operators.lookups import LOOKUP_COLUMNS, classify_messages
from dnsrollup.operators.sites import get_cdn_names, find_unlisted_cdns
from dnsrollup.operators.validation import filter_valid
from dnsrollup.sinks.backfills import LogFingerprint, backfill
from dnsrollup.sinks.tables import filter_accepted, with_status
from dnsrollup.sources.partitions import Days
from dnsrollup.sources.tables import MESSAGE_ID


def split_log_fields(spark: SparkSession, data: Data) -> DataFrame:
    """Return each raw log line with its parsed fields."""
    return Inputs(spark, data).split_lines().select(*MESSAGE_ID, "log_line", "fields")


def check_records(spark: SparkSession, data: Data) -> DataFrame:
    """Return each line's fields with a validity flag and the first failed validation rule."""
    return (
        Inputs(spark, data)
        .checked_lines()
        .selectExpr(
            *MESSAGE_ID, "fields", "reject_reason IS NULL AS is_valid", "reject_reason"
        )
    )


def valid_records(spark: SparkSession, data: Data) -> DataFrame:
    """Return valid lines with their four fields as named columns."""
    return filter_valid(Inputs(spark, data).checked_lines()).select(
        *MESSAGE_ID,
        field_at(CLIENT).alias("src_ip"),
        field_at(DOMAIN).alias("raw_domain"),
        field_at(TIME).alias("log_time"),
        field_at(ANSWERS).alias("answers"),
    )


def encode_source_ips(spark: SparkSession, data: Data) -> DataFrame:
    """Return each client IP string, including malformed ones, with its numeric join key."""
    return fields.get_client_join_keys(Inputs(spark, data).split_lines())


def normalize_domains(spark: SparkSession, data: Data) -> DataFrame:
    """Return each raw queried domain with its normalized form, or null if it is invalid."""
    return fields.get_normalized_domains(Inputs(spark, data).split_lines())


def first_answer_ips(spark: SparkSession, data: Data) -> DataFrame:
    """Return each answer list in the log with the entry used as its aggregation key."""
    return fields.get_first_answers(Inputs(spark, data).split_lines())


def five_minute_slots(spark: SparkSession, data: Data) -> DataFrame:
    """Count valid lines per hour and five-minute slot to expose clock skew and invalid dates."""
    return fields.count_lines_by_slot(filter_valid(Inputs(spark, data).checked_lines()))


def registered_domains(spark: SparkSession, data: Data) -> DataFrame:
    """Return each valid domain in the log with its site (registered domain) and level."""
    domains_df = _get_domains_with_site(Inputs(spark, data))
    return domains_df.selectExpr("domain", "site AS registered_domain", "level")


def domain_levels(spark: SparkSession, data: Data) -> DataFrame:
    """Count domains, sites and lines per level (subdomain depth below the site)."""
    return fields.count_by_level(_get_domains_with_site(Inputs(spark, data)))


def cdn_aliases(spark: SparkSession, data: Data) -> DataFrame:
    """Return the queried domains that belong to a CDN, with their provider and origin."""
    return get_cdn_names(_get_domains_with_site(Inputs(spark, data)))


def cdn_candidates(spark: SparkSession, data: Data, min_origins: int = 3) -> DataFrame:
    """Find sites that embed other sites' domains like a CDN but are not in the CDN list."""
    return find_unlisted_cdns(_get_domains_with_site(Inputs(spark, data)), min_origins)


def lookup_events(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Load the log into a typed table with one row per lookup, partitioned by day.

    Messages that are not valid lookups are quarantined in the same pass with their raw line and
    reject reason. Each write task sorts all its rows by day, so it receives a bounded number of
    rows rather than a whole input split. A rerun overwrites this log's output, and late-arriving
    lines from the next log are added to their day partitions.
    """
    messages_df = Inputs(spark, data).messages()
    events_df = backfill(
        with_status(classify_messages(messages_df)),
        job_folder(spark, out_dir, "lookup_events"),
        ["status", "day"],
        LogFingerprint.of(messages_df),
        Days(first_day, last_day),
    )
    return filter_accepted(events_df).select(*LOOKUP_COLUMNS)


def _get_domains_with_site(inputs: Inputs) -> DataFrame:
    return inputs.sites.with_site(fields.count_valid_domains(inputs.split_lines()))
