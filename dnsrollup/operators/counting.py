"""Aggregate checked log lines into lookup counts per five-minute slot.

Everything before the aggregation runs in one stage without a shuffle and also supports streaming.
Each task partially aggregates its rows first, so even a hot domain with a third of all lines does
not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrollup.feeds import ANSWERS, CLIENT, DOMAIN, TIME
from dnsrollup.functions.addresses import first_answer
from dnsrollup.functions.domains import clean_domain
from dnsrollup.functions.keys import result_key, salted
from dnsrollup.functions.lines import field_at
from dnsrollup.functions.times import (
    extract_day_prefix,
    day_text,
    extract_hour_prefix,
    slot_of_digits,
)
from dnsrollup.operators.address_plan import UNKNOWN_USER_TYPE, AddressPlan
from dnsrollup.operators.sites import SiteRules
from dnsrollup.operators.validation import filter_valid
from dnsrollup.plans.columns import with_computed

DIMENSIONS = ("slot", "hour", "domain", "answer_ip", "user_type", "province")

_HAS_DOMAIN = "domain IS NOT NULL"
_HAS_USER_TYPE = f"user_type != '{UNKNOWN_USER_TYPE}'"

IS_COUNTABLE = f"(reject_reason IS NULL AND {_HAS_DOMAIN} AND {_HAS_USER_TYPE})"


def enrich(lines: DataFrame, plan: AddressPlan) -> DataFrame:
    """Add the dimension columns. ``domain``, ``user_type`` and ``province`` may be null."""
    raw_time = field_at(TIME)
    return plan.locate(
        with_computed(lines, domain=clean_domain(field_at(DOMAIN)))
    ).withColumns(
        {
            "slot": slot_of_digits(raw_time),
            "hour": extract_hour_prefix(raw_time),
            "answer_ip": first_answer(field_at(ANSWERS)),
        }
    )


def get_countable_records(checked_lines: DataFrame, plan: AddressPlan) -> DataFrame:
    """Enrich the valid lines and keep those with a valid domain and a known user type.

    Lines with no answer or an invalid calendar date are kept.
    """
    return enrich(filter_valid(checked_lines), plan).filter(
        f"{_HAS_DOMAIN} AND {_HAS_USER_TYPE}"
    )


def count_by_slot(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per combination of dimensions, with its ``day`` and record count ``cnt``."""
    group_keys = (*extra_keys, *DIMENSIONS)
    counts = records.groupBy(*group_keys).agg(F.expr("count(*) AS cnt"))
    return counts.select(*group_keys, extract_day_prefix("hour").alias("day"), "cnt")


def with_row_keys(counts: DataFrame, sites: SiteRules | None = None) -> DataFrame:
    """Add ``result_key`` and ``row_key``, resolving the site and level if ``sites`` is given."""
    tagged = sites.with_site(counts) if sites else counts
    keyed = tagged.withColumn("result_key", result_key(with_site=sites is not None))
    return keyed.withColumn("row_key", salted(F.col("result_key")))


def build_keyed_counts(
    checked_lines: DataFrame, plan: AddressPlan, sites: SiteRules | None = None
) -> DataFrame:
    """Filter, enrich and count checked lines, then add the row keys."""
    return with_row_keys(
        count_by_slot(get_countable_records(checked_lines, plan)), sites
    )


def compute_filter_funnel(checked_lines: DataFrame, plan: AddressPlan) -> DataFrame:
    """Count the lines kept and the lines dropped by each rule, per feed and arrival day."""
    outcome = F.expr(f"""CASE WHEN reject_reason IS NOT NULL THEN reject_reason
                 WHEN NOT {_HAS_DOMAIN} THEN 'invalid_domain'
                 WHEN {_HAS_USER_TYPE} THEN 'counted'
                 ELSE 'unmatched_ip' END AS outcome""")
    day_total = F.sum("line_count").over(Window.partitionBy("topic", "arrival_day"))
    return (
        enrich(checked_lines, plan)
        .groupBy("topic", F.expr("date(arrived_at) AS arrival_day"), outcome)
        .agg(F.expr("count(*) AS line_count"))
        .withColumn("share", F.col("line_count") / day_total)
        .withColumn("arrival_day", day_text(F.col("arrival_day")))
    )


def find_reclassified_counts(
    checked_lines: DataFrame, old_plan: AddressPlan, new_plan: AddressPlan
) -> DataFrame:
    """Return the counts whose user type changes from ``old_type`` to ``new_type`` between plans.

    ``effect`` is ``lost`` or ``gained`` if one type is unknown, and ``moved`` otherwise. Both
    plans are applied in a single scan, and only the changed lines are shuffled.
    """
    user_type_sql = f"coalesce(user_type, '{UNKNOWN_USER_TYPE}')"
    group_keys = [name for name in DIMENSIONS if name != "user_type"]
    records = enrich(filter_valid(checked_lines), old_plan).filter(_HAS_DOMAIN)
    records = records.selectExpr(*group_keys, "fields", f"{user_type_sql} AS old_type")
    effect_sql = f"""CASE '{UNKNOWN_USER_TYPE}' WHEN new_type THEN 'lost' WHEN old_type THEN 'gained'
                 ELSE 'moved' END AS effect"""
    return (
        new_plan.with_user_type(records, field_at(CLIENT))
        .selectExpr(*group_keys, "old_type", f"{user_type_sql} AS new_type")
        .filter("old_type != new_type")
        .groupBy(*group_keys, "old_type", "new_type")
        .agg(F.expr(effect_sql), F.expr("count(*) AS cnt"))
    )
