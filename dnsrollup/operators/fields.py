"""Profile the raw values of the log's fields and how the counting pipeline parses them.

The inputs are split lines, valid or not. Values are grouped first, so each is parsed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.feeds import ANSWERS, CLIENT, DOMAIN, TIME
from dnsrollup.functions.addresses import first_answer, ip_number
from dnsrollup.functions.domains import clean_domain
from dnsrollup.functions.lines import field_at
from dnsrollup.functions.times import extract_hour_prefix, slot_of_digits, slot_start
from dnsrollup.plans.columns import with_computed


def get_client_join_keys(lines: DataFrame) -> DataFrame:
    """Return each distinct raw client address with its numeric join key."""
    join_key = ip_number(F.col("src_ip")).alias("ip_number")
    return _count_field_values(lines, CLIENT, "src_ip").select(
        "src_ip", join_key, "line_count"
    )


def get_normalized_domains(lines: DataFrame) -> DataFrame:
    """Return each distinct raw domain with its normalized form, or null if it is invalid."""
    domain = clean_domain(F.col("raw_domain")).alias("domain")
    return _count_field_values(lines, DOMAIN, "raw_domain").select(
        "raw_domain", domain, "line_count"
    )


def count_valid_domains(lines: DataFrame) -> DataFrame:
    """Count lines per normalized ``domain``, excluding invalid domains."""
    normalized = with_computed(lines, domain=clean_domain(field_at(DOMAIN)))
    return _count_lines_by(normalized.filter("domain IS NOT NULL"), "domain")


def count_by_level(tagged_domains: DataFrame) -> DataFrame:
    """Count domains, sites and lines per level in site-tagged ``count_valid_domains`` output."""
    return tagged_domains.groupBy("level").agg(
        F.expr("count(*) AS domains"),
        F.expr("count(DISTINCT site) AS sites"),
        F.expr("sum(line_count) AS line_count"),
    )


def get_first_answers(lines: DataFrame) -> DataFrame:
    """Return each distinct answer list with the ``answer_ip`` it is counted under."""
    answer_ip = first_answer(F.col("answers")).alias("answer_ip")
    return _count_field_values(lines, ANSWERS, "answers").select(
        "answers", answer_ip, "line_count"
    )


def count_lines_by_slot(valid_lines: DataFrame) -> DataFrame:
    """Count lines per hour and five-minute slot. ``slot_start`` is null for an invalid date."""
    raw_time = field_at(TIME)
    slots = valid_lines.withColumns(
        {"hour": extract_hour_prefix(raw_time), "slot": slot_of_digits(raw_time)}
    )
    start = slot_start(F.col("hour"), F.col("slot")).alias("slot_start")
    return _count_lines_by(slots, "hour", "slot").select(
        "hour", "slot", start, "line_count"
    )


def _count_field_values(lines: DataFrame, position: int, output_col: str) -> DataFrame:
    return _count_lines_by(
        lines.select(field_at(position).alias(output_col)).dropna(), output_col
    )


def _count_lines_by(df: DataFrame, *group_keys: str) -> DataFrame:
    return df.groupBy(*group_keys).agg(F.expr("count(*) AS line_count"))
