"""Parse log lines into typed DNS lookup records for downstream analysis.

A *lookup* is a line that passes standard validation and has a valid domain and timestamp. A user
type is not required. A lookup with no answer address is *unanswered*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrollup.feeds import ANSWERS, CLIENT, DOMAIN, TIME
from dnsrollup.functions.addresses import answer_addresses, contains_ipv4_address
from dnsrollup.functions.domains import clean_domain
from dnsrollup.functions.lines import field_at
from dnsrollup.functions.times import (
    extract_day_prefix,
    day_text,
    epoch_seconds,
    parse_time,
)
from dnsrollup.operators.validation import check_lines, filter_valid
from dnsrollup.plans.columns import with_optimizer_barrier, with_computed
from dnsrollup.sources.tables import MESSAGE_ID

LOOKUP_COLUMNS = (
    *MESSAGE_ID,
    "arrived_at",
    "client",
    "domain",
    "event_time",
    "day",
    "addresses",
)


def to_lookups(checked_lines: DataFrame) -> DataFrame:
    """Extract lookups from checked lines, without deduplicating.

    The result has ``LOOKUP_COLUMNS`` plus the resolver's ``msg_key``, ``second`` (the event time
    in epoch seconds), ``answers`` as a string, and ``is_unanswered``.
    """
    parsed = _parse_lookup_fields(filter_valid(checked_lines)).filter(
        "domain IS NOT NULL AND event_time IS NOT NULL"
    )
    return _with_derived_columns(
        parsed, field_at(ANSWERS), ~contains_ipv4_address(field_at(ANSWERS))
    )


def get_lookups_from_table(table: DataFrame) -> DataFrame:
    """Return the ``to_lookups`` columns from rows accepted by ``classify_messages``.

    The rows are not parsed again.
    """
    return _with_derived_columns(
        table, F.array_join("addresses", ";"), F.size("addresses") == 0
    )


def aggregate_answers(lookups: DataFrame) -> DataFrame:
    """Return ``addresses``, ``lookups`` and first and last times per ``domain`` and answer list.

    Most lookups repeat an answer. Jobs that do not need the client use this aggregate, so lists
    are parsed and domains tagged once per answer instead of once per lookup.
    """
    return (
        lookups.groupBy("domain", "answers")
        .agg(
            F.expr("count(*) AS lookups"),
            F.expr("min(event_time) AS first_time"),
            F.expr("max(event_time) AS last_time"),
        )
        .withColumn("addresses", answer_addresses(F.col("answers")))
    )


def explode_addresses(df: DataFrame) -> DataFrame:
    """Explode ``addresses`` into one row per ``address``, with its zero-based ``position``."""
    # Catalyst infers filters on a generator's input, which would parse the list two more times.
    with_barrier = with_optimizer_barrier(df, "addresses")
    return with_barrier.selectExpr(
        "* EXCEPT (addresses)", "posexplode(addresses) AS (position, address)"
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse every message, setting ``reject_reason`` on those that are not valid lookups.

    A rejected message keeps its ``log_line``, and its ``day`` is the day it arrived.
    """
    reject_reason_sql = """coalesce(reject_reason, CASE WHEN domain IS NULL THEN 'invalid_domain'
                                             WHEN event_time IS NULL THEN 'impossible_time' END)"""
    is_rejected = F.isnotnull("reject_reason")
    return (
        _parse_lookup_fields(check_lines(messages))
        .withColumn("reject_reason", F.expr(reject_reason_sql))
        .withColumn(
            "day",
            F.when(is_rejected, day_text(F.col("arrived_at"))).otherwise(F.col("day")),
        )
        .withColumn("log_line", F.when(is_rejected, F.col("log_line")))
        .select(*LOOKUP_COLUMNS, "msg_key", "reject_reason", "log_line")
    )


def _with_derived_columns(
    lookups: DataFrame, answers: Column, is_unanswered: Column
) -> DataFrame:
    return lookups.select(
        *LOOKUP_COLUMNS,
        "msg_key",
        epoch_seconds(F.col("event_time")).alias("second"),
        answers.alias("answers"),
        is_unanswered.alias("is_unanswered"),
    )


def _parse_lookup_fields(lines: DataFrame) -> DataFrame:
    raw_time = field_at(TIME)
    parsed = with_computed(
        lines, domain=clean_domain(field_at(DOMAIN)), event_time=parse_time(raw_time)
    )
    return parsed.withColumns(
        {
            "client": field_at(CLIENT),
            "day": extract_day_prefix(raw_time),
            "addresses": answer_addresses(field_at(ANSWERS)),
        }
    )
