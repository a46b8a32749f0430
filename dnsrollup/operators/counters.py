"""Decode, validate and maintain a dump of the counter table.

A stored row is *valid* if its key has nine fields, the correct salt and a valid timestamp, and its
count can be parsed. Reports use the valid rows, decoded to ``FACT_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.functions.keys import (
    KEY_FIELDS,
    has_valid_salt,
    split_row_key,
    stored_count,
)
from dnsrollup.functions.times import (
    DAY,
    HOUR,
    SLOT,
    extract_day_prefix,
    hour_text,
    period_start,
    slot_of_minute,
    slot_start,
)
from dnsrollup.operators.counting import with_row_keys
from dnsrollup.operators.sites import SiteRules
from dnsrollup.plans.columns import with_computed

FACT_DIMENSIONS = ("domain", "answer_ip", "user_type", "province")
FACT_COLUMNS = ("row_key", "day", "slot_start", *FACT_DIMENSIONS, "cnt")

_REJECT_CONDITIONS = {
    "bad_shape": "NOT has_shape",
    "bad_salt": "has_shape AND NOT has_salt",
    "bad_time": "has_shape AND slot_start IS NULL",
    "bad_count": "cnt IS NULL",
}
# The row key also contains the day, so a mismatched day cell is a fault but the row stays valid.
_FAULT_CONDITIONS = {
    **_REJECT_CONDITIONS,
    "bad_day": "has_shape AND NOT day_text <=> day",
}


def decode(stored: DataFrame) -> DataFrame:
    """Add the row key fields, ``day``, ``slot_start``, ``cnt`` and ``reject_reason``.

    ``reject_reason`` is the first check the row fails, or null if the row is valid.
    """
    row_key = F.col("row_key")
    key_field_exprs = [
        f"get(_pieces, {KEY_FIELDS.index(name)}) AS {name}"
        for name in ("slot", "hour", *FACT_DIMENSIONS)
    ]
    with_key_fields = with_computed(stored, _pieces=split_row_key(row_key)).selectExpr(
        "* EXCEPT (_pieces)",
        f"size(_pieces) = {len(KEY_FIELDS)} AS has_shape",
        *key_field_exprs,
    )
    parsed = with_computed(
        with_key_fields.withColumn("day", extract_day_prefix("hour")),
        has_salt=has_valid_salt(row_key),
        slot_start=slot_start(F.col("hour"), F.col("slot")),
        cnt=stored_count(F.col("cnt_text")),
    )
    return parsed.selectExpr(
        "*",
        f"coalesce({_build_condition_labels_sql(_REJECT_CONDITIONS)}) AS reject_reason",
    )


def decode_valid_rows(stored: DataFrame) -> DataFrame:
    """Decode the stored rows and return only the valid ones."""
    return (
        decode(stored)
        .filter("reject_reason IS NULL")
        .selectExpr(*FACT_COLUMNS, "slot", "hour")
    )


def get_facts_from_table(table: DataFrame) -> DataFrame:
    """Return the ``decode_valid_rows`` columns from a ``FACT_COLUMNS`` table, without decoding."""
    start = F.col("slot_start")
    slot = slot_of_minute(F.minute(start))
    hour = hour_text(start)
    return table.select(*FACT_COLUMNS, slot.alias("slot"), hour.alias("hour"))


def get_invalid_rows(stored: DataFrame) -> DataFrame:
    """Return the invalid rows with their original columns and ``reject_reason``."""
    invalid = decode(stored).filter("reject_reason IS NOT NULL")
    return invalid.select(*stored.columns, "reject_reason")


def find_faults(stored: DataFrame) -> DataFrame:
    """Return one row per ``row_key`` and detected ``fault``."""
    faults = decode(stored).selectExpr(
        "row_key",
        f"explode(array({_build_condition_labels_sql(_FAULT_CONDITIONS)})) AS fault",
    )
    return faults.filter("fault IS NOT NULL")


def diff_against_recount(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """Classify each key as inserted, deleted, unchanged or replaced by a recount."""
    old_cnt = stored_count(F.col("cnt_text")).alias("old_cnt")
    existing = stored.select("row_key", old_cnt, F.expr("true AS is_stored"))
    return existing.join(
        recount.selectExpr("row_key", "cnt AS new_cnt"), "row_key", "full"
    ).selectExpr(
        "row_key",
        "old_cnt",
        "new_cnt",
        """CASE WHEN is_stored IS NULL THEN 'inserted' WHEN new_cnt IS NULL THEN 'deleted'
                WHEN old_cnt = new_cnt THEN 'unchanged' ELSE 'replaced' END AS outcome""",
    )


def rekey(facts: DataFrame, sites: SiteRules) -> DataFrame:
    """Rebuild the salted row keys with the resolved site and level, and sum the counts per key."""
    totals = (
        with_row_keys(facts, sites)
        .groupBy("row_key", "day")
        .agg(F.sum("cnt").alias("cnt"))
    )
    return totals.select("row_key", "cnt", "day")


def compute_unaccounted_count(
    stored: DataFrame, quarantined: DataFrame, migrated: DataFrame
) -> int:
    """Return the stored total minus the migrated and quarantined totals; 0 if they reconcile."""
    parsed_count = stored_count(F.col("cnt_text"))
    signed_counts = stored.select(parsed_count.alias("cnt")).union(
        quarantined.select(-parsed_count)
    )
    balance = signed_counts.union(migrated.selectExpr("-cnt")).selectExpr(
        "sum(CAST(cnt AS DECIMAL(28)))"
    )
    return int(balance.first()[0] or 0)


def roll_up(facts: DataFrame, hours_from: str, slots_from: str) -> DataFrame:
    """Sum counts by day before ``hours_from``, by hour before ``slots_from``, and then by slot.

    Both cutoffs are dates in ``yyyyMMdd`` format.
    """
    day = F.col("day")
    grain = (
        F.when(day < hours_from, "day").when(day < slots_from, "hour").otherwise("slot")
    )
    period_seconds = F.expr(
        f"CASE grain WHEN 'day' THEN {DAY} WHEN 'hour' THEN {HOUR} ELSE {SLOT} END"
    )
    return (
        facts.withColumn("grain", grain)
        .withColumn("period_start", period_start(F.col("slot_start"), period_seconds))
        .groupBy("period_start", *FACT_DIMENSIONS, "grain", "day")
        .agg(F.sum("cnt").alias("cnt"))
    )


def _build_condition_labels_sql(conditions: dict[str, str]) -> str:
    return ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
