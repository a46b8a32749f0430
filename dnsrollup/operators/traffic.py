"""Traffic reports over decoded counter rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrollup.functions.addresses import NO_ANSWER
from dnsrollup.functions.times import DAY, HOUR, SLOT, day_text
from dnsrollup.plans.joins import join_skewed
from dnsrollup.plans.ordering import top_per_group
from dnsrollup.plans.scratch import materialize

SEGMENT_KEYS = ["day", "province", "user_type"]

_SLOTS_PER_DAY = DAY // SLOT
_SLOTS_PER_HOUR = HOUR // SLOT


def get_top_domains(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top domains and their share of lookups per day, province and user type."""
    by_domain = facts.groupBy(*SEGMENT_KEYS, "domain").agg(
        F.sum("cnt").alias("lookups")
    )
    totals = by_domain.groupBy(*SEGMENT_KEYS).agg(
        F.expr("sum(double(lookups)) AS total")
    )
    return (
        top_per_group(by_domain, SEGMENT_KEYS, "lookups", "domain", top_n)
        .join(totals, SEGMENT_KEYS)
        .selectExpr(
            *SEGMENT_KEYS,
            "place",
            "domain",
            "lookups",
            "try_divide(lookups, total) AS share",
        )
    )


def cube(facts: DataFrame) -> DataFrame:
    """Build a cube of lookups, failed lookups and distinct domains; null keys mark subtotals.

    Pre-aggregates across slots and answers, because the cube expands each input row eight times.
    """
    by_domain = facts.groupBy(*SEGMENT_KEYS, "domain").agg(
        F.expr("sum(cnt) AS lookups"),
        F.expr(f"sum(if(answer_ip = '{NO_ANSWER}', cnt, 0)) AS no_answer"),
    )
    return by_domain.cube(*SEGMENT_KEYS).agg(
        F.expr("sum(lookups) AS lookups"),
        F.expr("sum(no_answer) AS no_answer"),
        F.expr("count(DISTINCT domain) AS domains"),
    )


def compute_daily_peaks(facts: DataFrame) -> DataFrame:
    """Compute the peak slot, p95 slot load and busiest 60-minute window per province and day.

    Slots without rows count as 0, and ties go to the earliest slot.
    """
    slot_of_day = F.expr(
        "hour(slot_start) * 12 + minute(slot_start) DIV 5 AS slot_of_day"
    )
    daily_loads = (
        facts.groupBy("province", "day", slot_of_day)
        .agg(F.sum("cnt").alias("load"))
        .groupBy("province", "day")
        .agg(
            F.expr("sum(load) AS lookups"),
            F.expr(
                "map_from_entries(collect_list(struct(slot_of_day, load))) AS load_by_slot"
            ),
        )
        .selectExpr(
            "*",
            "to_timestamp_ntz(day, 'yyyyMMdd') AS midnight",
            f"transform(sequence(0L, {_SLOTS_PER_DAY - 1}),"
            " slot -> coalesce(try_element_at(load_by_slot, slot), 0)) AS slots",
        )
        .selectExpr(
            "*",
            f"transform(sequence(1, {_SLOTS_PER_DAY - _SLOTS_PER_HOUR + 1}), start ->"
            f" aggregate(slice(slots, start, {_SLOTS_PER_HOUR}), 0L, (a, b) -> a + b)) AS hours",
        )
    )

    def peak_start_sql(loads_col: str) -> str:
        slot_offset = f"array_position({loads_col}, array_max({loads_col})) - 1"
        return f"timestampadd(SECOND, ({slot_offset}) * {SLOT}, midnight)"

    return daily_loads.selectExpr(
        "province",
        "day",
        "lookups",
        "array_max(slots) AS peak_load",
        f"{peak_start_sql('slots')} AS peak_start",
        f"element_at(sort_array(slots), {math.ceil(0.95 * _SLOTS_PER_DAY)}) AS p95_load",
        "array_max(hours) AS busy_hour_load",
        f"{peak_start_sql('hours')} AS busy_hour_start",
    )


def compute_rank_changes(site_facts: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each day's top sites with their rank and lookups on the previous calendar day.

    The previous rank may fall outside the top N. To avoid a full sort per day, each site is
    bucketed under the first of the next day's top sites ranked at or below it. A cumulative sum
    of the bucket counts then gives the ranks.
    """
    daily_counts = materialize(
        site_facts.groupBy(F.expr("date(slot_start) AS date"), "site").agg(
            F.sum("cnt").alias("lookups")
        ),
        "site-days",
    )
    top_sites = top_per_group(daily_counts, ["date"], "lookups", "site", top_n)
    sort_keys = daily_counts.selectExpr(
        "date", "site", "struct(-lookups AS lead, site) AS standing"
    )
    bucket_bounds = (
        sort_keys.join(
            top_sites.selectExpr("date - 1 AS date", "site"), ["date", "site"]
        )
        .groupBy("date")
        .agg(F.expr("sort_array(collect_list(standing)) AS watched"))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("date").orderBy("mark"))
    previous_ranks = (
        join_skewed(sort_keys, bucket_bounds, ["date"])
        .filter("standing <= element_at(watched, -1)")
        .selectExpr("date", "filter(watched, mark -> mark >= standing)[0] AS mark")
        .groupBy("date", "mark")
        .count()
        .withColumn("previous_place", cumulative_count)
        .selectExpr(
            "date + 1 AS date",
            "mark.site",
            "previous_place",
            "-mark.lead AS previous_lookups",
        )
    )
    return (
        top_sites.join(previous_ranks, ["date", "site"], "left")
        .withColumn("day", day_text(F.col("date")))
        .selectExpr(
            "day",
            "site",
            "bigint(place) AS place",
            "lookups",
            "previous_place",
            "previous_lookups",
            "previous_place - place AS climb",
        )
    )
