"""Simulation of resolver caches over the logged lookups.

An answered lookup that misses the cache creates an entry, so each entry depends on the previous
one. This sequential step runs per resolver and domain over bitmaps of the seconds with an answer:
1,440 64-bit words per day, regardless of lookup volume. Everything else is aggregated in parallel.

Keys have high cardinality here, so map-side aggregation would hold a whole split in memory for
little benefit. Rows are repartitioned first instead, with a partition count based on data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrollup.functions.times import DAY, MINUTE
from dnsrollup.plans.scratch import materialize
from dnsrollup.plans.sizing import partitions_for_rows, partitions_for_scan

CACHE_TTLS = (60, 300, 3600)

_RESOLVER_KEYS = ["topic", "msg_key"]
_DOMAIN_KEYS = [*_RESOLVER_KEYS, "domain"]


def simulate_caches(lookups: DataFrame, ttls: Sequence[int] = CACHE_TTLS) -> DataFrame:
    """Compute ``lookups``, ``hits``, ``hit_rate`` and ``peak_entries`` per resolver and TTL.

    Messages are deduplicated, and each resolver's lookups are ordered by time, partition and offset.
    Any lookup that finds an unexpired entry is a hit, even if unanswered. Hits do not reset the TTL.
    """
    if not ttls or min(ttls) < 1:
        raise ValueError("give at least one lifetime, each of a second or more")
    ttl = F.explode(F.lit(sorted(set(ttls)))).alias("ttl_seconds")
    lookup_counts = materialize(_count_lookups_per_second(lookups), "cache-seconds")
    # Each per-second row creates at most one cache entry per TTL.
    n_partitions = partitions_for_rows(
        lookup_counts.sparkSession, lookup_counts.count() * len(set(ttls))
    )
    bitmaps = _build_answer_bitmaps(
        lookup_counts, min(MINUTE, *ttls), n_partitions
    ).select("*", ttl)
    entries = bitmaps.selectExpr(
        *_DOMAIN_KEYS, "ttl_seconds", f"explode_outer({_ENTRY_STARTS}) AS start"
    )
    entries = materialize(entries, "cache-entries")

    join_keys = [*_RESOLVER_KEYS, "ttl_seconds"]
    totals = lookup_counts.groupBy(*_RESOLVER_KEYS).agg(
        F.expr("sum(lookups) AS lookups"), F.expr("sum(leading) AS leading")
    )
    cached_seconds = _get_cached_seconds(
        lookup_counts.filter("leading > 0").select("*", ttl), entries, n_partitions
    )
    hits_expr = "lookups - leading + coalesce(covered, 0) - coalesce(entries, 0)"
    return (
        totals.select("*", ttl)
        .join(
            cached_seconds.groupBy(*join_keys).agg(F.expr("sum(leading) AS covered")),
            join_keys,
            "left",
        )
        .join(_compute_peak_entries(entries, n_partitions), join_keys, "left")
        .selectExpr(
            *join_keys,
            "lookups",
            f"{hits_expr} AS hits",
            f"({hits_expr}) / lookups AS hit_rate",
            "coalesce(peak_entries, 0) AS peak_entries",
        )
    )


def _count_lookups_per_second(lookups: DataFrame) -> DataFrame:
    """Count deduplicated ``lookups`` per resolver, domain and second.

    ``leading`` counts those before the second's first answered lookup, or all if none is answered.
    """
    position = "struct(partition_id, msg_offset)"
    per_second_window = Window.partitionBy(*_DOMAIN_KEYS, "second")
    first_answer = F.expr(f"min(if(is_unanswered, NULL, {position}))").over(
        per_second_window
    )
    return (
        lookups.filter("msg_key IS NOT NULL")
        .select(*_DOMAIN_KEYS, "second", "partition_id", "msg_offset", "is_unanswered")
        .repartition(partitions_for_scan(lookups), *_DOMAIN_KEYS, "second")
        .distinct()
        .withColumn("first_answer", first_answer)
        .groupBy(*_DOMAIN_KEYS, "second")
        .agg(
            F.expr("count(*) AS lookups"),
            F.expr(f"count_if(coalesce({position} < first_answer, true)) AS leading"),
        )
    )


def _build_answer_bitmaps(
    lookup_counts: DataFrame, width: int, n_partitions: int
) -> DataFrame:
    """Build bitmaps of the answered seconds per resolver and domain.

    ``days`` holds one array of bitmaps per day, all in time order. A bitmap spans ``width`` seconds.
    """
    return (
        lookup_counts.filter("lookups > leading")
        .selectExpr(
            *_DOMAIN_KEYS, "second", f"(second - second % {width}) DIV {DAY} AS day"
        )
        .repartition(n_partitions, *_DOMAIN_KEYS, "day")
        .groupBy(*_DOMAIN_KEYS, "day", F.expr(f"second - second % {width} AS opens"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int(second % {width}))) AS bits"))
        .groupBy(*_DOMAIN_KEYS, "day")
        .agg(F.expr("sort_array(collect_list(struct(opens, bits))) AS bitmaps"))
        .repartition(n_partitions, *_DOMAIN_KEYS)
        .groupBy(*_DOMAIN_KEYS)
        .agg(F.expr("sort_array(collect_list(bitmaps)) AS days"))
    )


# A bitmap spans no more than one TTL, so it creates at most one entry: at its first answered second
# by which the previous entry has expired.
_LATEST_ENTRY_START = "coalesce(try_element_at(today, -1), try_element_at(earlier, -1))"
_BITS_AFTER_EXPIRY = (
    f"(bitmap.bits & shiftleft(-1L, int(least(greatest({_LATEST_ENTRY_START} + ttl_seconds - bitmap.opens, 0),"
    f" {MINUTE}))))"
)
_ENTRY_STARTS = f"""
    aggregate(days, CAST(array() AS ARRAY<BIGINT>), (earlier, bitmaps) -> earlier || aggregate(
        bitmaps, CAST(array() AS ARRAY<BIGINT>), (today, bitmap) -> if(
            {_BITS_AFTER_EXPIRY} = 0,
            today,
            today || array(bitmap.opens + bit_count(({_BITS_AFTER_EXPIRY} & -{_BITS_AFTER_EXPIRY}) - 1)))))"""


def _get_cached_seconds(
    lookup_counts: DataFrame, entries: DataFrame, n_partitions: int
) -> DataFrame:
    """Return the seconds covered by an earlier, unexpired entry. Each joins at most two entries."""
    join_keys = [*_DOMAIN_KEYS, "ttl_seconds", "period"]
    periods = (
        "explode(sequence(start DIV ttl_seconds, start DIV ttl_seconds + 1)) AS period"
    )
    return (
        lookup_counts.selectExpr("*", "second DIV ttl_seconds AS period")
        .repartition(n_partitions, *join_keys)
        .join(
            entries.selectExpr("*", periods)
            .repartition(n_partitions, *join_keys)
            .hint("merge"),
            join_keys,
        )
        .filter("start < second AND second < start + ttl_seconds")
    )


def _compute_peak_entries(entries: DataFrame, n_partitions: int) -> DataFrame:
    """Count total and peak concurrent entries per cache. The running sum is partitioned by day."""
    group_keys = [*_RESOLVER_KEYS, "ttl_seconds"]
    days = f"explode(sequence(start DIV {DAY}, (start + ttl_seconds - 1) DIV {DAY})) AS day"
    deltas = f"""stack(2, start, count, if(start DIV {DAY} = day, count, 0),
                         start + ttl_seconds, -count, 0L) AS (moment, step, made)"""
    live_count = F.sum("step").over(
        Window.partitionBy(*group_keys, "day").orderBy("moment")
    )
    return (
        entries.repartition(n_partitions, *group_keys, "start")
        .groupBy(*group_keys, "start")
        .count()
        .selectExpr("*", days)
        .selectExpr(*group_keys, "day", deltas)
        .repartition(n_partitions, *group_keys, "day")
        .withColumn("live", live_count)
        .groupBy(*group_keys)
        .agg(F.expr("sum(made) AS entries"), F.expr("max(live) AS peak_entries"))
    )
