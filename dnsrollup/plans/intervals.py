"""Range joins between integer intervals and points, implemented as hash joins.

Intervals are rows with ``key``, ``first``, ``last`` (both inclusive) and ``value``, and only match
points and intervals with the same key. Spark plans a plain ``BETWEEN`` join as a comparison of
every point with every interval of its key, so this module joins on aligned blocks instead. Results
are correct for any bigint bounds; partitioning is tuned for 32-bit addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsrollup.plans.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from dnsrollup.plans.ordering import with_previous
from dnsrollup.plans.scratch import materialize

BLOCK = ("key", "level", "block")

_BIGINT_BITS = 63
_LAST_ADDRESS = 2**32 - 1

# Overlaps are resolved within zones of 2**20 addresses. Zone -1 holds all negative numbers, and
# the last zone holds all numbers above the 32-bit address space.
_ZONE_BITS = 20
_LAST_ZONE = (_LAST_ADDRESS >> _ZONE_BITS) + 1
_ZONE_END = (
    f"if(zone = {_LAST_ZONE}, {2**_BIGINT_BITS - 1}, ((zone + 1) << {_ZONE_BITS}) - 1)"
)


def split_into_aligned_blocks(
    intervals: DataFrame, max_level: int | str = _BIGINT_BITS
) -> DataFrame:
    """Split each interval into the fewest aligned blocks, like an IP range into CIDR prefixes.

    A block holds the numbers ``n`` with ``n >> level == block``. There are at most two per level.
    """
    return (
        intervals.selectExpr("*", f"explode(sequence(0, {max_level})) AS level")
        .selectExpr(
            "*",
            "(first >> level) + int((first >> level << level) != first) AS low",
            "(last >> level) - int((~last >> level << level) != ~last) AS high",
        )
        .filter("low <= high")
        .selectExpr(
            "* EXCEPT (low, high)",
            "explode(array(if(low % 2 != 0, low, NULL), if(high % 2 = 0, high, NULL))) AS block",
        )
        .filter("block IS NOT NULL")
    )


def get_enclosing_blocks(
    points: DataFrame, point_col: str, max_level: int | str = _BIGINT_BITS
) -> DataFrame:
    """Return the block containing each point at every level.

    An interval contains the point if and only if ``split_into_aligned_blocks`` produces one of
    these blocks for that interval.
    """
    levels = points.selectExpr("*", f"explode(sequence(0, {max_level})) AS level")
    return levels.selectExpr("*", f"{point_col} >> level AS block")


def lookup_min_values(
    points: DataFrame,
    point_col: str,
    intervals: DataFrame,
    max_level: int | str = _BIGINT_BITS,
) -> DataFrame:
    """Return distinct ``points`` rows with the minimum ``value`` of matching intervals, or null.

    The cost is linear in the number of points plus intervals, however deeply the intervals nest.
    """
    min_value = F.expr("min(value) AS value")
    blocks = (
        split_into_aligned_blocks(intervals, max_level).groupBy(*BLOCK).agg(min_value)
    )
    return (
        get_enclosing_blocks(points, point_col, max_level)
        .join(blocks, list(BLOCK), "left")
        .filter("value IS NOT NULL OR level = 0")
        .groupBy(*points.columns)
        .agg(min_value)
    )


def resolve_overlaps(intervals: DataFrame) -> DataFrame:
    """Split intervals into disjoint ones, keeping the minimum ``value`` where they overlap."""
    first_zone, last_zone = (
        f"least(greatest({bound} >> {_ZONE_BITS}, -1), {_LAST_ZONE})"
        for bound in ("first", "last")
    )
    zone_intervals = intervals.selectExpr(
        "*", f"explode(sequence({first_zone}, {last_zone})) AS zone"
    ).selectExpr(
        "key",
        "zone",
        f"if(zone < 0, first, greatest(first, zone << {_ZONE_BITS})) AS first",
        f"least(last, {_ZONE_END}) AS last",
        "value",
    )
    boundaries = zone_intervals.selectExpr(
        "key",
        "zone",
        f"explode(if(last < {_ZONE_END}, array(first, last + 1), array(first))) AS cut",
    )
    max_level = f"if(zone IN (-1, {_LAST_ZONE}), {_BIGINT_BITS}, {_ZONE_BITS})"
    next_boundary = F.lead("cut").over(Window.partitionBy("key", "zone").orderBy("cut"))
    return (
        lookup_min_values(boundaries, "cut", zone_intervals, max_level)
        .withColumn("next_cut", next_boundary)
        .filter("value IS NOT NULL")
        .selectExpr(
            "key",
            "cut AS first",
            f"coalesce(next_cut - 1, {_ZONE_END}) AS last",
            "value",
        )
    )


def merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge disjoint intervals that are adjacent and have the same ``value``."""
    # Use decimals to avoid overflow when an interval ends at the maximum bigint.
    deltas_sql = (
        "stack(2, CAST(first AS DECIMAL(21)), 1, CAST(last AS DECIMAL(20)) + 1, -1)"
    )
    # The +1 and -1 deltas cancel at shared boundaries, leaving only the merged intervals' bounds.
    boundaries = (
        intervals.selectExpr("key", "value", f"{deltas_sql} AS (cut, step)")
        .groupBy("key", "value", "cut")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    zone = F.expr(f"cut DIV {2**_ZONE_BITS}")
    return (
        with_previous(boundaries, ["key", "value"], "cut", zone, ["cut"])
        .filter("step < 0")
        .selectExpr(
            "key", "bigint(previous.cut) AS first", "bigint(cut - 1) AS last", "value"
        )
    )


class AddressIndex:
    """Index for enriching a large table with the minimum interval ``value`` for each address.

    Disjoint intervals are bucketed in two tiers: narrow ones in buckets of 2**9 addresses, the
    rest in buckets of 2**18. This limits a bucket to 513 intervals for any input. A lookup is one
    hash probe per tier and never duplicates a row.

    The index is built once, at construction, and is broadcast if it is small enough.
    """

    _NARROW, _WIDE = 9, 18

    def __init__(
        self, intervals: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
    ) -> None:
        clamped = intervals.selectExpr(
            "key",
            f"greatest(first, -{_LAST_ADDRESS}) AS first",
            f"least(last, {_LAST_ADDRESS}) AS last",
            "value",
        ).filter("first <= last")
        tier = f"if(last - first < {2**self._NARROW}, {self._NARROW}, {self._WIDE})"
        buckets = resolve_overlaps(clamped).selectExpr(
            *(f"{name} AS _{name}" for name in ("key", "first", "last", "value")),
            f"explode(sequence({_bucket_sql('first', tier)}, {_bucket_sql('last', tier)}, 32)) AS _bucket",
        )
        self._buckets = broadcast_if_small(
            materialize(buckets, "index"), max_broadcast_rows
        )

    def attach(
        self, df: DataFrame, key: Column, address_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the value for each row's key and address, or null."""
        df = df.withColumns({"_wanted": key, output_col: F.lit(None)})
        for tier in (self._NARROW, self._WIDE):
            join_condition = F.expr(
                f"_key = _wanted AND _bucket = {_bucket_sql(address_col, tier)}"
                f" AND _first <= {address_col} AND {address_col} <= _last"
            )
            df = df.join(self._buckets, join_condition, "left").selectExpr(
                f"* EXCEPT ({output_col}, _key, _first, _last, _value, _bucket)",
                f"coalesce({output_col}, _value) AS {output_col}",
            )
        return df.drop("_wanted")


def _bucket_sql(address_col: str, tier: int | str) -> str:
    """Return SQL for a bucket ID that encodes the tier and the address's bucket within it."""
    return f"({address_col} >> {tier}) * 32 + {tier}"
