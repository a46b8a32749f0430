"""Client lookup, validation and cleanup for the network operator's manually maintained IP ranges.

When ranges overlap within a province, the narrowest takes precedence. Ties are broken by lowest
start address, then by smallest user type.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrollup.feeds import CLIENT, Feed
from dnsrollup.functions.addresses import ip_number
from dnsrollup.functions.lines import field_at
from dnsrollup.plans.columns import with_computed
from dnsrollup.plans.feed_values import with_feed_value
from dnsrollup.plans.intervals import (
    BLOCK,
    AddressIndex,
    split_into_aligned_blocks,
    resolve_overlaps,
    get_enclosing_blocks,
    merge_adjacent_intervals,
    lookup_min_values,
)

UNKNOWN_USER_TYPE = "-1"

_RANGE_COLUMNS = ["province", "int_startip", "int_endip", "user_type"]
# Sort key for the ranges that contain an address; the smallest takes precedence.
_PRECEDENCE = (
    "struct(CAST(int_endip AS DECIMAL(20)) - int_startip AS width,"
    " int_startip, user_type, int_endip)"
)
_LAST_BLOCK = 2**24 - 1


def filter_valid_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Return the ranges that have no null fields and whose start does not exceed their end."""
    return ip_ranges.filter(
        "int_startip <= int_endip AND user_type IS NOT NULL AND location_code IS NOT NULL"
    )


def find_invalid_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Return the ranges that fail validation, with the reason in ``problem``."""
    problem_expr = """CASE
        WHEN int_startip IS NULL OR int_endip IS NULL THEN 'missing_bound'
        WHEN user_type IS NULL THEN 'missing_user_type'
        WHEN location_code IS NULL THEN 'missing_location'
        WHEN int_startip > int_endip THEN 'start_above_end' END"""
    return ip_ranges.withColumn("problem", F.expr(problem_expr)).filter(
        "problem IS NOT NULL"
    )


def filter_ranges_for_feeds(ip_ranges: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the valid ranges for the feeds' provinces. The filter is pushed down to the source."""
    provinces = {feed.province for feed in feeds}
    codes = sorted(
        int(code) for code in provinces if re.fullmatch("0|-?[1-9][0-9]{0,9}", code)
    )
    return (
        filter_valid_ranges(ip_ranges)
        .filter(F.col("location_code").isin(codes))
        .selectExpr("string(location_code) AS province", *_RANGE_COLUMNS[1:])
    )


def with_province(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add the ``province`` for each row's ``topic``, or null if the topic has no feed."""
    return with_feed_value(
        df, "province", {feed.topic: feed.province for feed in feeds}
    )


class AddressPlan:
    """Maps client IPs to user types. The ranges are read once, at construction."""

    def __init__(self, ip_ranges: DataFrame, feeds: Sequence[Feed]) -> None:
        self.ranges = filter_ranges_for_feeds(ip_ranges, feeds)
        self.feeds = feeds
        self._index = AddressIndex(_as_intervals(self.ranges, "province"))

    def with_user_type(self, df: DataFrame, client_ip: Column) -> DataFrame:
        """Add ``ip_number``, the best-matching ``ip_range`` in ``province``, and its ``user_type``.

        The range and user type are null if no range contains the client IP. The row count is
        preserved.
        """
        df = with_computed(df, ip_number=ip_number(client_ip))
        matched = self._index.attach(df, F.col("province"), "ip_number", "ip_range")
        return matched.selectExpr("*", "ip_range.user_type AS user_type")

    def locate(self, lines: DataFrame) -> DataFrame:
        """Enrich split log lines with ``province`` and the ``with_user_type`` columns."""
        return self.with_user_type(with_province(lines, self.feeds), field_at(CLIENT))


def flatten(ip_ranges: DataFrame) -> DataFrame:
    """Return the minimal set of disjoint ranges that preserves every address's user type."""
    disjoint = resolve_overlaps(
        _as_intervals(filter_valid_ranges(ip_ranges), "location_code")
    )
    return merge_adjacent_intervals(
        disjoint.withColumn("value", F.col("value.user_type"))
    ).selectExpr(
        "key AS location_code",
        "first AS int_startip",
        "last AS int_endip",
        "value AS user_type",
    )


def find_range_conflicts(ip_ranges: DataFrame) -> DataFrame:
    """Return pairs of overlapping ranges with different user types in the same province.

    Two ranges overlap when one starts inside the other, which allows a hash join on aligned blocks.
    User types are compared per block before joining individual ranges, so the cost scales with the
    number of conflicts even when many ranges of the same type overlap.
    """
    ranges = _as_intervals(
        filter_valid_ranges(ip_ranges), "location_code", "user_type"
    ).distinct()
    blocks = split_into_aligned_blocks(ranges)
    b_ranges = ranges.selectExpr("key", "struct(first, last, value) AS b")
    start_blocks = get_enclosing_blocks(b_ranges, "b.first")
    return (
        start_blocks.join(blocks.select(*BLOCK, "value").distinct(), list(BLOCK))
        .filter("value != b.value")
        .join(blocks, [*BLOCK, "value"])
        .filter("struct(first, last, value) < b")
        .selectExpr(
            "key AS location_code",
            "first AS a_start",
            "last AS a_end",
            "value AS a_type",
            "b.first AS b_start",
            "b.last AS b_end",
            "b.value AS b_type",
            "try_add(try_subtract(least(last, b.last), b.first), 1) AS shared_addresses",
            """CASE WHEN first = b.first AND last = b.last THEN 'same'
                    WHEN first = b.first OR b.last <= last THEN 'nested'
                    ELSE 'partial' END AS relation""",
        )
    )


def compute_range_usage(enriched_lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the lines and active addresses matched to each range; 0 if it is unused or shadowed."""
    usage = (
        enriched_lines.filter("ip_range IS NOT NULL")
        .select("province", "ip_range.*", "ip_number")
        .groupBy(*_RANGE_COLUMNS)
        .agg(F.expr("count(*) AS lines"), F.expr("count(DISTINCT ip_number) AS active"))
    )
    return (
        ranges.distinct()
        .join(usage, _RANGE_COLUMNS, "left")
        .selectExpr(
            *_RANGE_COLUMNS,
            "coalesce(lines, 0) AS line_count",
            "coalesce(active, 0) AS active_addresses",
            "coalesce(active, 0) / double(CAST(int_endip AS DECIMAL(20)) - int_startip + 1)"
            " AS utilization",
        )
    )


def find_unmatched_blocks(enriched_lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return /24 blocks with unmatched clients, and the nearest range's distance and user type.

    Three candidates are looked up per block: an overlapping range, the closest range below it and
    the closest range above it.
    """
    blocks = (
        enriched_lines.filter("province IS NOT NULL AND ip_range IS NULL")
        .groupBy("province", F.expr("ip_number >> 8 << 8 AS block_start"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT ip_number) AS clients"),
        )
        .selectExpr("*", "explode(array('overlapping', 'below', 'above')) AS side")
        .selectExpr("*", "side || province AS key", "block_start >> 8 AS number")
    )
    # For each side, emit the span of blocks a range is a candidate for, and its rank as a candidate.
    candidates = ranges.selectExpr(
        "*",
        f"""stack(3,
            'overlapping', int_startip >> 8, int_endip >> 8, 0L,
            'below', (int_endip >> 8) + 1, {_LAST_BLOCK}L, ~int_endip,
            'above', 0L, (int_startip >> 8) - 1, int_startip) AS (side, first, last, rank)""",
    ).selectExpr(
        "side || province AS key",
        "greatest(first, 0) AS first",
        f"least(last, {_LAST_BLOCK}) AS last",
        "struct(rank, user_type) AS value",
    )
    distance = """CASE side WHEN 'below' THEN try_subtract(block_start, ~value.rank)
                            WHEN 'above' THEN value.rank - block_start - 255
                            ELSE value.rank END"""
    return (
        lookup_min_values(blocks, "number", candidates, _LAST_BLOCK.bit_length())
        .selectExpr("*", f"{distance} AS distance")
        .groupBy("province", "block_start", "line_count", "clients")
        .agg(
            F.expr(
                "min(struct(distance, value.user_type)) FILTER (WHERE distance >= 0) AS best"
            )
        )
        .selectExpr(
            "* EXCEPT (best)",
            "best.distance AS nearest_distance",
            "best.user_type AS nearest_user_type",
        )
    )


def _as_intervals(
    ranges: DataFrame, key_col: str, value_expr: str = _PRECEDENCE
) -> DataFrame:
    return ranges.selectExpr(
        f"{key_col} AS key",
        "int_startip AS first",
        "int_endip AS last",
        f"{value_expr} AS value",
    )
