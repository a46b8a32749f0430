"""Tests that compare the interval joins with a brute-force point-in-interval search."""

import random

import pytest
from pyspark.sql import functions as F

from dnsrollup.operators.address_plan import flatten
from dnsrollup.plans.intervals import AddressIndex, split_into_aligned_blocks
from dnsrollup.sources.tables import read_table
from tests.support.awkward import LARGEST, SMALLEST
from tests.support.tables import make_df, collect_sorted_rows

INTERVAL_SCHEMA = "key STRING, first BIGINT, last BIGINT, value BIGINT"
BOUNDARIES = [0, 2**9, 2**10, 2**18, 2**20, 3 * 2**20, 2**32 - 2, -(2**24)]
POINTS = [boundary + offset for boundary in BOUNDARIES for offset in (-2, -1, 0, 1)]


def generate_random_intervals(count):
    rng = random.Random(count)
    bounds = [
        sorted(rng.choices([*POINTS, SMALLEST, LARGEST], k=2)) for _ in range(count)
    ]
    bounds_by_width = sorted(bounds, key=lambda pair: pair[1] - pair[0])
    return [
        (rng.choice("ab"), first, last, rank)
        for rank, (first, last) in enumerate(bounds_by_width)
    ]


def test_aligned_blocks_cover_interval_without_gaps_or_overlaps(spark):
    intervals = [*generate_random_intervals(50), ("a", SMALLEST, LARGEST, 50)]
    blocks = split_into_aligned_blocks(
        make_df(spark, intervals, INTERVAL_SCHEMA)
    ).collect()
    for _, first, last, value in intervals:
        spans = sorted(
            (b.block << b.level, 1 << b.level) for b in blocks if b.value == value
        )
        assert [start for start, _ in spans] + [last + 1] == [first] + [
            sum(span) for span in spans
        ]


@pytest.mark.parametrize("count, max_broadcast_rows", [(0, 10**6), (40, 10**6), (9, 0)])
def test_address_index_returns_minimum_matching_value(spark, count, max_broadcast_rows):
    intervals = generate_random_intervals(count)
    points = [(key, point) for key in "abc" for point in POINTS] * 2
    index = AddressIndex(make_df(spark, intervals, INTERVAL_SCHEMA), max_broadcast_rows)

    result_df = index.attach(
        make_df(spark, points, "key STRING, at BIGINT"), F.col("key"), "at", "found"
    )

    def get_min_value(key, point):
        matching_values = (
            row[3] for row in intervals if row[0] == key and row[1] <= point <= row[2]
        )
        return min(matching_values, default=None)

    assert collect_sorted_rows(result_df) == sorted(
        (*point, get_min_value(*point)) for point in points
    )


def test_flatten_is_idempotent(spark, awkward_tables):
    flattened_df = flatten(read_table(spark, awkward_tables, "ip_ranges"))
    rows = collect_sorted_rows(flattened_df)
    assert (
        collect_sorted_rows(flatten(spark.createDataFrame(rows, flattened_df.schema)))
        == rows
    )
