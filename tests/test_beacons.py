"""Tests for beacon detection: shuffle volume and merging client-domain pairs across days."""

from itertools import accumulate

from dnsrollup.functions.times import DAY, HOUR
from dnsrollup.jobs import security
from dnsrollup.operators.threats import detect_beacons
from tests.support.compare import assert_matches_reference
from tests.support.stages import count_shuffled_rows
from tests.support.tables import (
    after_noon,
    make_df,
    line,
    messages,
    collect_sorted_rows,
    write_tables,
)


def lookups(spark, seconds_by_pair):
    rows = [
        (*pair, str(second // DAY), second)
        for pair, seconds in seconds_by_pair.items()
        for second in seconds
    ]
    return make_df(
        spark, rows, "client STRING, domain STRING, day STRING, second BIGINT"
    )


def test_single_lookups_are_shuffled_at_most_twice(spark):
    single_lookups_df = lookups(
        spark, {("10.0.0.1", f"d{i}.com"): [i] for i in range(1000)}
    )
    assert (
        count_shuffled_rows(spark, detect_beacons(single_lookups_df).collect)
        <= 2 * 1000
    )


def test_hot_key_shuffles_only_a_few_rows_per_day(spark):
    hot_key_df = spark.range(0, 2 * DAY, 1, 2).selectExpr(
        "'10.0.0.1' AS client",
        "'a.com' AS domain",
        f"string(id DIV {DAY}) AS day",
        "id AS second",
    )
    beacons_df = detect_beacons(hot_key_df.union(hot_key_df), min_gap=1)
    assert count_shuffled_rows(spark, beacons_df.collect) < 20
    assert collect_sorted_rows(beacons_df, "times", "typical_gap", "regular_gaps") == [
        (2 * DAY, 1, 2 * DAY - 1)
    ]


def test_aggregates_equal_gaps_across_days_despite_duplicate_and_malformed_lines(
    spark, tmp_path
):
    gaps_by_domain = {
        "hourly.com": [HOUR] * 70,
        "weekly.com": [7 * DAY] * 7,
        "tied.com": [5 * HOUR, 5 * HOUR + 60] * 8,
        "paused.com": ([60] * 4 + [3 * DAY]) * 3,
        "uneven.com": ([60] * 3 + [3 * DAY]) * 3,
        "short.com": [DAY] * 6,
    }
    lines = [
        line(domain=domain, time=after_noon(second))
        for domain, gaps in gaps_by_domain.items()
        for second in accumulate(gaps, initial=0)
    ]
    # The malformed lines are synthetic.
    data_dir = write_tables(
        tmp_path, dns_messages=messages([*lines, None, "", "|||"]) * 2
    )
    beacons_df = security.periodic_lookups(spark, data_dir)
    assert_matches_reference(beacons_df, "periodic_lookups", data_dir)
    assert collect_sorted_rows(
        beacons_df, "domain", "times", "typical_gap", "regular_gaps"
    ) == [
        ("hourly.com", 71, HOUR, 70),
        ("paused.com", 16, 60, 12),
        ("tied.com", 17, 5 * HOUR, 16),
        ("weekly.com", 8, 7 * DAY, 7),
    ]


def test_groups_null_keys_and_returns_no_rows_for_empty_input(spark):
    lookup_seconds = range(0, 480, 60)
    beacons_df = detect_beacons(
        lookups(
            spark, {(None, "a.com"): lookup_seconds, ("10.0.0.1", None): lookup_seconds}
        )
    )
    expected = [(None, "a.com", 8), ("10.0.0.1", None, 8)]
    assert collect_sorted_rows(beacons_df, "client", "domain", "times") == expected
    assert collect_sorted_rows(detect_beacons(lookups(spark, {}))) == []
