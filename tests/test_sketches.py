"""Compare sketch estimates with exact results, on test tables and on groups that fill a sketch."""

from collections import Counter, defaultdict
from datetime import timedelta

from dnsrollup.jobs import reports
from dnsrollup.operators import sketches
from tests.support.compare import run_reference_query


def test_distinct_clients_at_every_grain(spark, medium_tables):
    clients = defaultdict(list)
    for row in run_reference_query("site_lookups", medium_tables).to_pylist():
        periods = {
            "hour": f"{row['event_time']:%Y%m%d%H}",
            "day": row["day"],
            "all": "all",
        }
        for grain, period in periods.items():
            clients[row["site"], grain, period].append(row["client"])

    estimates = reports.approx_distinct_clients(spark, medium_tables).collect()

    assert sorted(row[:3] for row in estimates) == sorted(clients)
    for row in estimates:
        exact_count = len(set(clients[row[:3]]))
        assert row.lookups == len(clients[row[:3]])
        assert abs(row.clients - exact_count) <= max(0.05 * exact_count, 2)


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    lookups_df = spark.range(400_000).selectExpr(
        "'a.com' AS site",
        "'19700101' AS day",
        "id DIV 50 AS second",
        "string(id % 250000) AS client",
    )
    hourly_df = sketches.build_hourly_audience_sketches(lookups_df)
    overall = sketches.estimate_audiences(hourly_df).filter("grain = 'all'").first()
    assert abs(overall.clients - 250_000) <= 0.05 * 250_000
    assert all(len(row.audience) < 9000 for row in hourly_df.collect())


def test_heavy_hitters_on_edge_case_tables(spark, awkward_tables):
    lookups = run_reference_query("lookup_events", awkward_tables).to_pylist()
    exact_counts = Counter((row["topic"], row["domain"]) for row in lookups)
    assert_heavy_hitters(
        reports.approx_heavy_domains(spark, awkward_tables), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    domain_expr = """CASE WHEN id % 1000 < 5 THEN 'heavy' WHEN id % 1000 < 8 THEN 'light'
                     WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END AS domain"""
    lookups_df = spark.range(400_000).selectExpr("'north' AS topic", domain_expr)
    exact_counts = Counter(zip(*lookups_df.toArrow().to_pydict().values()))
    assert_heavy_hitters(sketches.find_heavy_hitters(lookups_df), exact_counts)


def assert_heavy_hitters(estimates_df, exact_counts):
    totals = Counter(topic for topic, _ in exact_counts.elements())
    heavy_hitters = {(row.topic, row.domain): row for row in estimates_df.collect()}
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * totals[key[0]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert row.total_lookups == totals[row.topic]
        assert exact_counts[key] >= 0.004 * row.total_lookups
        assert abs(row.lookups - exact_counts[key]) <= 0.001 * row.total_lookups


def test_delay_quantiles_on_edge_case_tables(spark, awkward_tables):
    delays = defaultdict(list)
    for row in run_reference_query("lookup_events", awkward_tables).to_pylist():
        delay = (row["arrived_at"] - row["event_time"]) // timedelta(seconds=1)
        delays[row["topic"], f"{row['arrived_at']:%Y%m%d}"].append(delay)
    assert_quantiles(reports.arrival_delay_quantiles(spark, awkward_tables), delays)


def test_delay_quantiles_on_high_volume_day(spark):
    lookups_df = spark.range(300_000).selectExpr(
        "'north' AS topic",
        "TIMESTAMP_NTZ '2024-01-01 12:00:00' AS arrived_at",
        "timestampadd(SECOND, -(id * 7919 % 300000), arrived_at) AS event_time",
    )
    assert_quantiles(
        sketches.estimate_delay_quantiles(lookups_df),
        {("north", "20240101"): range(300_000)},
    )


def assert_quantiles(estimates_df, delays):
    rows = estimates_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(delays)
    for row in rows:
        sorted_delays = sorted(delays[row[:2]])
        size = len(sorted_delays)
        assert (row.lookups, row.min_delay, row.max_delay) == (
            size,
            sorted_delays[0],
            sorted_delays[-1],
        )
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            ranks = [
                rank for rank, delay in enumerate(sorted_delays, 1) if delay == estimate
            ]
            assert any(
                abs(rank - quantile * size) <= 0.002 * size + 1 for rank in ranks
            )
