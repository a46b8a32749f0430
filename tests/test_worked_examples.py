"""Check each job's tie-breaking and threshold boundaries against hand-computed results."""

from datetime import datetime

import pytest

from dnsrollup.jobs.catalog import all_jobs
from tests.support.tables import (
    NOON,
    after_noon,
    make_counter_row,
    line,
    messages,
    collect_sorted_rows,
    write_tables,
)

SECONDS_PER_DAY = 24 * 3600
TODAY, HOME = "20240101", "750000"


@pytest.fixture
def run(spark, tmp_path, request):
    """Return a helper that runs a job on the given tables and returns its sorted rows.

    The job is looked up by test name, so tests must be named ``test_<job_name>``.
    """
    job = all_jobs()[request.node.name.removeprefix("test_")]

    def run_job(lines=(), **tables):
        tables.setdefault("dns_messages", messages(lines))
        return collect_sorted_rows(job(spark, write_tables(tmp_path, **tables)))

    return run_job


def host(host_id):
    return f"10.0.0.{host_id}"


def test_reject_funnel(run):
    lines = [line(), line(), line("10.9.9.9")]
    lines += [line("10.9.9.9", "localhost"), line("x", "localhost")]
    assert run(lines) == [
        ("north", TODAY, "counted", 2, 0.4),
        ("north", TODAY, "field_0", 1, 0.2),
        ("north", TODAY, "invalid_domain", 1, 0.2),
        ("north", TODAY, "unmatched_ip", 1, 0.2),
    ]


def test_domain_levels(run):
    domains = [
        "a.com",
        "A.com.",
        "x.a.com",
        "y.a.com",
        "x.b.com.cn",
        "a.ru",
        "localhost",
    ]
    assert run(line(domain=domain) for domain in domains) == [
        (-1, 1, 1, 1),
        (1, 1, 1, 2),
        (2, 3, 2, 3),
    ]


def test_cdn_candidates(run):
    domains = [f"{origin}.com.new.net" for origin in ("a", "www.a", "b", "c")]
    domains += [f"{origin}.com.few.net" for origin in ("a", "www.a", "b")]
    domains += [f"{origin}.com.examplecdn.net" for origin in "abc"]
    assert run(line(domain=domain) for domain in domains) == [
        ("new.net", 3, 4, 4, "a.com.new.net")
    ]


def test_ip_range_conflicts(run):
    ranges = [
        (0, 9, "1", 1),
        (0, 9, "1", 1),
        (9, 20, "2", 1),
        (21, 30, "3", 1),
        (25, 30, "4", 1),
    ]
    ranges += [(0, 9, "5", 2), (0, 9, "10", 2), (5, 6, "1", 1), (8, 2, "7", 1)]
    assert run(ip_ranges=ranges) == [
        (1, 0, 9, "1", 9, 20, "2", 1, "partial"),
        (1, 21, 30, "3", 25, 30, "4", 6, "nested"),
        (2, 0, 9, "10", 0, 9, "5", 10, "same"),
    ]


def test_ip_range_usage(run):
    ranges = [(0, 9, "1", 750000), (2, 3, "2", 750000), (2, 3, "3", 750000)]
    lines = [
        line("0.0.0.2"),
        line("0.0.0.258", "localhost"),
        line("0.0.0.9"),
        line("0.0.0.10"),
    ]
    assert run(lines, ip_ranges=ranges) == [
        (HOME, 0, 9, "1", 1, 1, 0.1),
        (HOME, 2, 3, "2", 2, 1, 0.5),
        (HOME, 2, 3, "3", 0, 0, 0),
    ]


def test_unmatched_client_blocks(run):
    ranges = [(0, 246, "2", 750000), (521, 600, "10", 750000)]
    clients = ["0.0.0.246", "0.0.0.247", "0.0.1.0", "0.0.1.0", "0.0.1.255"]
    assert run(map(line, clients), ip_ranges=ranges) == [
        (HOME, 0, 1, 1, 0, "2"),
        (HOME, 256, 3, 2, 10, "10"),
    ]


def test_range_change_impact(run):
    old_ranges = [(1, 4, "1", 750000)]
    new_ranges = [
        (2, 5, "1", 750000),
        (3, 3, "6", 750000),
        (4, 4, "-1", 750000),
        (6, 6, "-1", 750000),
    ]
    rows = run(
        (line(f"0.0.0.{n}") for n in range(8)),
        ip_ranges=old_ranges,
        ip_ranges_edited=new_ranges,
    )
    assert [row[5:] for row in rows] == [
        ("-1", "1", "gained", 1),
        ("1", "-1", "lost", 2),
        ("1", "6", "moved", 1),
    ]


def test_consumer_lag_history(run):
    message_rows = messages([None] * 10) + messages([None] * 5, 10, after_noon(3600))
    commits = [(2, "g", "north", 0, 4, NOON), (1, "g", "north", 0, 8, NOON)]
    rows = run(
        dns_messages=message_rows,
        offset_commits=[*commits, (3, "g", "north", 0, 16, after_noon(7200))],
    )
    assert [row[3:] for row in rows] == [
        (NOON, 2, 4, 10, 6, False),
        (after_noon(3600), 0, 4, 15, 11, True),
        (after_noon(7200), 1, 16, 15, -1, False),
    ]


def test_resume_positions(run):
    commits = [("count_north", 0, 9), ("count_north", 0, 5), ("count_north", 1, 4)]
    commits += [("count_north", 2, 9), ("count_north", 2, None), ("audit", 3, 7)]
    rows = run(
        dns_messages=messages([None] * 7) * 2,
        offset_commits=[
            (n, group, "north", *partition_offset, NOON)
            for n, (group, *partition_offset) in enumerate(commits)
        ],
        retention_marks=[
            ("north", partition, NOON, offset)
            for partition in range(3)
            for offset in (5, 1)
        ],
    )
    assert [row[1:] for row in rows] == [
        (0, 5, 5, "saved", 5, 0, 2),
        (1, 4, 5, "expired", 5, 1, 0),
        (2, None, 5, "unsaved", 5, 0, 0),
        (3, None, 0, "unsaved", 0, 0, 0),
    ]


def test_offset_gaps(run):
    message_rows = [
        row
        for offset in (5, 6, 6, 8, 2**33)
        for row in messages([None], offset, after_noon(offset % 100))
    ]
    assert run(dns_messages=message_rows + messages([None], 7, partition=1)) == [
        ("north", 0, 7, 8, 1, after_noon(6), after_noon(8)),
        ("north", 0, 9, 2**33, 2**33 - 9, after_noon(8), after_noon(92)),
    ]


def test_resolver_silences(run):
    arrivals = [("a", 0), ("a", 1800), ("a", 3600.5), ("b", 3601), (None, 5401)]
    message_rows = [
        ("north", 0, offset, after_noon(second), key, None)
        for offset, (key, second) in enumerate(arrivals)
    ]
    assert run(dns_messages=message_rows) == [
        ("north", "a", after_noon(1800), after_noon(3600.5), 1800, False),
        ("north", "a", after_noon(3600.5), after_noon(5401), 1800, True),
    ]


def test_counter_table_audit(run):
    valid_key = make_counter_row(domain="b.com")[0]
    invalid_key = "00000000|13|2024010112|a.com|NULL|3|-1|1|750000"
    counters = [make_counter_row(count="9" * 18), (valid_key, "1" * 19, None)]
    counters += [(invalid_key, "1", TODAY), ("a|b", " 1")]
    assert set(run(stored_counters=counters)) == {
        (valid_key, "bad_count"),
        (valid_key, "bad_day"),
        (invalid_key, "bad_salt"),
        (invalid_key, "bad_time"),
        ("a|b", "bad_count"),
        ("a|b", "bad_shape"),
    }


def test_traffic_cube(run):
    rows = run(
        stored_counters=[
            make_counter_row(count=2),
            make_counter_row(count=3, answer="-1", user_type="2"),
        ]
    )
    assert rows == [
        (day, province, *user_type_totals)
        for day in (None, TODAY)
        for province in (None, HOME)
        for user_type_totals in [(None, 5, 3, 1), ("1", 2, 0, 1), ("2", 3, 3, 1)]
    ]


def test_peak_slot_load(run):
    load_by_slot = {**dict.fromkeys(range(13), 1), 50: 20, 100: 20}
    counters = [
        make_counter_row(after_noon(slot * 300), count=load)
        for slot, load in load_by_slot.items()
    ]
    assert run(
        stored_counters=[
            *counters,
            make_counter_row(after_noon(SECONDS_PER_DAY / 2), count=7),
        ]
    ) == [
        (HOME, TODAY, 53, 20, after_noon(50 * 300), 1, 20, after_noon(39 * 300)),
        (HOME, "20240102", 7, 7, datetime(2024, 1, 2), 0, 7, datetime(2024, 1, 2)),
    ]


def test_site_rank_movers(run):
    counters = [make_counter_row(domain=f"s{n:03d}.com") for n in range(101)]
    counters += [
        make_counter_row(after_noon(SECONDS_PER_DAY), "www.s100.com", 5),
        make_counter_row(after_noon(3 * SECONDS_PER_DAY), "s100.com"),
    ]
    assert run(stored_counters=counters)[99:] == [
        (TODAY, "s099.com", 100, 1, None, None, None),
        ("20240102", "s100.com", 1, 5, 101, 1, 100),
        ("20240104", "s100.com", 1, 1, None, None, None),
    ]


def test_answer_locality(run):
    answer_counts = {
        "10.0.200.127": 1,
        "10.0.200.128": 2,
        "11.0.0.0": 3,
        "10.0.0.01": 4,
    }
    counters = [
        make_counter_row(count=count, answer=answer)
        for answer, count in answer_counts.items()
    ]
    rows = run(stored_counters=[*counters, make_counter_row(count=0, user_type="2")])
    assert [row[2:] for row in rows] == [
        ("1", "no_address", 4, 0.4),
        ("1", "other_province", 2, 0.2),
        ("1", "outside", 3, 0.3),
        ("1", "same_province", 1, 0.1),
        ("2", "outside", 0, None),
    ]


def test_answer_change_history(run):
    answers = [
        (0, "10.0.0.1"),
        (0, "9.0.0.1"),
        (1, "-1"),
        (2, "10.0.0.1"),
        (3, "9.0.0.1"),
    ]
    counters = [
        make_counter_row(after_noon(day * SECONDS_PER_DAY), answer=answer)
        for day, answer in [*answers, (4, "10.0.0.1")]
    ]
    assert [row[1:] for row in run(stored_counters=counters)] == [
        (TODAY, "20240103", "10.0.0.1", 2, "20240104"),
        ("20240104", "20240104", "9.0.0.1", 1, "20240105"),
        ("20240105", "20240105", "10.0.0.1", 1, None),
    ]


def test_province_answer_divergence(run):
    answers = [
        ("1", "1.1.1.1"),
        ("2", "1.1.1.255"),
        ("3", "1.1.2.1"),
        ("3", "1.1.10.1"),
    ]
    counters = [
        make_counter_row(answer=answer, province=province)
        for province, answer in answers
    ]
    counters += [
        make_counter_row(domain="b.com", answer=answer, province=province)
        for province, answer in answers[1:]
    ]
    assert run(stored_counters=counters) == [
        (TODAY, "www.example.com", "3", 2, 2, "1.1.10.1", 2)
    ]


def test_answer_ip_hosting(run):
    lookups = [
        ("b.com", "1.1.1.1;1.1.1.1"),
        ("x.b.com", "1.1.1.01;1.1.1.1"),
        ("c.com", ";"),
    ]
    lookups += [("a.com", "2.2.2.2;1.1.1.1")] * 2
    assert run(line(domain=domain, answers=answers) for domain, answers in lookups) == [
        ("1.1.1.1", 4, 2, 3, 2, "a.com", 0.5),
        ("2.2.2.2", 2, 2, 1, 1, "a.com", 1),
    ]


def test_site_daily_traffic(run):
    lines = [line(host(1), "a.com"), line(host(1), "A.COM", answers="1.1.1.256")]
    lines += [line(host(2), "x.y.a.com.examplecdn.net")] * 2 + [line(domain="x.a.ru")]
    assert run(lines) == [
        (TODAY, "a.com", 4, 2, 2, 1, 0.25, 3),
        (TODAY, "x.a.ru", 1, 1, 1, 0, 0, -1),
    ]


def test_client_daily_profiles(run):
    lookups = [("b.com", 0), ("b.com", 299), ("a.com", 300), ("x.a.com", 300)]
    lines = [line(host(1), domain, after_noon(second)) for domain, second in lookups]
    message_rows = messages([*lines, line("8.8.8.8", "a.com", answers=";")]) + messages(
        lines, topic="lost"
    )
    assert run(dns_messages=message_rows) == [
        (TODAY, HOME, host(1), "1", 4, 2, 2, 0, NOON, after_noon(300), "a.com"),
        (TODAY, HOME, "8.8.8.8", None, 1, 1, 1, 1, NOON, NOON, "a.com"),
    ]


def test_cdn_traffic_share(run):
    lines = [
        line(domain="a.com.testedge.com.examplecdn.net", answers="1.1.1.1;2.2.2.2")
    ] * 2
    assert run([*lines, line(domain="own.testedge.com", answers=";"), line()]) == [
        (TODAY, "examplecdn.net", 2, 1, 2, 0.5),
        (TODAY, "testedge.com", 1, 0, 0, 0.25),
    ]


def test_retry_rates(run):
    lines = [
        line(time=after_noon(-1), answers=";"),
        *(line(time=after_noon(second)) for second in (4, 9, 15)),
    ]
    assert run(
        dns_messages=messages([*lines, line(host(2), time=after_noon(15))]) * 2
    ) == [
        ("north", after_noon(-3600), 1, 0, 0, 0),
        ("north", NOON, 4, 2, 1, 0.5),
    ]


def test_anonymous_traffic_release(run):
    lines = [line(host(n), "www.a.com") for n in range(5)]
    lines += [line(host(n), "rare.a.com") for n in range(4)] * 2
    lines += [line(host(n), f"own{n}.b.com") for n in range(5)]
    assert [row[2:] for row in run(lines)] == [
        ("domain", "www.a.com", 5, 5),
        ("other", "*", 8, 4),
        ("site", "b.com", 5, 5),
    ]


def test_domain_traffic_spikes(run):
    lookups = [("a.com", 0, 9), ("b.com", 0, 24), ("b.com", 12, 10), ("c.com", 0, 23)]
    lookups += [("c.com", 12, 10), ("d.com", 0, 24), ("d.com", 13, 10)]
    rows = run(
        line(host(1), domain, after_noon(slot * 300))
        for domain, slot, count in lookups
        for _ in range(count)
    )
    assert rows == [
        ("b.com", NOON, 24, 1, 0),
        ("c.com", NOON, 23, 1, 0),
        ("c.com", after_noon(3600), 10, 1, 23 / 12),
        ("d.com", NOON, 24, 1, 0),
        ("d.com", after_noon(3900), 10, 1, 0),
    ]


def test_fast_flux_domains(run):
    ip_pairs = [f"1.{n}.0.1;1.{n}.0.2" for n in range(5)]
    answers_by_domain = {
        "enough.com": [*ip_pairs, "1.0.0.2;1.0.0.1", ";"],
        "servers.com": [*ip_pairs[:4], "1.4.0.1"],
        "networks.com": [*ip_pairs[:4], "1.3.1.1;1.3.1.2"],
        "sets.com": [*ip_pairs[:3], ";".join(ip_pairs[3:])],
    }
    lines = [
        line(domain=domain, answers=answers)
        for domain, answer_sets in answers_by_domain.items()
        for answers in answer_sets
    ]
    assert run(lines) == [(TODAY, "enough.com", 6, 10, 5, 5)]


def test_tunnel_suspects(run):
    payloads = [
        ("a" * 15 + "b" * 15 + "a" * 15 + "b" * 15)[n : n + 30] for n in range(20)
    ]
    domains = [f"{payload[:10]}.{payload[10:]}.t.com" for payload in payloads]
    domains_by_host = {
        1: [*domains, domains[0], "t.com"],
        2: domains[1:],
        3: [domains[0][1:], *domains[1:]],
    }
    lines = [
        line(host(host_id), domain)
        for host_id, host_domains in domains_by_host.items()
        for domain in host_domains
    ]
    assert run(lines) == [(TODAY, host(1), "t.com", 21, 20, 600, pytest.approx(1))]


def test_periodic_lookups(run):
    intervals_by_host = {
        1: [30] * 6 + [27, 33, 34, 100, 0],
        2: [30] * 7 + [34] * 3,
        3: [29] * 7,
        4: [30] * 6,
        5: [60] * 4 + [66] * 4,
    }
    lines = [
        line(host(host_id), time=after_noon(sum(intervals[:i])))
        for host_id, intervals in intervals_by_host.items()
        for i in range(len(intervals) + 1)
    ]
    assert run(lines) == [
        (host(1), "www.example.com", 11, NOON, after_noon(374), 30, 8),
        (host(5), "www.example.com", 9, NOON, after_noon(504), 60, 8),
    ]


def test_lookalike_sites(run):
    popular_sites = ["bank.com", "banq.com", *(f"popular{n}.org" for n in range(98))]
    candidate_sites = [
        "abnk.com",
        "abnk.com",
        "ban.com",
        "banks.com",
        "bank.cm",
        "nabk.com",
    ]
    lines = [
        line(host(n), site) for site in [*popular_sites, "zank.com"] for n in (1, 2)
    ]
    assert run(lines + [line(domain=site) for site in candidate_sites]) == [
        ("abnk.com", "bank.com", 2, 1, 2),
        ("ban.com", "bank.com", 1, 1, 2),
        ("ban.com", "banq.com", 1, 1, 2),
        ("bank.cm", "bank.com", 1, 1, 2),
        ("banks.com", "bank.com", 1, 1, 2),
        ("zank.com", "bank.com", 2, 2, 2),
    ]


def test_site_risk_propagation(run):
    server_by_site = {"bad.com": 1, "near.com": 1, "good.com": 2, "far.com": 2}
    lines = [
        line(domain=site, answers=f"1.1.1.{server}")
        for site, server in server_by_site.items()
    ]
    labels = [
        ("BAD.com.", True),
        ("bad.com", False),
        ("good.com", False),
        ("x.far.com", True),
    ]
    assert run(lines, domain_labels=labels) == [
        ("bad.com", True, 1),
        ("far.com", None, 0),
        ("good.com", False, 0),
        ("near.com", None, 1 - 2**-10),
    ]
