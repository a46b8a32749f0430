"""Tests for resolver cache sizing against a reference simulation that replays each lookup."""

import random
from collections import defaultdict

import pytest

from dnsrollup.jobs.reports import resolver_cache_sizing
from tests.support.tables import (
    NOON,
    after_noon,
    line,
    messages,
    collect_sorted_rows,
    write_tables,
)

SECONDS_TO_MIDNIGHT = 12 * 3600


def simulate_reference_cache(lookups, ttl):
    expiry_by_domain, hits, peak_size = {}, 0, 0
    for second, _, _, domain, is_answered in sorted(lookups):
        if second < expiry_by_domain.get(domain, second):
            hits += 1
        elif is_answered:
            expiry_by_domain[domain] = second + ttl
            peak_size = max(
                peak_size, sum(expiry > second for expiry in expiry_by_domain.values())
            )
    return len(lookups), hits, hits / len(lookups), peak_size


@pytest.mark.parametrize("lifetimes", [(60, 300, 3600), (1, 7, 100_000)])
def test_cache_hits_and_peak_size_match_simulation_across_midnight(
    spark, tmp_path, lifetimes
):
    rng = random.Random(0)
    log = []
    lookups_by_resolver = defaultdict(list)
    for offset in range(4000):
        topic = rng.choice(["north", "south"])
        key = rng.choice(["a", "A", "mute", None])
        second = SECONDS_TO_MIDNIGHT + rng.randint(-70, 70) * rng.choice(
            [1, 1, 60, 1800]
        )
        domain = f"d{int(rng.paretovariate(0.7))}.com"
        is_answered = key != "mute" and rng.random() < 0.6
        partition = rng.randrange(3)
        log_line = line(
            domain=domain,
            time=after_noon(second),
            answers="192.0.2.1" if is_answered else ";",
        )
        log += [(topic, partition, offset, NOON, key, log_line)] * rng.choice([1, 1, 2])
        if key:
            lookups_by_resolver[topic, key].append(
                (second, partition, offset, domain, is_answered)
            )

    sizes_df = resolver_cache_sizing(
        spark, write_tables(tmp_path, dns_messages=log), lifetimes
    )
    assert collect_sorted_rows(sizes_df) == [
        (*resolver, ttl, *simulate_reference_cache(lookups, ttl))
        for resolver, lookups in sorted(lookups_by_resolver.items())
        for ttl in lifetimes
    ]
