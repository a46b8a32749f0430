"""Small input tables covering edge cases: ties, boundary values and malformed records.

All data, including the corrupted lines and keys, is synthetic. The log spans midnight and the
New York daylight saving time gap on 10 March 2024, and its rows are in random order.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

from tests.support.tables import (
    make_counter_row,
    make_feed_row,
    ip_to_int,
    line,
    salt_key,
    write_tables,
)

SMALLEST, LARGEST = -(2**63), 2**63 - 1

TOPICS = ["north", "north", "metro", "coast", "bare", "unset"]
BASE_TIMES = [
    datetime(2024, 2, 28, 11, 59, 30),
    datetime(2024, 2, 28, 23, 59, 30),
    datetime(2024, 3, 10, 1, 59, 58),
    datetime(1970, 1, 1),
]
TIME_STEPS = [
    0,
    0,
    1,
    5,
    6,
    29,
    30,
    31,
    60,
    61,
    90,
    300,
    301,
    1800,
    1801,
    3600,
    3601,
    5401,
]
DELAYS = [-400, -0.5, 0, 0.000001, 3, 599.999999, 600, 630, 900, 1800, 86400 * 3]

CLIENTS = [
    f"10.0.{block}.{host}" for block in (0, 1, 9) for host in (0, 7, 16, 255)
] + [
    "010.0.0.7",
    "266.0.0.7",
    "10.15.255.255",
    "10.16.0.0",
    "0.0.0.0",
    "172.16.5.5",
    "255.255.255.255",
]
DOMAINS = [
    "www.example.com",
    "WWW.Example.COM.",
    " www.example.com?",
    "a.b.example.com.cn",
    "a..example.com",
    "a..com",
    "www.so.com",
    "com.cn",
    "example.test",
    "www.example.com.examplecdn.net",
    "x.example.gov.com.cn.testedge.com.examplecdn.net",
    "d1.examplecdn.net",
    "a.com.b.com.cn",
    "\u212aiosk.example.org",
]
ANSWERS = [
    "",
    ";",
    ";;192.0.2.2",
    "192.0.2.1",
    "192.0.2.1;192.0.2.2;192.0.2.1",
    "192.0.2.2;192.0.2.1",
    "192.0.02.1;300.1.1.1",
    "10.0.0.7;1.2.3",
]
MALFORMED_LINES = [
    None,
    "",
    "|||",
    "|a.com|20240228120000|;",
    "10.0.0.7|a.com|20240228120000|",
    "10.0.0.7|a.com|20240228120000||||x",
    "10.0.0.7|a.com|20240228120000|192.0.2.1\n",
    "10.0.0.7|a.com\u2028|20240228120000|;",
    "10.0.0.7|a.com\n.|20240228120000|;",
    "10.0.0.7|\u0130.com|20240228120000|;",
    " 10.-1.+3.99999999999|a.com|20240228120000| ;; ",
    "10.0.0.\uff17|_srv.a.com|2024022812| 192.0.2.1 ;x",
    line("10.0.0.7", "a" * 252 + ".com.", "20240228120000"),
    line("10.0.0.7", "a" * 253 + ".com", "20240228120000"),
    line("10.0.0.7", "a.com", "20240230120000"),
    line("10.0.0.7", "a.com", "20240228240000"),
    line("10.0.0.7", "a.com", "20240228126000"),
    line("10.0.0.7", "a.com", "19691231235959"),
    line("10.0.0.7", "a.com", "00000000000000"),
    line("10.0.0.7", "a.com", "99991231235959", ";"),
    "10.0.0.7::a.com::202402281207::NXDOMAIN::0",
    " 10.0.0.7::a.com::202402281207:::::",
    "-1.0.0.7::a.com::202402281207::;::0",
    "10.0.0.7::a.com::2024022812::;::0",
    "10.0.0.7::a.com::202402281207::;::::",
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    log = _generate_messages(rng)
    return write_tables(
        data_dir,
        dns_messages=log,
        stored_counters={row[0]: row for row in _generate_counters(rng)}.values(),
        ip_ranges=_generate_ranges(rng),
        job_settings=[
            make_feed_row("north", "1"),
            make_feed_row("metro", "750000", min_fields=2, batch_seconds=7),
            make_feed_row(
                "coast",
                "760000",
                "::",
                5,
                ["[ 0-9.-]+", "[ -~]+", "[0-9]+", "[0-9.;]*|[A-Z]+"],
            ),
            make_feed_row("bare", "0760000", batch_seconds=0),
            make_feed_row("it's quiet", "770000"),
        ],
        ip_ranges_edited=_generate_ranges(random.Random(seed + 1)),
        offset_commits=_generate_commits(rng, log),
        retention_marks=[
            (row[0], row[1], row[3], row[2] - 9) for row in log[:6] + log[:2]
        ],
        domain_labels=[
            (domain, label, None)
            for domain, label in [
                ("example.com", True),
                (" EXAMPLE.com.", False),
                ("www.example.com", True),
                ("com.cn", True),
                ("b.com.cn", False),
                ("site3.org", True),
                ("site9.org", False),
                ("site5.org", None),
                ("*.example.test", True),
                (None, True),
            ]
        ],
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows, next_offset = [], {}
    timed_lines = [
        *_generate_lookups(rng),
        *((BASE_TIMES[0], log_line) for log_line in MALFORMED_LINES * 12),
    ]
    for event_time, log_line in timed_lines:
        topic_partition = (rng.choice(TOPICS), rng.choice([0, 1]))
        offset = next_offset.get(topic_partition, 2**33 - 40)
        next_offset[topic_partition] = offset + rng.choice([1] * 20 + [2, 70, 200_000])
        arrived_at = event_time + timedelta(seconds=rng.choice(DELAYS))
        key = rng.choice(["rs-1", "rs-2", "RS-2", None])
        rows += [(*topic_partition, offset, arrived_at, key, log_line)] * rng.choice(
            [1] * 9 + [3]
        )
    rng.shuffle(rows)
    return rows


def _generate_lookups(rng: random.Random) -> Iterator[tuple[datetime, str]]:
    def make_lookup(
        client: str, domain: str, base_time: datetime, seconds: int, answers: str
    ) -> tuple:
        event_time = base_time + timedelta(seconds=seconds)
        return event_time, line(client, domain, event_time, answers)

    choice = rng.choice
    for clients, domains in [(CLIENTS, DOMAINS)] * 500 + [
        (CLIENTS[1:3], DOMAINS[:4])
    ] * 200:
        yield make_lookup(
            choice(clients),
            choice(domains),
            choice(BASE_TIMES),
            choice(TIME_STEPS),
            choice(ANSWERS),
        )
    for i in range(45):
        tunnel_domain = f"{rng.getrandbits(160):040x}.t.tunnel.net"
        yield make_lookup("10.0.0.16", tunnel_domain, BASE_TIMES[1], i, choice(ANSWERS))
        yield make_lookup(
            "10.0.1.7", "flux.net", BASE_TIMES[2], i, f"198.{i}.0.1;192.0.2.9"
        )
    for period in (29, 30, 100, 40_000):
        for tick in range(10):
            jitter = choice([0] * 12 + [period // 10, period // 10 + 1])
            yield make_lookup(
                "10.0.9.7", f"p{period}.net", BASE_TIMES[1], tick * period + jitter, ";"
            )
    for i in range(130):
        server_ips = f"203.0.113.{i};203.0.113.{i + (i % 40 > 0)}"
        for client in rng.sample(CLIENTS, choice([1, 2, 5, 6, 8])):
            yield make_lookup(
                client,
                f"site{i}.org",
                choice(BASE_TIMES),
                choice(TIME_STEPS),
                server_ips,
            )
    for typo in (
        "exmaple.com",
        "exampl.com",
        "examples.com",
        "example.co",
        "xeampel.com",
    ):
        yield make_lookup("10.0.0.0", typo, BASE_TIMES[0], 0, ";")
    for prefix in ("www", "a.com", "www.a.com", "b.com.cn", "c.org.d.net"):
        yield make_lookup("10.0.0.0", f"{prefix}.mirror.net", BASE_TIMES[0], 0, ";")


def _generate_counters(rng: random.Random) -> Iterator[tuple]:
    choice = rng.choice
    days = [datetime(2024, 2, day) for day in (20, 21, 22, 26, 27, 28)] + [
        datetime(2024, 3, 10)
    ]

    def random_time() -> datetime:
        return choice(days) + timedelta(
            minutes=choice([0, 5, 55, 120, 150, 715, 720, 1380, 1435])
        )

    domains = [*DOMAINS, "", ".com", "x.com\n"]
    answers = [
        "-1",
        "",
        "192.0.2.1",
        "192.0.2.9",
        "10.0.0.7",
        "10.0.0.07",
        "172.16.0.1",
        "x",
    ]
    for _ in range(1500):
        dimensions = (
            choice(answers),
            choice("12"),
            choice(["750000", "760000", "770000", "0750000"]),
        )
        yield make_counter_row(
            random_time(),
            choice(domains),
            choice([0, 1, 1, 2, "007", 5 * 10**9]),
            *dimensions,
        )
    for _ in range(1500):
        yield make_counter_row(
            random_time(), f"site{rng.randrange(200)}.org", choice([1, 1, 2])
        )
    yield make_counter_row(days[0], count=0, province="780000")
    for count in (None, "", "-3", "2.0", " 4", "4\n", "\u0664", "1" * 19):
        yield make_counter_row(BASE_TIMES[0], choice(DOMAINS), count, choice(answers))
    for (
        slot
    ) in "00|2024022812 13|2024022812 1|2024022812 01|2024023012 01|1969123123".split():
        yield (salt_key(f"{slot}|a.com|NULL|3|-1|1|750000"), "1", "20240228")
    for site in ("NULL|3", "-1|-1", "a.com|1"):
        yield (
            salt_key(f"01|2024022812|a.com|{site}|-1|1|750000"),
            "2",
            choice([None, "2024-02-28"]),
        )
    valid_key = make_counter_row(BASE_TIMES[0], "b.com")[0]
    for key in (
        "",
        "||20240228",
        valid_key[9:],
        valid_key + "|",
        "x" + valid_key,
        valid_key.upper(),
    ):
        yield (key, choice(["1", "n/a"]), "20240228")


def _generate_ranges(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(60):
        ip_offset = rng.choice([0, 1, 7, 8, 16, 17, 255, 256, 263, 1024, 3583, 3584])
        start = ip_to_int("10.0.0.0") + ip_offset
        width = rng.choice([-1, 0, 0, 8, 9, 16, 255])
        rows.append(
            (start, start + width, rng.choice("123"), rng.choice([750000, 760000]))
        )
    return rows + [
        rows[0],
        (ip_to_int("10.0.1.16"), ip_to_int("10.0.1.16"), "-1", 750000),
        (ip_to_int("10.0.0.0"), ip_to_int("10.0.1.255"), "1", 750000),
        (ip_to_int("10.15.0.0"), ip_to_int("10.16.0.0"), "4", 750000),
        (ip_to_int("10.16.0.1"), ip_to_int("10.64.0.0"), "4", 750000),
        (SMALLEST, 0, "5", 760000),
        (ip_to_int("255.0.0.0"), LARGEST, "5", 760000),
        (2**40, 2**41, "6", 760000),
        (ip_to_int("172.16.0.0"), ip_to_int("172.16.0.255"), "9", 990000),
        (None, 5, "1", 750000),
        (0, None, "1", 750000),
        (0, 2**32, None, 750000),
        (0, 2**32, "1", None),
    ]


def _generate_commits(rng: random.Random, log: list[tuple]) -> list[tuple]:
    rows = [(0, "count_it's quiet", "it's quiet", 4, 17, BASE_TIMES[0])]
    for commit_id, (topic, partition, offset, arrived_at, *_) in enumerate(
        log[10:40], 1
    ):
        consumer_group = rng.choice([f"count_{topic}", f"count_{topic}", "audit"])
        saved_offset = rng.choice([offset, offset, offset, None, 3, 2**40])
        rows.append(
            (commit_id, consumer_group, topic, partition, saved_offset, arrived_at)
        )
    rng.shuffle(rows)
    return rows
