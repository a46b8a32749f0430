"""Test how the secondary streaming jobs update their tables across micro-batches."""

from datetime import datetime
from itertools import count

import pytest

from dnsrollup.feeds import Feed
from dnsrollup.jobs import streams
from dnsrollup.operators.address_plan import AddressPlan
from dnsrollup.operators.sites import SiteRules
from dnsrollup.sinks.ledger import Ledger, UpsertTable
from dnsrollup.sources.messages import MessageFiles
from dnsrollup.sources.tables import read_table, table_path
from dnsrollup.streaming.alerts import (
    FloodAlerts,
    NewDomains,
    RejectRateAlerts,
    WatchlistHits,
)
from dnsrollup.streaming.closed_slots import ClosedSlots
from dnsrollup.streaming.counts import SlotLateness
from dnsrollup.streaming.landing import CheckResults, LogArchive
from dnsrollup.streaming.modes import Live
from dnsrollup.streaming.recovery import FailureRecovery
from dnsrollup.streaming.sessions import ClientSessions
from dnsrollup.streaming.top_sites import SlidingTopSites
from tests.support.compare import assert_matches_reference
from tests.support.failures import stopping
from tests.support.tables import (
    DEFAULT_ROWS,
    NOON,
    after_noon,
    make_df,
    line,
    messages,
    collect_sorted_rows,
    write_rows,
)

MIDNIGHT_OFFSET_SECONDS = 12 * 3600


@pytest.fixture(scope="module")
def plan(spark):
    return AddressPlan(
        make_df(spark, DEFAULT_ROWS["ip_ranges"], "ip_ranges"), [Feed("north", "1")]
    )


@pytest.fixture(scope="module")
def sites(spark):
    return SiteRules(make_df(spark, DEFAULT_ROWS["cdn_domains"], "cdn_domains"))


@pytest.fixture
def deliver(spark):
    """Return a helper that submits a batch twice, simulating a restart before checkpoint commit."""
    batch_numbers = count()

    def deliver_batch(job, lines, **message_kwargs):
        batch_number = next(batch_numbers)
        rows = messages(
            lines, **{"first_offset": batch_number * 1000, **message_kwargs}
        )
        for _ in range(2):
            job.add_batch(
                f"batch-{batch_number}",
                job.prepare(make_df(spark, rows, "dns_messages")),
            )
        return f"batch-{batch_number}"

    return deliver_batch


def test_very_late_record_counts_toward_its_event_time_slot(
    spark, tmp_path, plan, deliver
):
    job = SlotLateness(spark, str(tmp_path), plan)
    deliver(job, [line()], arrived_at=after_noon(299.9))
    deliver(job, [line()], arrived_at=datetime(2030, 1, 1))
    assert collect_sorted_rows(job.read()) == [
        ("750000", "2024010112", "01", 2, 1, 2, datetime(2030, 1, 1))
    ]


def test_validated_lines_are_stored_verbatim_exactly_once(spark, tmp_path, deliver):
    job = CheckResults(spark, str(tmp_path))
    raw_lines = [line() + "\r\né ", None, ""]
    deliver(job, raw_lines)
    verdicts = ["correct", "error", "error"]
    stored_rows = collect_sorted_rows(job.read(), "msg_offset", "verdict", "log_line")
    assert stored_rows == list(zip(count(), verdicts, raw_lines))


def test_archive_deduplicates_only_redelivered_messages(spark, tmp_path, deliver):
    job = LogArchive(spark, str(tmp_path))
    deliver(job, ["same", None], first_offset=0)
    deliver(
        job,
        ["next day"],
        first_offset=3,
        arrived_at=after_noon(MIDNIGHT_OFFSET_SECONDS),
    )
    deliver(job, ["same", None, "same"], first_offset=0)
    archived = collect_sorted_rows(
        read_table(spark, str(tmp_path), "dns_messages"), "msg_offset", "log_line"
    )
    assert archived == [(0, "same"), (1, None), (2, "same"), (3, "next day")]
    assert len(list(tmp_path.glob("dns_messages.parquet/arrival_day=*"))) == 2


def test_slot_is_published_once_when_arrival_watermark_reaches_close_time(
    spark, tmp_path, plan, deliver
):
    job = ClosedSlots(spark, str(tmp_path), plan)
    deliver(job, [line(), line(time="20370101000000"), line(time="20240230120000")])
    deliver(job, [line()], arrived_at=after_noon(899.999))
    assert collect_sorted_rows(job.read()) == []

    deliver(job, [line(), line(time=after_noon(300))], arrived_at=after_noon(900))
    deliver(job, [line()], arrived_at=after_noon(10))
    assert collect_sorted_rows(job.read(), "slot_start", "cnt") == [(NOON, 2)]

    job.close_all()
    job.close_all()
    published = collect_sorted_rows(job.read(), "slot_start", "cnt")
    assert published == [(NOON, 2), (after_noon(300), 1), (datetime(2037, 1, 1), 1)]
    reasons = collect_sorted_rows(job.diverted(), "reason")
    assert reasons == [("already_published",), ("impossible_time",), ("too_late",)]


def test_publishing_can_be_delayed_for_out_of_order_arrivals(
    spark, tmp_path, plan, deliver
):
    job = ClosedSlots(spark, str(tmp_path), plan, disorder_seconds=60)
    for arrival_seconds in (959, 899, 960):
        deliver(job, [line()], arrived_at=after_noon(arrival_seconds))
    assert collect_sorted_rows(job.read(), "slot_start", "cnt") == [(NOON, 1)]


def test_alert_is_retracted_when_hourly_reject_rate_recovers(spark, tmp_path, deliver):
    job = RejectRateAlerts(spark, str(tmp_path))
    deliver(job, [line()] * 7 + [None, line(client="x"), line(time="x")])
    assert collect_sorted_rows(job.read()) == [("north", NOON, 10, 3, 0.3, "field_0")]
    deliver(job, [line()] * 2)
    assert collect_sorted_rows(job.read()) == []


def test_flood_is_detected_across_batches_and_reported_once(
    spark, tmp_path, sites, deliver
):
    job = FloodAlerts(spark, str(tmp_path), sites)
    flood_lines = [line(domain=f"{i}.example.com", answers=";") for i in range(19)]
    deliver(job, flood_lines)
    assert collect_sorted_rows(job.read()) == []

    threshold_batch_df = job.prepare(
        make_df(spark, messages(flood_lines[:1]), "dns_messages")
    )
    with stopping(UpsertTable, "put"):
        job.add_batch("interrupted", threshold_batch_df)
    job.add_batch("interrupted", threshold_batch_df)
    assert collect_sorted_rows(job.read()) == [
        ("10.0.0.1", "example.com", NOON, 20, 19, 20)
    ]

    unrelated_batch_id = deliver(job, [line(time=after_noon(60))])
    assert collect_sorted_rows(job.alerts.changes(unrelated_batch_id)) == []


def test_new_domain_is_updated_only_by_earlier_arrival(spark, tmp_path, deliver):
    job = NewDomains(
        spark, str(tmp_path), make_df(spark, [("old.com",)], "domain STRING")
    )
    deliver(job, [line("10.0.0.1", "new.com"), line(domain="OLD.com.")])
    later_batch_id = deliver(
        job, [line("10.0.0.2", "new.com")], arrived_at=after_noon(1)
    )
    assert not job.reports.has(later_batch_id)
    deliver(job, [line("10.0.0.3", "new.com")], arrived_at=after_noon(-1))
    assert collect_sorted_rows(job.read(), "domain", "client") == [
        ("new.com", "10.0.0.3")
    ]


def test_watchlist_matches_longest_domain_suffix(spark, tmp_path, deliver):
    watchlist_df = make_df(
        spark, [("bad.com",), ("very.bad.com",)], "listed_domain STRING"
    )
    job = WatchlistHits(spark, str(tmp_path), watchlist_df)
    deliver(
        job,
        [line(domain=domain) for domain in ("bad.com", "a.very.bad.com", "notbad.com")],
    )
    deliver(job, [line(domain="every.bad.com", time=after_noon(-5))])
    hits = collect_sorted_rows(job.read(), "listed_domain", "hits", "first_time")
    assert hits == [("bad.com", 2, after_noon(-5)), ("very.bad.com", 1, NOON)]


def test_late_records_update_top_site_ranking(spark, tmp_path, sites, deliver):
    job = SlidingTopSites(spark, str(tmp_path), sites, places=1)
    deliver(
        job,
        [
            line(domain=site, time=after_noon(MIDNIGHT_OFFSET_SECONDS))
            for site in ("a.com", "b.com")
        ],
    )
    deliver(
        job, [line(domain="b.com", time=after_noon(MIDNIGHT_OFFSET_SECONDS - 3300))]
    )
    top_site_by_window = {
        start: (site, lookups)
        for start, _, site, lookups in collect_sorted_rows(job.read())
    }
    assert len(top_site_by_window) == 23
    assert top_site_by_window[after_noon(MIDNIGHT_OFFSET_SECONDS - 3300)] == (
        "b.com",
        2,
    )
    assert top_site_by_window[after_noon(MIDNIGHT_OFFSET_SECONDS - 3000)] == (
        "a.com",
        1,
    )


def test_late_lookup_merges_sessions_across_midnight(spark, tmp_path, deliver):
    job = ClientSessions(spark, str(tmp_path))
    times = [
        after_noon(MIDNIGHT_OFFSET_SECONDS + seconds) for seconds in (-1800, 1800, 3601)
    ]
    deliver(job, [line(time=time) for time in times])
    assert job.read().count() == 3
    deliver(job, [line(time=after_noon(MIDNIGHT_OFFSET_SECONDS), answers=";")])
    assert collect_sorted_rows(job.read().drop("client")) == [
        (*times[:2], 3, 1),
        (times[2], times[2], 1, 0),
    ]


def test_failures_match_successes_regardless_of_arrival_order(spark, tmp_path, deliver):
    job = FailureRecovery(spark, str(tmp_path))
    deliver(
        job,
        [
            line(time=after_noon(MIDNIGHT_OFFSET_SECONDS + seconds), answers=";")
            for seconds in (-31, -30)
        ],
    )
    deliver(job, [line(time=after_noon(MIDNIGHT_OFFSET_SECONDS + 30))])
    assert collect_sorted_rows(job.read(), "recovered_after") == [(None,), (60,)]
    deliver(
        job,
        [
            line(time=after_noon(MIDNIGHT_OFFSET_SECONDS + seconds), answers=";")
            for seconds in (-1, 30, 31)
        ],
    )
    assert collect_sorted_rows(job.read(), "recovered_after") == [
        (None,),
        (None,),
        (0,),
        (31,),
        (60,),
    ]


def test_retried_batch_matches_successes_from_intervening_batches(
    spark, tmp_path, deliver
):
    job = FailureRecovery(spark, str(tmp_path))
    batch_df = make_df(
        spark,
        messages([line(answers=";"), line(time=after_noon(40))], 5),
        "dns_messages",
    )
    with stopping(Ledger, "add", after_call=True):
        job.add_batch("stopped", job.prepare(batch_df))
    deliver(job, [line(time=after_noon(7))])
    job.add_batch("stopped", job.prepare(batch_df))
    assert collect_sorted_rows(job.read(), "recovered_after") == [(7,)]


def test_recovery_handles_nulls_duplicate_ids_and_empty_batches(
    spark, tmp_path, deliver
):
    job = FailureRecovery(spark, str(tmp_path))
    # The malformed lines are synthetic test data.
    failures = [
        line(answers=";"),
        None,
        "",
        "|||",
        line(domain="lost.com", answers=";"),
    ]
    deliver(job, [])
    deliver(job, failures, first_offset=0)
    deliver(job, failures[:1], first_offset=0, topic=None, partition=None)
    deliver(job, [line(time=after_noon(60)), None])
    deliver(job, failures, first_offset=0)
    recovery_delays = collect_sorted_rows(
        job.read(), "topic", "msg_offset", "recovered_after"
    )
    assert recovery_delays == [(None, 0, 60), ("north", 0, 60), ("north", 4, None)]


def test_downstream_job_can_stream_from_log_archive(spark, tmp_path, empty_tables):
    inbox = Live(MessageFiles(f"{tmp_path}/inbox"))
    archive = Live(MessageFiles(f"{tmp_path}/stream_log_archive/dns_messages.parquet"))
    for batch_size in (2, 3):
        write_rows(
            tmp_path / f"inbox/{batch_size}.parquet",
            "dns_messages",
            messages(["x"] * batch_size),
        )
        streams.stream_log_archive(spark, empty_tables, str(tmp_path), inbox)
        ingest_stats_df = streams.log_stream_source(
            spark, empty_tables, str(tmp_path), archive
        )
        assert collect_sorted_rows(ingest_stats_df, "messages") == [(batch_size,)]


def test_sessions_match_reference_after_restart_and_compaction(
    spark, tmp_path, awkward_tables
):
    archive_path = table_path(awkward_tables, "dns_messages")
    with stopping(ClientSessions, "add_batch", after_call=True):
        ClientSessions(spark, str(tmp_path)).replay(archive_path, batches=18)
    sessions_df = ClientSessions(spark, str(tmp_path)).replay(archive_path, batches=18)
    assert list(tmp_path.glob("sessions/entry=*_folded"))
    assert_matches_reference(sessions_df, "stream_client_sessions", awkward_tables)
