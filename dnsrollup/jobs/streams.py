"""Streaming jobs. By default they replay the archived log; ``mode`` can select a live source.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint and processes any new source
data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsrollup.feeds import Feed
from dnsrollup.jobs.inputs import Data, Inputs, job_folder
from dnsrollup.operators.delivery import get_latest_commits, resolve_start_positions
from dnsrollup.operators.labels import build_watchlist
from dnsrollup.streaming.alerts import (
    FloodAlerts,
    NewDomains,
    RejectRateAlerts,
    WatchlistHits,
)
from dnsrollup.streaming.closed_slots import ClosedSlots
from dnsrollup.streaming.counts import RunningCounts, SlotLateness
from dnsrollup.streaming.landing import CheckResults, LogArchive, IngestionStats
from dnsrollup.streaming.modes import REPLAY, Mode
from dnsrollup.streaming.recovery import FailureRecovery
from dnsrollup.streaming.sessions import ClientSessions
from dnsrollup.streaming.takeover import FeedTakeover
from dnsrollup.streaming.top_sites import SlidingTopSites


def streaming_counts(
    spark: SparkSession, data: Data, out_dir: str | None = None, mode: Mode = REPLAY
) -> DataFrame:
    """Aggregate the log stream into running five-minute totals and return the counter table.

    This is the main job. The table is seeded from ``stored_counters``, and all feeds use the
    default rules. ``streaming.service.run_streams``, called by ``dnsrollup stream``, runs the same
    job from a settings file.
    """
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "streaming_counts")
    feeds = [Feed(feed.topic, feed.province) for feed in inputs.feeds]
    job = RunningCounts(spark, folder, feeds, inputs.ip_ranges())
    job.counters.start_from(inputs.stored_counters())
    return mode.run(job, inputs.archive)


def stream_feed_takeover(
    spark: SparkSession, data: Data, out_dir: str | None = None, mode: Mode = REPLAY
) -> DataFrame:
    """Resume from a stopped deployment's committed offsets, adding to its existing totals.

    Each feed uses its own rules. ``dnsrollup stream`` runs the same job from a settings file that
    has a ``[positions]`` section.
    """
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "stream_feed_takeover")
    commits_df = get_latest_commits(inputs.table("offset_commits"))
    retention_df = inputs.table("retention_marks")
    start_positions = resolve_start_positions(
        inputs.messages(), commits_df, retention_df, inputs.feeds
    )
    job = FeedTakeover(spark, folder, inputs.feeds, inputs.ip_ranges(), start_positions)
    job.counters.start_from(inputs.stored_counters())
    return mode.run(job, inputs.archive)


def log_stream_source(
    spark: SparkSession, data: Data, out_dir: str | None = None, mode: Mode = REPLAY
) -> DataFrame:
    """Report ingestion statistics per partition for reconciliation with the broker."""
    job = IngestionStats(spark, job_folder(spark, out_dir, "log_stream_source"))
    return mode.run(job, Inputs(spark, data).archive)


def late_arrival_counts(
    spark: SparkSession, data: Data, out_dir: str | None = None, mode: Mode = REPLAY
) -> DataFrame:
    """Maintain slot totals that include arbitrarily late lines, with late-arrival counts."""
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "late_arrival_counts")
    return mode.run(SlotLateness(spark, folder, inputs.address_plan), inputs.archive)


def check_result_sink(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    mode: Mode = REPLAY,
    correct_files: int | None = None,
    error_files: int | None = None,
) -> DataFrame:
    """Write valid and rejected raw lines to separate folders, and return both."""
    folder = job_folder(spark, out_dir, "check_result_sink")
    job = CheckResults(
        spark, folder, correct_files=correct_files, error_files=error_files
    )
    return mode.run(job, Inputs(spark, data).archive)


def stream_log_archive(
    spark: SparkSession, data: Data, out_dir: str | None = None, mode: Mode = REPLAY
) -> DataFrame:
    """Archive each message in the stream exactly once, partitioned by arrival day."""
    job = LogArchive(spark, job_folder(spark, out_dir, "stream_log_archive"))
    return mode.run(job, Inputs(spark, data).archive)


def stream_closed_slots(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    mode: Mode = REPLAY,
    disorder_seconds: int = 0,
) -> DataFrame:
    """Emit each slot's totals once, ten minutes after it ends; output later records separately.

    Slots still open at the end of the archive are closed. In a live run, output is delayed by an
    extra ``disorder_seconds`` to allow for lagging partitions.
    """
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "stream_closed_slots")
    job = ClosedSlots(
        spark, folder, inputs.address_plan, disorder_seconds=disorder_seconds
    )
    return mode.run(job, inputs.archive)


def stream_reject_rate_alerts(
    spark: SparkSession, data: Data, out_dir: str | None = None, mode: Mode = REPLAY
) -> DataFrame:
    """Alert when over a quarter of a feed's hourly lines are rejected, as after a format change."""
    job = RejectRateAlerts(
        spark, job_folder(spark, out_dir, "stream_reject_rate_alerts")
    )
    return mode.run(job, Inputs(spark, data).archive)


def stream_sliding_top_sites(
    spark: SparkSession, data: Data, out_dir: str | None = None, mode: Mode = REPLAY
) -> DataFrame:
    """Compute the top five sites over a one-hour window that slides every five minutes."""
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "stream_sliding_top_sites")
    return mode.run(SlidingTopSites(spark, folder, inputs.sites), inputs.archive)


def stream_client_sessions(
    spark: SparkSession, data: Data, out_dir: str | None = None, mode: Mode = REPLAY
) -> DataFrame:
    """Sessionize each client's lookups, splitting on inactivity gaps of over thirty minutes."""
    job = ClientSessions(spark, job_folder(spark, out_dir, "stream_client_sessions"))
    return mode.run(job, Inputs(spark, data).archive)


def stream_new_domains(
    spark: SparkSession, data: Data, out_dir: str | None = None, mode: Mode = REPLAY
) -> DataFrame:
    """Report the first lookup of each domain that is not in the counter history."""
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "stream_new_domains")
    return mode.run(NewDomains(spark, folder, known=inputs.facts()), inputs.archive)


def stream_client_flood_alerts(
    spark: SparkSession, data: Data, out_dir: str | None = None, mode: Mode = REPLAY
) -> DataFrame:
    """Alert on clients that flood one site with lookups, as in random-subdomain attacks."""
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "stream_client_flood_alerts")
    return mode.run(FloodAlerts(spark, folder, inputs.sites), inputs.archive)


def stream_failure_recovery(
    spark: SparkSession, data: Data, out_dir: str | None = None, mode: Mode = REPLAY
) -> DataFrame:
    """Match each unanswered lookup to the client's next answer for that domain within a minute."""
    job = FailureRecovery(spark, job_folder(spark, out_dir, "stream_failure_recovery"))
    return mode.run(job, Inputs(spark, data).archive)


def stream_watchlist_hits(
    spark: SparkSession, data: Data, out_dir: str | None = None, mode: Mode = REPLAY
) -> DataFrame:
    """Report clients that query known malicious domains or their subdomains."""
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "stream_watchlist_hits")
    job = WatchlistHits(spark, folder, build_watchlist(inputs.table("domain_labels")))
    return mode.run(job, inputs.archive)
