"""Build and run the streaming count job from its settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dnsrollup.operators.delivery import get_latest_commits, resolve_start_positions
from dnsrollup.operators.sites import SiteRules
from dnsrollup.operators.validation import require_valid_feeds
from dnsrollup.settings import StreamSettings
from dnsrollup.sinks.cells import FolderCellStore
from dnsrollup.sources.messages import MessageFiles
from dnsrollup.sources.tables import SCHEMAS, read_with_schema
from dnsrollup.streaming.counts import RunningCounts
from dnsrollup.streaming.landing import CheckResults
from dnsrollup.streaming.takeover import FeedTakeover, TakeoverCheckResults


def create_count_job(spark: SparkSession, settings: StreamSettings) -> RunningCounts:
    """Build the count job: validate feeds, load IP ranges, and import initial totals if needed.

    A feed with invalid rules fails startup, except in a takeover, which reports it and continues.
    """
    export = settings.export
    job_args = spark, settings.output, settings.feeds, settings.ranges.read(spark)
    options = {
        "sites": (
            _load_site_rules(spark, settings.cdn_domains)
            if settings.cdn_domains
            else None
        ),
        "cell_store": (
            (export.client or FolderCellStore(spark, export.path)) if export else None
        ),
        "cell_layout": export.layout if export else None,
    }
    if settings.positions:
        count_job = FeedTakeover(
            *job_args, _load_start_positions(spark, settings), **options
        )
    else:
        require_valid_feeds(spark, settings.feeds)
        count_job = RunningCounts(*job_args, **options)
    if settings.opening_counters:
        initial_counters = read_with_schema(
            spark, settings.opening_counters, SCHEMAS["stored_counters"]
        )
        count_job.counters.start_from(initial_counters)
    return count_job


def start_streams(
    spark: SparkSession, settings: StreamSettings, until_caught_up: bool = False
) -> list[StreamingQuery]:
    """Start the count query and, if configured, the query that writes validation results.

    The queries run until stopped or, with ``until_caught_up``, until all available input is read.
    """
    count_job = create_count_job(spark, settings)
    trigger_seconds = None if until_caught_up else settings.batch_seconds
    queries = [count_job.start(settings.source, trigger_seconds)]
    if validation_settings := settings.check_results:
        file_counts = validation_settings.correct_files, validation_settings.error_files
        if isinstance(count_job, FeedTakeover):
            validation_job = TakeoverCheckResults(
                count_job, validation_settings.path, *file_counts
            )
        else:
            validation_job = CheckResults(
                spark, validation_settings.path, settings.feeds, *file_counts
            )
        queries.append(validation_job.start(settings.source, trigger_seconds))
    return queries


def run_streams(
    spark: SparkSession, settings: StreamSettings, until_caught_up: bool = False
) -> None:
    """Run the queries until they terminate. If one fails, stop the others and raise its error."""
    queries = start_streams(spark, settings, until_caught_up)
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _load_start_positions(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    commits = read_with_schema(
        spark, settings.positions.offset_commits, SCHEMAS["offset_commits"]
    )
    retention_marks = read_with_schema(
        spark, settings.positions.retention_marks, SCHEMAS["retention_marks"]
    )
    source = settings.source
    partitions = (
        source.read(spark) if isinstance(source, MessageFiles) else retention_marks
    )
    return resolve_start_positions(
        partitions, get_latest_commits(commits), retention_marks, settings.feeds
    )


def _load_site_rules(spark: SparkSession, cdn_domains_path: str) -> SiteRules:
    return SiteRules(read_with_schema(spark, cdn_domains_path, SCHEMAS["cdn_domains"]))
