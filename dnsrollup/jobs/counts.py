"""Batch jobs for five-minute counts: intermediate steps, backfills and counter table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.jobs.inputs import Data, Inputs, job_folder
from dnsrollup.operators import counting
from dnsrollup.operators.address_plan import AddressPlan
from dnsrollup.operators.validation import check_feed_lines, check_lines, filter_valid
from dnsrollup.sinks.backfills import LogFingerprint, backfill, sum_over_logs
from dnsrollup.sinks.cells import CellLayout, FolderCellStore, to_cells, decode_cells
from dnsrollup.sinks.counters import CounterTable
from dnsrollup.sinks.refusals import filter_valid_feeds
from dnsrollup.sources.messages import MessageFiles, TextFiles
from dnsrollup.sources.partitions import Days
from dnsrollup.sources.tables import MESSAGE_ID


def enrich_records(spark: SparkSession, data: Data) -> DataFrame:
    """Enrich valid lines with the aggregation dimensions; nulls show why a line is not counted."""
    inputs = Inputs(spark, data)
    records = counting.enrich(filter_valid(inputs.checked_lines()), inputs.address_plan)
    return records.select(*MESSAGE_ID, *counting.DIMENSIONS)


def countable_records(spark: SparkSession, data: Data) -> DataFrame:
    """Return the records to count: valid lines with a valid domain and a known user type."""
    inputs = Inputs(spark, data)
    records = counting.get_countable_records(
        inputs.checked_lines(), inputs.address_plan
    )
    return records.select(*MESSAGE_ID, *counting.DIMENSIONS)


def five_minute_counts(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
    source: MessageFiles | TextFiles | None = None,
) -> DataFrame:
    """Backfill lookup counts by five-minute slot, domain, first answer, user type and province.

    The table is partitioned by day and log. A rerun overwrites the log's previous output, and
    late-arriving lines in the next log are added to their event days; see ``sinks.backfills`` for
    details. Pass ``source`` to read the log from another location, such as text files.
    """
    inputs = Inputs(spark, data)
    messages = source.read(spark) if source else inputs.messages()
    counts = counting.count_by_slot(
        counting.get_countable_records(check_lines(messages), inputs.address_plan)
    )
    folder = job_folder(spark, out_dir, "five_minute_counts")
    backfilled_df = backfill(
        counts, folder, ["day"], LogFingerprint.of(messages), Days(first_day, last_day)
    )
    return sum_over_logs(backfilled_df, "cnt")


def configured_feed_counts(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    topic: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Count lookups for all feeds, or only ``topic``, using per-feed parsing and validation rules.

    The ``counts`` table is partitioned by topic, day and log. A rerun overwrites all of the log's
    previous output for these feeds, even if the new result is empty. Feeds with invalid settings
    are logged and recorded in the ``refused`` table; the remaining feeds are still counted.
    """
    inputs = Inputs(spark, data)
    if topic is not None and topic not in {feed.topic for feed in inputs.feeds}:
        raise ValueError(f"there are no settings for the topic {topic!r}")
    folder = job_folder(spark, out_dir, "configured_feed_counts")
    valid_feeds = filter_valid_feeds(spark, inputs.feeds, f"{folder}/refused")
    feeds = [feed for feed in valid_feeds if topic in (None, feed.topic)]
    topics = {feed.topic for feed in feeds}

    address_plan = AddressPlan(inputs.ip_ranges(), feeds)
    records = counting.get_countable_records(
        check_feed_lines(inputs.messages(), feeds), address_plan
    )
    backfilled_df = backfill(
        counting.count_by_slot(records, "topic"),
        f"{folder}/counts",
        ["topic", "day"],
        LogFingerprint.of(inputs.messages()),
        Days(first_day, last_day),
        in_scope=lambda partition: partition["topic"] in topics,
    )
    return (
        sum_over_logs(backfilled_df, "cnt")
        .filter(F.col("topic").isin(topics))
        .drop("day")
    )


def salted_row_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Return each five-minute count with its composite key, salted row key and day."""
    return _compute_keyed_counts(Inputs(spark, data)).select(
        "row_key", "result_key", "cnt", "day"
    )


def result_keys(spark: SparkSession, data: Data, with_sites: bool = False) -> DataFrame:
    """Return five-minute counts by composite key; ``with_sites`` populates site and level."""
    inputs = Inputs(spark, data)
    sites = inputs.sites if with_sites else None
    keyed_counts = counting.build_keyed_counts(
        inputs.checked_lines(), inputs.address_plan, sites
    )
    return keyed_counts.select("result_key", "cnt", "day")


def reject_funnel(spark: SparkSession, data: Data) -> DataFrame:
    """Report how many lines were counted and how many each rule rejected, per feed and day."""
    inputs = Inputs(spark, data)
    return counting.compute_filter_funnel(inputs.checked_lines(), inputs.address_plan)


def merge_counts(
    spark: SparkSession, data: Data, out_dir: str | None = None, load: str = "archive"
) -> DataFrame:
    """Merge the log's counts into the stored totals and report the outcome for each key.

    The counter table is initialized from ``stored_counters``. ``load`` is the idempotency key:
    each load is applied only once across reruns, so use a new value for each new log.
    """
    folder = job_folder(spark, out_dir, "merge_counts")
    return _apply_counter_load(spark, Inputs(spark, data), folder, load).merge_report(
        load
    )


def counter_table_sink(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    load: str = "archive",
    table: str = CellLayout.table,
    family: str = CellLayout.family,
    count_column: str = CellLayout.count_column,
    day_column: str = CellLayout.day_column,
) -> DataFrame:
    """Merge the log's counts into the totals and export the affected totals as key-value cells.

    Writes to a file-based store and returns its cells. ``ClientCellStore`` writes the same cells
    to a real key-value store.
    """
    layout = CellLayout(table, family, count_column, day_column)
    folder = job_folder(spark, out_dir, "counter_table_sink")
    totals = _apply_counter_load(
        spark, Inputs(spark, data), folder, load
    ).totals_touched_by(load)
    store = FolderCellStore(spark, f"{folder}/cells")
    store.put(layout.table, load, to_cells(totals, layout))
    return decode_cells(store.read(layout.table))


def _compute_keyed_counts(inputs: Inputs) -> DataFrame:
    return counting.build_keyed_counts(inputs.checked_lines(), inputs.address_plan)


def _apply_counter_load(
    spark: SparkSession, inputs: Inputs, folder: str, load: str
) -> CounterTable:
    counters = CounterTable(spark, f"{folder}/counters")
    counters.start_from(inputs.stored_counters())
    counters.add(load, _compute_keyed_counts(inputs))
    return counters
