"""Jobs that track consumer offsets and detect gaps in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.jobs.inputs import Data, Inputs, job_folder
from dnsrollup.operators import delivery
from dnsrollup.operators.counting import build_keyed_counts
from dnsrollup.operators.validation import check_lines
from dnsrollup.plans.scratch import materialize
from dnsrollup.sinks.counters import CounterTable
from dnsrollup.sinks.ledger import UpsertTable
from dnsrollup.sinks.positions import PositionStore
from dnsrollup.sinks.tables import overwrite_table


def resume_positions(spark: SparkSession, data: Data) -> DataFrame:
    """Report the resume offset, expired messages and backlog for each feed partition."""
    inputs = Inputs(spark, data)
    committed_offsets = delivery.get_latest_commits(inputs.table("offset_commits"))
    start_offsets = materialize(
        _get_start_offsets(inputs, inputs.messages(), committed_offsets),
        "start-positions",
    )
    return delivery.with_backlog(start_offsets, inputs.messages())


def resume_from_offsets(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Count lookups from each partition's committed offset onward, then commit the new offsets.

    Returns the counts this run adds to its counter table. Partitions with a missing or expired
    offset start from the earliest retained offset and are reported in ``resets``.

    Each run persists its offset ranges before counting. After an interruption, the next run reuses
    those ranges, so nothing is lost or double-counted even if the log has grown since.
    """
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "resume_from_offsets")
    position_store = PositionStore(spark, f"{folder}/positions")
    counters = CounterTable(spark, f"{folder}/counters")
    run_id = position_store.next_run()

    messages = inputs.messages()
    committed_offsets = position_store.over(
        delivery.get_latest_commits(inputs.table("offset_commits"))
    )
    start_offsets = materialize(
        _get_start_offsets(inputs, messages.limit(0), committed_offsets),
        "start-positions",
    )
    offset_ranges = position_store.claim(
        delivery.get_unread_ranges(messages, start_offsets, inputs.feeds)
    )
    resets = _get_start_offsets(inputs, offset_ranges, committed_offsets).filter(
        "status != 'saved'"
    )
    overwrite_table(resets, f"{folder}/resets/run={run_id}")

    unread_messages = delivery.filter_by_offset_ranges(messages, offset_ranges)
    counters.add(
        run_id, build_keyed_counts(check_lines(unread_messages), inputs.address_plan)
    )
    position_store.save(offset_ranges, inputs.feeds)
    return counters.added_by(run_id)


def consumed_offset_ranges(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Maintain an audit table of consumed offset ranges per batch and partition.

    Each run upserts the batches in its log and leaves the others unchanged. Each partition's end
    offset is then committed for the feed's consumer group; committed offsets never decrease.
    """
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "consumed_offset_ranges")
    offset_ranges = delivery.compute_consumed_ranges(inputs.messages(), inputs.feeds)
    upsert_keys = [*delivery.PARTITION_KEYS, "batch_id"]
    audit_table = UpsertTable(
        spark, f"{folder}/audit", delivery.CONSUMED_SCHEMA, upsert_keys
    )
    num_runs = audit_table.load_count()
    audit_table.put(
        f"run-{num_runs}",
        offset_ranges.subtract(audit_table.read()) if num_runs else offset_ranges,
    )
    audit_df = audit_table.read()
    end_offsets = audit_df.groupBy(*delivery.PARTITION_KEYS).agg(
        F.max("until_offset").alias("until_offset")
    )
    PositionStore(spark, f"{folder}/positions").save(end_offsets, inputs.feeds)
    return audit_df


def consumer_lag_history(spark: SparkSession, data: Data) -> DataFrame:
    """Report hourly lag and stalls for each consumer group."""
    inputs = Inputs(spark, data)
    return delivery.compute_hourly_lag(
        inputs.messages(), inputs.table("offset_commits")
    )


def offset_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Find offset ranges missing from the archived log."""
    return delivery.find_offset_gaps(Inputs(spark, data).messages())


def resolver_silences(
    spark: SparkSession, data: Data, longer_than: int = delivery.SILENCE_SECONDS
) -> DataFrame:
    """Find periods when resolvers sent no messages, to tell missing data from low traffic."""
    return delivery.find_silent_periods(Inputs(spark, data).messages(), longer_than)


def _get_start_offsets(
    inputs: Inputs, partitions: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    retention_marks = inputs.table("retention_marks")
    return delivery.resolve_start_positions(
        partitions, committed_offsets, retention_marks, inputs.feeds
    )
