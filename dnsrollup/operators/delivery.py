"""Track log delivery and consumption: offsets, consumed ranges, offset gaps and silent periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsrollup.feeds import Feed
from dnsrollup.functions.times import (
    HOUR,
    period_number,
    period_start,
    seconds_between,
    whole_seconds_between,
)
from dnsrollup.plans.feed_values import with_feed_value
from dnsrollup.plans.joins import broadcast_if_small
from dnsrollup.plans.ordering import with_previous
from dnsrollup.sources.tables import MESSAGE_ID

PARTITION_KEYS = ["topic", "partition_id"]
CONSUMED_SCHEMA = (
    "topic STRING, partition_id BIGINT, batch_id BIGINT, from_offset BIGINT, until_offset BIGINT,"
    " messages BIGINT, repeats BIGINT"
)

SILENCE_SECONDS = 1800


def get_latest_commits(offset_commits: DataFrame) -> DataFrame:
    """Return the last committed offset per group and partition, even if it is null or a rewind."""
    return offset_commits.groupBy("consumer_group", *PARTITION_KEYS).agg(
        F.expr("max_by(saved_offset, commit_id) AS saved_offset")
    )


def resolve_start_positions(
    messages: DataFrame,
    saved_offsets: DataFrame,
    retention_marks: DataFrame,
    feeds: Sequence[Feed],
) -> DataFrame:
    """Resolve the restart offset of every feed partition found in any of the input tables.

    Use the ``saved`` offset of the feed's consumer group, falling back to the earliest retained
    offset if the status is ``unsaved`` or ``expired``.
    """
    saved_offsets = with_feed_value(
        saved_offsets, "own_group", {feed.topic: feed.consumer_group for feed in feeds}
    )
    feed_group_offset = F.expr("if(consumer_group = own_group, saved_offset, NULL)")
    return (
        messages.selectExpr(
            *PARTITION_KEYS, "NULL AS saved_offset", "NULL AS earliest_offset"
        )
        .union(saved_offsets.select(*PARTITION_KEYS, feed_group_offset, F.lit(None)))
        .union(retention_marks.selectExpr(*PARTITION_KEYS, "NULL", "earliest_offset"))
        .filter(F.col("topic").isin([feed.topic for feed in feeds]))
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.expr("max(saved_offset) AS saved_offset"),
            F.expr("coalesce(max(earliest_offset), 0) AS earliest_offset"),
        )
        .selectExpr(
            "*",
            """CASE WHEN saved_offset IS NULL THEN 'unsaved'
                    WHEN saved_offset < earliest_offset THEN 'expired'
                    ELSE 'saved' END AS status""",
            "greatest(saved_offset, earliest_offset) AS start_offset",
            "if(saved_offset < earliest_offset, earliest_offset - saved_offset, 0) AS lost_offsets",
        )
    )


def get_unread_messages(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Join messages to ``start_offsets`` and keep those at or after their ``start_offset``.

    Here and below, ``start_offsets`` should be materialized so that its size can be measured.
    """
    return messages.join(broadcast_if_small(start_offsets), PARTITION_KEYS).filter(
        "msg_offset >= start_offset"
    )


def get_unread_ranges(
    messages: DataFrame, start_offsets: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return each partition's unread range: ``start_offset``, ``until_offset``, ``first_arrival``.

    A feed partition missing from ``start_offsets`` starts at 0, which avoids scanning the log to
    discover such partitions first.
    """
    return (
        messages.filter(F.col("topic").isin([feed.topic for feed in feeds]))
        .join(broadcast_if_small(start_offsets), PARTITION_KEYS, "left")
        .fillna(0, "start_offset")
        .filter("msg_offset >= start_offset")
        .groupBy(*PARTITION_KEYS, "start_offset")
        .agg(
            F.expr("max(msg_offset) + 1 AS until_offset"),
            F.expr("min(arrived_at) AS first_arrival"),
        )
    )


def filter_by_offset_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the messages within the ranges from ``get_unread_ranges``.

    The scan skips messages that arrived before the earliest ``first_arrival``.
    """
    recent = messages.filter(
        F.col("arrived_at") >= ranges.agg(F.min("first_arrival")).scalar()
    )
    return get_unread_messages(recent, ranges).filter("msg_offset < until_offset")


def with_backlog(start_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``backlog``: the number of distinct unread messages in the partition."""
    unread_counts = _summarize_offsets(
        get_unread_messages(messages, start_offsets), PARTITION_KEYS
    ).select(*PARTITION_KEYS, "messages")
    return start_offsets.join(unread_counts, PARTITION_KEYS, "left").selectExpr(
        *start_offsets.columns, "coalesce(messages, 0) AS backlog"
    )


def compute_consumed_ranges(messages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Compute the offset range consumed from each partition in each of a feed's batch intervals.

    ``batch_id`` numbers the intervals from the Unix epoch. ``repeats`` counts duplicate deliveries.
    """
    batch_intervals = {
        feed.topic: feed.batch_seconds for feed in feeds if feed.batch_seconds >= 1
    }
    feed_messages = messages.filter(F.col("topic").isin(list(batch_intervals)))
    batch_id = period_number(F.col("arrived_at"), F.col("seconds"))
    batched = with_feed_value(
        feed_messages, "seconds", batch_intervals, "int"
    ).withColumn("batch_id", batch_id)
    return _summarize_offsets(batched, [*PARTITION_KEYS, "batch_id"])


def compute_hourly_lag(messages: DataFrame, offset_commits: DataFrame) -> DataFrame:
    """Compute consumer lag per group and partition at the end of each hour.

    Only hours with a message arrival or an offset commit have a row. ``lag`` is ``log_end`` minus
    the latest ``saved_offset``: negative if the offset is past the log end, and null if either is
    unknown. ``is_stalled`` means the group is behind and has not advanced since its previous row.
    """
    consumer_keys = ["consumer_group", *PARTITION_KEYS]
    arrivals = messages.groupBy(*PARTITION_KEYS, _hour_start("arrived_at")).agg(
        F.expr("max(msg_offset) + 1 AS log_end")
    )
    commits = offset_commits.groupBy(*consumer_keys, _hour_start("saved_at")).agg(
        F.expr("max(struct(commit_id, saved_offset)) AS latest"),
        F.expr("count(*) AS commits"),
    )
    running_window = Window.partitionBy(*consumer_keys).orderBy("hour_start")
    return (
        arrivals.join(offset_commits.select(*consumer_keys).distinct(), PARTITION_KEYS)
        .join(commits, [*consumer_keys, "hour_start"], "full")
        .withColumn("log_end", F.max("log_end").over(running_window))
        .withColumn(
            "saved_offset", F.max("latest").over(running_window)["saved_offset"]
        )
        .withColumn("saved_before", F.lag("saved_offset").over(running_window))
        .selectExpr(
            *consumer_keys,
            "hour_start",
            "coalesce(commits, 0) AS commits",
            "saved_offset",
            "log_end",
            "log_end - saved_offset AS lag",
            "(saved_offset < log_end AND saved_offset <= saved_before) IS TRUE AS is_stalled",
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in a partition."""
    deduplicated = messages.select(*MESSAGE_ID, "arrived_at").distinct()
    offset_bucket = F.expr("msg_offset >> 14")
    return (
        with_previous(
            deduplicated,
            PARTITION_KEYS,
            "msg_offset",
            offset_bucket,
            ["msg_offset", "arrived_at"],
        )
        .filter("msg_offset > previous.msg_offset + 1")
        .selectExpr(
            *PARTITION_KEYS,
            "previous.msg_offset + 1 AS from_offset",
            "msg_offset AS until_offset",
            "msg_offset - previous.msg_offset - 1 AS missing",
            "previous.arrived_at AS arrived_before",
            "arrived_at AS arrived_after",
        )
    )


def find_silent_periods(
    messages: DataFrame, threshold_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Find periods longer than ``threshold_seconds`` in which a resolver sent no messages.

    ``is_open`` marks a period still ongoing at the latest arrival in the whole log.

    Arrivals are bucketed by the threshold. No silent period fits inside one bucket, so only each
    bucket's first and last arrival are shuffled and sorted: by default 48 rows per resolver per
    day, regardless of traffic.
    """
    last_arrival = messages.agg(F.max("arrived_at")).scalar()
    buckets = (
        messages.filter("msg_key IS NOT NULL")
        .groupBy(
            "topic", "msg_key", period_number(F.col("arrived_at"), threshold_seconds)
        )
        .agg(
            F.min("arrived_at").alias("resumed"),
            F.max("arrived_at").alias("silent_from"),
        )
    )
    next_arrival = F.lead("resumed").over(
        Window.partitionBy("topic", "msg_key").orderBy("resumed")
    )
    silent_from = F.col("silent_from")
    silent_until = F.col("silent_until")
    return (
        buckets.withColumn("resumed", next_arrival)
        .withColumn("silent_until", F.coalesce("resumed", last_arrival))
        .filter(seconds_between(silent_from, silent_until) > threshold_seconds)
        .select(
            "topic",
            "msg_key",
            silent_from,
            silent_until,
            whole_seconds_between(silent_from, silent_until).alias("silent_seconds"),
            F.isnull("resumed").alias("is_open"),
        )
    )


def _hour_start(timestamp_col: str) -> Column:
    return period_start(F.col(timestamp_col), HOUR).alias("hour_start")


def _summarize_offsets(messages: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the offset range, distinct offset count and duplicate count per group.

    Offsets are dense, so they are shuffled as 64-bit bitmaps instead of one row per offset.
    """
    bucket_stats = messages.groupBy(*group_keys, F.expr("msg_offset >> 6")).agg(
        F.expr("min(msg_offset) AS lowest"),
        F.expr("max(msg_offset) AS highest"),
        F.expr("bit_count(bit_or(shiftleft(1L, int(msg_offset & 63)))) AS offsets"),
        F.expr("count(*) AS deliveries"),
    )
    return bucket_stats.groupBy(*group_keys).agg(
        F.expr("min(lowest) AS from_offset"),
        F.expr("max(highest) + 1 AS until_offset"),
        F.expr("sum(offsets) AS messages"),
        F.expr("sum(deliveries - offsets) AS repeats"),
    )
