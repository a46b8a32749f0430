"""Resume the streaming count from another deployment's committed offsets."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dnsrollup.feeds import Feed
from dnsrollup.files import get_or_create_marker
from dnsrollup.operators.counting import DIMENSIONS, IS_COUNTABLE, enrich
from dnsrollup.operators.delivery import PARTITION_KEYS
from dnsrollup.plans.joins import broadcast_if_small
from dnsrollup.sinks.positions import PositionStore
from dnsrollup.sinks.refusals import filter_valid_feeds
from dnsrollup.sinks.tables import write_once
from dnsrollup.sources.messages import KafkaTopics, MessageSource, require_offsets
from dnsrollup.streaming.base import cached
from dnsrollup.streaming.counts import RunningCounts
from dnsrollup.streaming.landing import CheckResults


class FeedTakeover(RunningCounts):
    """Resumes counting from a previous deployment's offsets and commits its own after each batch.

    ``start_positions`` is the output of ``resolve_start_positions``. It is persisted on the first
    start; after that, the checkpoint determines what is read. Partitions with a missing or expired
    offset are reported in ``resets``. Feeds with invalid rules are reported in ``refused`` and
    skipped. Their offsets stay unchanged, so a deployment in another directory can resume them once
    the rules are fixed.

    A batch's totals and offsets are stored under the same load ID, so replaying the batch recovers
    from a failure between the two writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feeds: Sequence[Feed],
        ip_ranges: DataFrame,
        start_positions: DataFrame,
        **count_options: Any,
    ) -> None:
        valid_feeds = filter_valid_feeds(spark, feeds, f"{path}/refused")
        topics = sorted(feed.topic for feed in valid_feeds)
        digest = hashlib.sha256(repr(topics).encode()).hexdigest()
        if get_or_create_marker(spark, f"{path}/topics", digest) != digest:
            raise ValueError(
                f"{path} has taken over other feeds; new ones need their own folder"
            )
        super().__init__(spark, path, valid_feeds, ip_ranges, **count_options)
        self.positions = PositionStore(spark, f"{path}/positions")
        self.starts = write_once(
            start_positions.filter(F.col("topic").isin(topics)), f"{path}/starts"
        )
        write_once(self.starts.filter("status != 'saved'"), f"{path}/resets")

    def follow(self, feeds: Sequence[Feed]) -> None:
        raise ValueError(
            "a takeover keeps its own feeds; run it with 'dnsrollup stream' instead"
        )

    def positioned(self, source: MessageSource) -> MessageSource:
        """Apply the start offsets to a Kafka source; return other sources unchanged."""
        if not isinstance(source, KafkaTopics):
            return source
        rows = self.starts.select(*PARTITION_KEYS, "start_offset").collect()
        offsets = {(topic, partition): offset for topic, partition, offset in rows}
        return source.starting_at([feed.topic for feed in self.feeds], offsets)

    def start(
        self, source: MessageSource, every_seconds: int | None = None
    ) -> StreamingQuery:
        return super().start(self.positioned(source), every_seconds)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return enrich(
            self.check(filter_from_start_offsets(messages, self.starts)), self.plan
        ).selectExpr(
            *PARTITION_KEYS,
            "msg_offset",
            *DIMENSIONS,
            f"{IS_COUNTABLE} AS is_countable",
        )

    def add_batch(self, load_id: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            super().add_batch(load_id, batch_df.filter("is_countable"))
            end_offsets = batch_df.groupBy(*PARTITION_KEYS).agg(
                F.expr("max(msg_offset) + 1 AS until_offset")
            )
            self.positions.save(end_offsets, self.feeds, load_id)


class TakeoverCheckResults(CheckResults):
    """Writes validation results for only the messages that a ``FeedTakeover`` consumes."""

    def __init__(
        self, takeover: FeedTakeover, path: str, *file_counts: int | None
    ) -> None:
        super().__init__(takeover.spark, path, takeover.feeds, *file_counts)
        self._takeover = takeover

    def start(
        self, source: MessageSource, every_seconds: int | None = None
    ) -> StreamingQuery:
        return super().start(self._takeover.positioned(source), every_seconds)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return super().prepare(
            filter_from_start_offsets(messages, self._takeover.starts)
        )


def filter_from_start_offsets(
    messages: DataFrame, start_positions: DataFrame
) -> DataFrame:
    """Keep messages at or after their partition's ``start_offset``, which defaults to 0."""
    start_offsets = broadcast_if_small(
        start_positions.select(*PARTITION_KEYS, "start_offset")
    )
    joined_df = require_offsets(messages).join(start_offsets, PARTITION_KEYS, "left")
    return joined_df.filter("msg_offset >= coalesce(start_offset, 0)")
