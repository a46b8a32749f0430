"""The position store: the next offset to read, per consumer group and partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dnsrollup.feeds import Feed
from dnsrollup.plans.feed_values import with_feed_value
from dnsrollup.sinks.ledger import Ledger, UpsertTable, merge_by

_PARTITION_KEYS = ["topic", "partition_id"]
_PARTITION_SCHEMA = "topic STRING, partition_id BIGINT"
_KEYS = ["consumer_group", *_PARTITION_KEYS]


class PositionStore:
    """Offsets committed by this library. Commits are atomic and offsets never decrease."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        saved_schema = (
            f"consumer_group STRING, {_PARTITION_SCHEMA}, saved_offset BIGINT"
        )
        claimed_schema = (
            f"{_PARTITION_SCHEMA}, start_offset BIGINT, until_offset BIGINT,"
            " first_arrival TIMESTAMP_NTZ"
        )
        merge_max_offset = merge_by(_KEYS, saved_offset="max(saved_offset)")
        self._saved = Ledger(spark, f"{path}/saved", saved_schema, merge_max_offset)
        self._claimed = UpsertTable(
            spark, f"{path}/claimed", claimed_schema, _PARTITION_KEYS
        )

    def next_run(self) -> str:
        """Return the ID of the next run. It does not change until that run commits its offsets."""
        return f"run-{self._saved.load_count()}"

    def claim(self, offset_ranges: DataFrame) -> DataFrame:
        """Claim and return the next run's offset ranges, reusing an interrupted attempt's claim."""
        run_id = self.next_run()
        self._claimed.put(run_id, offset_ranges)
        return self._claimed.changes(run_id)

    def save(
        self, consumed: DataFrame, feeds: Sequence[Feed], load_id: str | None = None
    ) -> None:
        """Commit each partition's ``until_offset`` under its feed's consumer group."""
        groups_by_topic = {feed.topic: feed.consumer_group for feed in feeds}
        offsets = consumed.selectExpr(*_PARTITION_KEYS, "until_offset AS saved_offset")
        group_offsets = with_feed_value(offsets, "consumer_group", groups_by_topic)
        self._saved.add(load_id or self.next_run(), group_offsets)

    def compact(self) -> list[str]:
        return self._saved.compact()

    def read(self) -> DataFrame:
        return self._saved.read()

    def over(self, fallback_offsets: DataFrame) -> DataFrame:
        """Return the saved offsets, using ``fallback_offsets`` for partitions that have none."""
        saved_offsets = self.read()
        return saved_offsets.unionByName(
            fallback_offsets.join(saved_offsets, _KEYS, "left_anti")
        )
