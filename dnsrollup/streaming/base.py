"""Base class for streaming jobs: startup, checkpoint recovery and archive replay."""

from __future__ import annotations

import hashlib
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dnsrollup.feeds import Feed
from dnsrollup.files import get_or_create_marker
from dnsrollup.operators.validation import (
    check_feed_lines,
    check_lines,
    require_valid_feeds,
)
from dnsrollup.sources.messages import MessageFiles, MessageSource
from dnsrollup.sources.replay import DEFAULT_BATCHES, MAX_BATCH_BYTES, ReplaySource


@runtime_checkable
class Compactable(Protocol):
    def compact(self) -> list[str]: ...


class StreamJob(ABC):
    """Message stream consumer that stores its tables and checkpoints under ``path``.

    If ``feeds`` is set, it reads their topics with per-feed rules; otherwise it reads all topics
    with the default rules. Replays and live runs use separate checkpoints but share the tables.
    """

    def __init__(
        self, spark: SparkSession, path: str, feeds: Sequence[Feed] | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.feeds = feeds

    @abstractmethod
    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Apply the job's row-level transformations to the streaming DataFrame."""

    @abstractmethod
    def add_batch(self, load_id: str, rows: DataFrame) -> None:
        """Process one micro-batch of prepared rows. Must be idempotent for a given ``load_id``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def follow(self, feeds: Sequence[Feed]) -> None:
        """Set the feeds to consume. Raise ``ValueError`` if their rules are invalid."""
        require_valid_feeds(self.spark, feeds)
        self.feeds = feeds

    def check(self, messages_df: DataFrame) -> DataFrame:
        """Parse and validate log lines using the configured rules."""
        if self.feeds is None:
            return check_lines(messages_df)
        return check_feed_lines(messages_df, self.feeds)

    def start(
        self, source: MessageSource, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start or resume from the checkpoint, triggering a batch every ``trigger_seconds``.

        Without a trigger interval, the query processes all available data and stops.
        """
        if isinstance(source, MessageFiles):
            self._claim(source.path, "live")
        return self._start(
            source.stream(self.spark), f"{self.path}/checkpoint", trigger_seconds
        )

    def replay(
        self,
        archive: str,
        batches: int = DEFAULT_BATCHES,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> DataFrame:
        """Stream the archive files that have not been replayed yet and return the result."""
        self._claim(archive, "replayed")
        replay_dir = f"{self.path}/replay"
        source = ReplaySource(self.spark, archive, replay_dir, batches, max_batch_bytes)
        self._replay(source, f"{replay_dir}/checkpoint")
        return self.read()

    def compact(self) -> list[str]:
        """Compact each of the job's tables and return the obsolete directories."""
        tables = (
            member for member in vars(self).values() if isinstance(member, Compactable)
        )
        return [folder for table in tables for folder in table.compact()]

    def _replay(self, source: ReplaySource, checkpoint: str) -> None:
        self._start(source.stream(), checkpoint, None).awaitTermination()

    def _start(
        self, messages_df: DataFrame, checkpoint: str, trigger_seconds: int | None
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": f"{trigger_seconds} seconds"}
            if trigger_seconds
            else {"availableNow": True}
        )
        if self.feeds is not None:
            messages_df = messages_df.filter(
                F.col("topic").isin([feed.topic for feed in self.feeds])
            )
        # Batch IDs reset with a new checkpoint; a unique prefix stops them looking like retries.
        prefix = get_or_create_marker(
            self.spark, f"{checkpoint}/name", uuid.uuid4().hex
        )
        return (
            self.prepare(messages_df)
            .writeStream.foreachBatch(
                lambda rows, batch_id: self.add_batch(f"{prefix}-{batch_id}", rows)
            )
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def _claim(self, source_path: str, mode: str) -> None:
        """Reserve a path for live or replay use, as the separate checkpoints would double count."""
        digest = hashlib.sha256(source_path.rstrip("/").encode()).hexdigest()
        existing_mode = get_or_create_marker(
            self.spark, f"{self.path}/sources/{digest}", mode
        )
        if existing_mode != mode:
            raise ValueError(
                f"{source_path} is a {existing_mode} source of this job; it would count twice"
            )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame for a batch's writes. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
