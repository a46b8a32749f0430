"""Execution modes for streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dnsrollup.feeds import Feed
from dnsrollup.sources.messages import MessageSource
from dnsrollup.sources.replay import DEFAULT_BATCHES, MAX_BATCH_BYTES
from dnsrollup.streaming.base import StreamJob


@dataclass(frozen=True)
class Replay:
    """Replay the full archive in about ``batches`` batches, or more to fit ``max_batch_bytes``."""

    batches: int = DEFAULT_BATCHES
    max_batch_bytes: int = MAX_BATCH_BYTES

    def run(self, job: StreamJob, archive_path: str) -> DataFrame:
        return job.replay(archive_path, self.batches, self.max_batch_bytes)


@dataclass(frozen=True)
class Live:
    """Consume a live source until stopped, or until caught up if no trigger interval is set.

    If ``feeds`` is set, only their topics are consumed, each using its own feed's rules.
    """

    source: MessageSource
    every_seconds: int | None = None
    feeds: Sequence[Feed] | None = None

    def run(self, job: StreamJob, archive_path: str) -> DataFrame:
        if self.feeds is not None:
            job.follow(self.feeds)
        job.start(self.source, self.every_seconds).awaitTermination()
        return job.read()


@dataclass(frozen=True)
class Compact:
    """Compact the loads in a stopped job's tables without consuming any messages.

    The result lists each ``obsolete_folder``, which can be deleted once no active reader needs it.
    """

    def run(self, job: StreamJob, archive_path: str) -> DataFrame:
        obsolete_folders = [(folder,) for folder in job.compact()]
        return job.spark.createDataFrame(obsolete_folders, "obsolete_folder STRING")


Mode = Replay | Live | Compact

REPLAY = Replay()
