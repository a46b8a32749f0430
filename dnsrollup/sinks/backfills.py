"""Tables backfilled from successive logs, each of which may contain late-arriving lines.

Tables are partitioned by day and then by log. Late lines in the next log are therefore retained
without overwriting the rows already written for that day.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.functions.times import epoch_microseconds
from dnsrollup.sinks.tables import Partition, replace_partitions, list_partitions
from dnsrollup.sources.partitions import ALL_DAYS, Days
from dnsrollup.sources.tables import MESSAGE_ID


class LogFingerprint(NamedTuple):
    """Identifies a log by its first and last arrival time (microseconds) and a message ID checksum.

    Text files carry no arrival times, so their time range is unknown.
    """

    first: int | None
    last: int | None
    checksum: int

    @classmethod
    def of(cls, messages: DataFrame) -> LogFingerprint:
        arrival_time = F.when(F.isnotnull("msg_offset"), F.col("arrived_at"))
        checksum_expr = F.sum(F.hash(*MESSAGE_ID, "arrived_at").cast("decimal(38)"))
        first, last = (
            epoch_microseconds(agg_func(arrival_time)) for agg_func in (F.min, F.max)
        )
        first, last, checksum = messages.agg(first, last, checksum_expr).first()
        return cls(first, last, int(checksum or 0))

    @classmethod
    def parse(cls, name: str) -> LogFingerprint:
        return cls(*(None if part == "None" else int(part) for part in name.split("_")))

    @property
    def name(self) -> str:
        return "_".join(map(str, self))

    def covers(self, other: LogFingerprint) -> bool:
        if self.first is None or other.first is None:
            return self == other
        return self.first <= other.first and other.last <= self.last

    def may_overlap(self, other: LogFingerprint) -> bool:
        if self.first is None or other.first is None:
            return True
        return self.first <= other.last and other.first <= self.last


def backfill(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    fingerprint: LogFingerprint,
    days: Days = ALL_DAYS,
    in_scope: Callable[[Partition], bool] = lambda partition: True,
    cluster: bool = True,
) -> DataFrame:
    """Write a log's rows for the given ``days`` and return the table, including its ``log`` column.

    Previous output of the same log is overwritten within this run's day range and scope. For the
    days written, so is the output of any log whose arrival range this log covers. Earlier and later
    logs are preserved. A partially overlapping log can be neither kept nor overwritten safely, so
    it raises ``ValueError`` unless ``days`` sets both bounds to explicitly overwrite that day.
    """
    df = days.select(df)
    has_explicit_range = bool(days.first and days.last)

    def may_conflict(partition: Partition) -> bool:
        stored_fingerprint = LogFingerprint.parse(partition["log"])
        return (
            partition["day"] in days
            and in_scope(partition)
            and fingerprint.may_overlap(stored_fingerprint)
        )

    conflicts = filter(
        may_conflict, list_partitions(df.sparkSession, path, len(partition_by) + 1)
    )
    partial_overlap_days = {
        conflict["day"]
        for conflict in conflicts
        if not fingerprint.covers(LogFingerprint.parse(conflict["log"]))
    }
    if partial_overlap_days and not has_explicit_range:
        for row in df.filter(F.col("day").isin(sorted(partial_overlap_days))).take(1):
            raise ValueError(
                f"day {row.day} of {path} was built from messages that this log holds only in part;"
                " give first_day and last_day to say which days are to be replaced"
            )

    def is_outdated(partition: Partition, written_days: set[str]) -> bool:
        return may_conflict(partition) and (
            partition["log"] == fingerprint.name or partition["day"] in written_days
        )

    tagged_df = df.withColumn("log", F.lit(fingerprint.name))
    return replace_partitions(
        tagged_df, path, *partition_by, "log", cluster=cluster, is_outdated=is_outdated
    )


def sum_over_logs(df: DataFrame, count_column: str) -> DataFrame:
    """Sum backfilled counts into one row per key. Days with a single log are not shuffled."""
    log_counts = Counter(folder[:-1] for folder in _folders(df))
    multi_log_days = {
        unquote(folder[-1].partition("=")[2])
        for folder, n in log_counts.items()
        if n > 1
    }
    if not multi_log_days:
        return df.drop("log")
    is_multi_log_day = F.col("day").isin(multi_log_days)
    keys = [name for name in df.columns if name not in (count_column, "log")]
    summed = (
        df.filter(is_multi_log_day)
        .groupBy(*keys)
        .agg(F.sum(count_column).alias(count_column))
    )
    return df.filter(~is_multi_log_day).drop("log").unionByName(summed)


def _folders(df: DataFrame) -> set[tuple[str, ...]]:
    return {tuple(unquote(file).split("/")[:-1]) for file in df.inputFiles()}
