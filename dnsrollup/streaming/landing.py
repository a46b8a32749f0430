"""Raw message ingestion: collect metrics, route by validation result, and archive.

Log lines are written to plain Parquet directories that any reader can open. Each batch writes its
own ``batch=`` partition, which is overwritten if the batch is replayed.
"""

from __future__ import annotations

from collections.abc import Container, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from dnsrollup.feeds import Feed
from dnsrollup.functions.times import SLOT, day_text, period_number
from dnsrollup.operators.validation import filter_valid
from dnsrollup.sinks.ledger import Ledger, merge_by
from dnsrollup.sinks.tables import cluster_for_write, overwrite_partitions
from dnsrollup.sources.messages import require_offsets
from dnsrollup.sources.partitions import SMALL_PAGE_OPTIONS, SlotRanges, read_partitions
from dnsrollup.sources.tables import MESSAGE_ID, SCHEMAS, parse_column_names
from dnsrollup.streaming.base import StreamJob, cached

# Deduplicate within small offset blocks so that a hot partition is spread across all tasks.
_BLOCK_KEYS = ["block", "topic", "partition_id"]
_OFFSETS_PER_BLOCK = 64
# Only heavy duplication exceeds this size. Each task then deduplicates locally before the shuffle.
_MAX_BLOCK_ROWS = 4096


class IngestionStats(StreamJob):
    """Tracks the message count, byte count and offset range of each topic partition."""

    _SCHEMA = (
        "topic STRING, partition_id BIGINT, messages BIGINT, null_lines BIGINT, line_bytes BIGINT,"
        " from_offset BIGINT, until_offset BIGINT"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        merge_fn = merge_by(
            ["topic", "partition_id"],
            messages="sum(messages)",
            null_lines="sum(null_lines)",
            line_bytes="sum(line_bytes)",
            from_offset="min(from_offset)",
            until_offset="max(until_offset)",
        )
        self._intake = Ledger(spark, f"{path}/intake", self._SCHEMA, merge_fn)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.selectExpr(
            "topic",
            "partition_id",
            "1 AS messages",
            "int(log_line IS NULL) AS null_lines",
            "coalesce(octet_length(log_line), 0) AS line_bytes",
            "msg_offset AS from_offset",
            "msg_offset + 1 AS until_offset",
        )

    def add_batch(self, load_id: str, batch_df: DataFrame) -> None:
        self._intake.add(load_id, self._intake.merged(batch_df))

    def read(self) -> DataFrame:
        return self._intake.read()


class CheckResults(StreamJob):
    """Writes valid lines to ``correct`` and rejected lines, with their reason, to ``error``.

    The number of files per batch is configurable for each output; the default is one per task.
    """

    _SCHEMA = (
        "topic STRING, partition_id BIGINT, msg_offset BIGINT, reject_reason STRING,"
        " log_line STRING, batch STRING"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feeds: Sequence[Feed] | None = None,
        correct_files: int | None = None,
        error_files: int | None = None,
    ) -> None:
        super().__init__(spark, path, feeds)
        self._files = {"correct": correct_files, "error": error_files}

    def prepare(self, messages: DataFrame) -> DataFrame:
        return self.check(messages).select(*MESSAGE_ID, "reject_reason", "log_line")

    def add_batch(self, load_id: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            self._write(
                "correct", load_id, filter_valid(batch_df).drop("reject_reason")
            )
            self._write("error", load_id, batch_df.filter("reject_reason IS NOT NULL"))

    def read(self) -> DataFrame:
        valid_df, rejected_df = (
            read_partitions(
                self.spark, f"{self.path}/{verdict}", self._SCHEMA
            ).selectExpr(
                *MESSAGE_ID, f"'{verdict}' AS verdict", "reject_reason", "log_line"
            )
            for verdict in self._files
        )
        return valid_df.union(rejected_df)

    def _write(self, verdict: str, load_id: str, df: DataFrame) -> None:
        num_files = self._files[verdict]
        df = (df.repartition(num_files) if num_files else df).withColumn(
            "batch", F.lit(load_id)
        )
        overwrite_partitions(df, f"{self.path}/{verdict}", "batch", cluster=False)


class LogArchive(StreamJob):
    """Archives each message exactly once, partitioned by arrival day.

    A duplicate has the same arrival time as its original, so the archive is the only state needed:
    each batch is deduplicated against the stored IDs for its five-minute slots, regardless of age.

    Stored IDs are read as runs of consecutive offsets. The last message of a run holds the
    ``run_length`` and the others hold 0. Run ends are sorted first in each file so that reads can
    skip the remaining Parquet pages. A null ``run_length`` is treated as a run of one message.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.archive_path = f"{path}/dns_messages.parquet"

    def prepare(self, messages: DataFrame) -> DataFrame:
        projected_df = require_offsets(messages).select(
            *parse_column_names(SCHEMAS["dns_messages"])
        )
        arrival_time = F.col("arrived_at")
        return projected_df.withColumns(
            {
                "arrival_slot": period_number(arrival_time, SLOT),
                "arrival_day": day_text(arrival_time),
            }
        )

    def add_batch(self, load_id: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            max_block_size = Observation()
            block_counts = (
                _with_block(batch_df)
                .groupBy(*_BLOCK_KEYS, "arrival_day", "arrival_slot")
                .count()
            )
            block_counts = block_counts.observe(
                max_block_size, F.max("count").alias("rows")
            )
            slot_ranges = SlotRanges.of(block_counts, "arrival_day", "arrival_slot")
            is_skewed = (
                slot_ranges.days and max_block_size.get["rows"] > _MAX_BLOCK_ROWS
            )

            archived_df = self._stored(slot_ranges.days).filter(
                slot_ranges.cover("arrival_slot")
            )
            offset_runs = _get_offset_runs(
                archived_df.filter(F.col("batch") != load_id)
            )
            new_df = _with_run_length(
                _deduplicate_against_runs(
                    batch_df.distinct() if is_skewed else batch_df, offset_runs
                )
            )
            sorted_df = (
                cluster_for_write(new_df, "arrival_day")
                .sortWithinPartitions(
                    "arrival_day", F.col("run_length") == 0, "arrival_slot"
                )
                .withColumn("batch", F.lit(load_id))
            )
            partition_cols = ["arrival_day", "batch"]
            overwrite_partitions(
                sorted_df,
                self.archive_path,
                *partition_cols,
                cluster=False,
                **SMALL_PAGE_OPTIONS,
            )

    def read(self) -> DataFrame:
        return self._stored().drop("arrival_slot", "run_length", "batch")

    def _stored(self, days: Container[str] | None = None) -> DataFrame:
        schema = (
            f"{SCHEMAS['dns_messages']}, arrival_slot BIGINT, run_length INT,"
            " arrival_day STRING, batch STRING"
        )
        return read_partitions(self.spark, self.archive_path, schema, days)


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn("block", F.expr(f"msg_offset DIV {_OFFSETS_PER_BLOCK}"))


def _get_offset_runs(archived_df: DataFrame) -> DataFrame:
    """Return each stored run's first message ID and ``last_offset``. IDs with a null never match."""
    run_ends = archived_df.filter("run_length > 0 OR run_length IS NULL").dropna(
        subset=MESSAGE_ID
    )
    return run_ends.selectExpr(
        "topic",
        "partition_id",
        "msg_offset - coalesce(run_length - 1, 0) AS msg_offset",
        "msg_offset AS last_offset",
    )


def _deduplicate_against_runs(df: DataFrame, offset_runs: DataFrame) -> DataFrame:
    """Return the distinct rows not covered by any offset run, with a ``block`` column.

    Each run sorts before the rows it covers.
    """
    sort_cols = [
        "msg_offset",
        F.desc_nulls_last("last_offset"),
        "arrived_at",
        "msg_key",
        "log_line",
    ]
    running_window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    duplicate_flags = {
        "is_copy": F.row_number().over(running_window) > F.rank().over(running_window),
        "is_stored": F.max("last_offset").over(running_window) >= F.col("msg_offset"),
    }
    return (
        _with_block(df.unionByName(offset_runs, allowMissingColumns=True))
        .withColumns(duplicate_flags)
        .filter("NOT is_copy AND is_stored IS NOT TRUE")
        .select("block", *df.columns)
    )


def _with_run_length(df: DataFrame) -> DataFrame:
    """Add ``run_length`` and drop ``block``.

    Runs never cross a block or slot boundary, so a duplicate is always compared with its run.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("msg_offset")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    offset = F.col("msg_offset")
    slot = F.col("arrival_slot")
    continues_run = (offset - F.lag(offset).over(block_window) == 1) & (
        slot == F.lag(slot).over(block_window)
    )
    run_start = F.max(F.when(~F.col("follows"), offset)).over(running_window)
    run_length = F.when(F.lead("follows").over(block_window), 0).otherwise(
        offset - run_start + 1
    )
    return (
        df.withColumn("follows", continues_run.eqNullSafe(True))
        .withColumn("run_length", run_length.cast("int"))
        .drop("block", "follows")
    )
