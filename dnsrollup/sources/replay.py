"""Replay a message archive as a stream to backfill a streaming job.

A file stream never splits a file across batches. Files are streamed in place, except that those
larger than a batch are first split into chunks by a separate streaming query. Spark's checkpoints
track which files have been read or split, so each run picks up all new files, regardless of their
number or modification times.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.files import HadoopPath, get_or_create_marker
from dnsrollup.sources.messages import MessageFiles

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES = 64 << 30

_MIN_CHUNK_BYTES = 512 << 10
# Files up to this multiple of the batch size are not split.
_SIZE_TOLERANCE_FACTOR = 1.25


class ReplaySource:
    """Streams an archive in about ``batches`` batches, or more if ``max_batch_bytes`` requires it.

    ``work_dir`` stores the chunks and the file split threshold, which is fixed on the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive: str,
        work_dir: str,
        batches: int = DEFAULT_BATCHES,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> None:
        if batches < 1 or max_batch_bytes < 1:
            raise ValueError("a replay needs at least one batch, of at least one byte")
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(archive)
        )
        batch_bytes = min(
            math.ceil(_sum_file_bytes(files_df) / batches) or max_batch_bytes,
            max_batch_bytes,
        )
        split_threshold = int(
            get_or_create_marker(
                spark,
                f"{work_dir}/whole",
                str(int(batch_bytes * _SIZE_TOLERANCE_FACTOR)),
            )
        )
        chunks_per_batch = min(
            batch_bytes // _MIN_CHUNK_BYTES, spark.sparkContext.defaultParallelism
        )

        self._spark = spark
        self._archive = MessageFiles(archive, bytes_per_batch=batch_bytes)
        self._pieces = MessageFiles(
            f"{work_dir}/pieces", files_per_batch=max(chunks_per_batch, 1)
        )
        self._is_large = F.col("_metadata.file_size") > split_threshold
        HadoopPath(spark, self._pieces.path).create_folder()
        if oversized_bytes := _sum_file_bytes(
            files_df.filter(F.col("length") > split_threshold)
        ):
            self._cut_large_files(
                math.ceil(oversized_bytes / batch_bytes), f"{work_dir}/cutting"
            )

    def stream(self) -> DataFrame:
        """Stream the messages, with the path of the source file or chunk in ``file``."""
        return self._joined(
            self._archive.stream(self._spark), self._pieces.stream(self._spark)
        )

    def read(self) -> DataFrame:
        """Return the same rows as ``stream`` in a batch DataFrame."""
        return self._joined(
            self._archive.read(self._spark), self._pieces.read(self._spark)
        )

    def _joined(self, archive_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
        file = F.col("_metadata.file_path").alias("file")
        return (
            archive_df.filter(~self._is_large)
            .select("*", file)
            .union(chunks_df.select("*", file))
        )

    def _cut_large_files(self, batches: int, checkpoint: str) -> None:
        unthrottled_source = MessageFiles(self._archive.path)
        row_count = unthrottled_source.read(self._spark).filter(self._is_large).count()
        (
            unthrottled_source.stream(self._spark)
            .filter(self._is_large)
            .writeStream.option("checkpointLocation", checkpoint)
            .option(
                "maxRecordsPerFile",
                math.ceil(row_count / (batches * self._pieces.files_per_batch)),
            )
            .trigger(availableNow=True)
            .start(self._pieces.path, format="parquet")
            .awaitTermination()
        )


def _sum_file_bytes(files_df: DataFrame) -> int:
    return files_df.agg(F.sum("length")).first()[0] or 0
