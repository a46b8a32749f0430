"""Log message sources. Every source returns the ``dns_messages`` schema."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.sources.tables import SCHEMAS

# Offset reset policies for a consumer with no committed offset, by legacy and current Kafka name.
STARTING_OFFSETS = {
    "smallest": "earliest",
    "earliest": "earliest",
    "largest": "latest",
    "latest": "latest",
}
# Sentinel for a partition's earliest offset in Spark's Kafka source.
_EARLIEST = -2


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka message source. Requires Spark's Kafka connector on the classpath.

    ``starting_offsets`` applies only to the first run; restarts resume from the checkpoint. Unless
    ``fail_on_data_loss`` is set, an expired offset is reset to the earliest retained offset.
    ``partitions`` gives a topic's partition count when saved offsets are not enough to infer it.
    """

    bootstrap_servers: str
    topics: Sequence[str]
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    min_partitions: int | None = None
    max_offsets_per_batch: int | None = None
    group_prefix: str | None = None
    partitions: Mapping[str, int] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.starting_offsets not in STARTING_OFFSETS:
            raise ValueError(
                f"starting_offsets must be one of {', '.join(STARTING_OFFSETS)}"
            )

    def starting_at(
        self, topics: Sequence[str], offsets: Mapping[tuple[str, int], int]
    ) -> KafkaTopics:
        """Return a copy reading ``topics`` from ``offsets``; other partitions start at earliest."""
        partition_counts = {topic: self.partitions.get(topic, 0) for topic in topics}
        for topic, partition in offsets:
            partition_counts[topic] = max(partition_counts[topic], partition + 1)
        if unknown := [topic for topic in topics if not partition_counts[topic]]:
            raise ValueError(
                f"no position shows the partitions of {unknown[0]}; give their number"
            )
        start_offsets = {
            topic: {
                partition: offsets.get((topic, partition), _EARLIEST)
                for partition in range(count)
            }
            for topic, count in partition_counts.items()
        }
        options = {**self.options, "startingOffsets": json.dumps(start_offsets)}
        return replace(self, topics=topics, options=options)

    def reader_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": STARTING_OFFSETS[self.starting_offsets],
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "minPartitions": self.min_partitions,
            "maxOffsetsPerTrigger": self.max_offsets_per_batch,
            "groupIdPrefix": self.group_prefix,
            **self.options,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        kafka_df = (
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )
        return parse_kafka_records(kafka_df)


def parse_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka columns to the message schema. Arrival times use the session time zone."""
    return kafka_df.selectExpr(
        "topic",
        "bigint(`partition`) AS partition_id",
        "`offset` AS msg_offset",
        "CAST(`timestamp` AS TIMESTAMP_NTZ) AS arrived_at",
        "string(key) AS msg_key",
        "string(value) AS log_line",
    )


@dataclass(frozen=True)
class MessageFiles:
    """Source for messages archived in a Parquet file or directory. Streams read each file once."""

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(SCHEMAS["dns_messages"])
        return reader.options(**_file_options()).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        options = _file_options(self.files_per_batch, self.bytes_per_batch)
        reader = spark.readStream.schema(SCHEMAS["dns_messages"])
        return reader.options(**options).parquet(self.path)


@dataclass(frozen=True)
class TextFiles:
    """Source for a directory of plain or compressed log files from one feed.

    Each line uses its file's modification time as the arrival time and the file name as the key.
    Lines have no partition or offset, so jobs that need unique message IDs reject this source.
    """

    path: str
    topic: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(spark.read.options(**_file_options()).text(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.options(**_file_options(self.files_per_batch))
        return self._as_messages(reader.text(self.path))

    def _as_messages(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select(
            F.lit(self.topic).alias("topic"),
            F.expr("bigint(NULL) AS partition_id"),
            F.expr("bigint(NULL) AS msg_offset"),
            F.expr(
                "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS arrived_at"
            ),
            F.expr("_metadata.file_name AS msg_key"),
            F.expr("value AS log_line"),
        )


MessageSource = KafkaTopics | MessageFiles | TextFiles


def require_offsets(messages_df: DataFrame) -> DataFrame:
    """Add a check that fails at execution time on a null offset, for jobs that need message IDs."""
    error = F.raise_error(
        F.lit("this job needs messages with offsets, which text lines lack")
    )
    return messages_df.withColumn("msg_offset", F.coalesce("msg_offset", error))


def _file_options(
    max_files: int | None = None, max_bytes: int | None = None
) -> dict[str, str]:
    options = {
        "recursiveFileLookup": "true",
        # By default, Spark skips new files modified more than a week before the newest file.
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": max_files,
        "maxBytesPerTrigger": max_bytes,
    }
    return {name: str(value) for name, value in options.items() if value}
