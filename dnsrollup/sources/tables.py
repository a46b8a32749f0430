"""Input tables, each stored as a ``NAME.parquet`` file or directory in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsrollup.feeds import Feed, LineRules

_RANGES_SCHEMA = (
    "int_startip BIGINT, int_endip BIGINT, user_type STRING, location_code INT"
)

SCHEMAS = {
    "dns_messages": (
        "topic STRING, partition_id BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP_NTZ,"
        " msg_key STRING, log_line STRING"
    ),
    "stored_counters": "row_key STRING, cnt_text STRING, day_text STRING",
    "ip_ranges": _RANGES_SCHEMA,
    "ip_ranges_edited": _RANGES_SCHEMA,
    "job_settings": (
        "topic STRING, prov_long_id STRING, consumer_group STRING, field_delimiter STRING,"
        " min_fields INT, field_patterns ARRAY<STRING>, batch_seconds INT"
    ),
    "offset_commits": (
        "commit_id BIGINT, consumer_group STRING, topic STRING, partition_id BIGINT,"
        " saved_offset BIGINT, saved_at TIMESTAMP_NTZ"
    ),
    "retention_marks": (
        "topic STRING, partition_id BIGINT, probed_at TIMESTAMP_NTZ, earliest_offset BIGINT"
    ),
    "cdn_domains": "cdn_domain STRING",
    "domain_labels": "domain_name STRING, is_malicious BOOLEAN, labelled_at TIMESTAMP_NTZ",
}

# Unique key of a message. Rows with the same key are duplicates.
MESSAGE_ID = ("topic", "partition_id", "msg_offset")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, selecting only its declared columns."""
    return read_with_schema(spark, table_path(data_dir, name), SCHEMAS[name])


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the declared columns from Parquet in schema order, regardless of partitioning."""
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*parse_column_names(schema))
    )


def parse_column_names(schema: str) -> list[str]:
    """Extract the column names from a DDL schema string. Types must not contain commas."""
    return [column.split()[0] for column in schema.split(",")]


def load_feeds(settings_df: DataFrame) -> list[Feed]:
    """Collect the job settings table into ``Feed`` objects, sorted by topic.

    Line rules become literals in the query plan, so each distinct pattern is compiled once.
    """
    return [
        Feed(
            topic=row.topic,
            province=row.prov_long_id,
            rules=LineRules(row.field_delimiter, row.min_fields, row.field_patterns),
            consumer_group=row.consumer_group,
            batch_seconds=row.batch_seconds,
        )
        for row in sorted(settings_df.collect(), key=lambda row: row.topic)
    ]
