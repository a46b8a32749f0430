"""Report feeds that fail validation."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import SparkSession

from dnsrollup.feeds import Feed
from dnsrollup.operators.validation import validate_feeds
from dnsrollup.sinks.tables import overwrite_table

log = logging.getLogger(__name__)


def filter_valid_feeds(
    spark: SparkSession, feeds: Sequence[Feed], report_path: str
) -> list[Feed]:
    """Return the feeds with valid rules. Log rejected feeds and write them to ``report_path``."""
    valid_feeds, rejections = validate_feeds(spark, feeds)
    for topic, reason in rejections.items():
        log.warning("feed %s is not counted: %s", topic, reason)
    schema = pa.schema({"topic": pa.string(), "reason": pa.string()})
    report_table = pa.table(
        [list(rejections), list(rejections.values())], schema=schema
    )
    overwrite_table(spark.createDataFrame(report_table), report_path)
    return valid_feeds
