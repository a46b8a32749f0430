"""Enrichment of rows with per-feed settings."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.plans.joins import MAX_BROADCAST_FILE_BYTES


def with_feed_value(
    df: DataFrame,
    output_col: str,
    values_by_topic: Mapping[str, str | int],
    data_type: str = "string",
) -> DataFrame:
    """Add ``output_col`` with the value for each row's ``topic``, or null for unmapped topics.

    Uses a hash join, so the cost per row is independent of the number of feeds.
    """
    columns = [
        list(values_by_topic),
        [str(value) for value in values_by_topic.values()],
    ]
    table = pa.table(
        [pa.array(column, pa.string()) for column in columns], ["_topic", "_value"]
    )
    lookup_df = df.sparkSession.createDataFrame(table)
    if table.nbytes <= MAX_BROADCAST_FILE_BYTES:
        lookup_df = F.broadcast(lookup_df)
    joined = df.join(lookup_df, F.expr("topic = _topic"), "left")
    return joined.withColumn(output_col, F.col("_value").cast(data_type)).drop(
        "_topic", "_value"
    )
