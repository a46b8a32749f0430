"""Readers for the operator's IP address plan, stored in files or a relational database."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.sources.tables import SCHEMAS, read_with_schema


@dataclass(frozen=True)
class RangeFiles:
    """Parquet source for IP ranges."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_with_schema(spark, self.path, SCHEMAS["ip_ranges"])


@dataclass(frozen=True)
class RangeDatabase:
    """JDBC source for IP ranges, such as a MySQL table.

    ``password_variable`` names the environment variable that holds the password, which keeps it
    out of config files. ``options`` are passed through to Spark's JDBC source, for example to read
    a large table in parallel.
    """

    url: str
    table: str
    user: str | None = None
    password_variable: str | None = None
    location_column: str = "location"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the ranges and cast them to the declared types. Failed casts produce null."""
        reader = spark.read.format("jdbc").options(
            url=self.url, dbtable=self.table, **self.options
        )
        if self.user:
            reader = reader.option("user", self.user)
        if self.password_variable:
            reader = reader.option("password", os.environ[self.password_variable])
        return reader.load().select(
            F.col("int_startip").try_cast("bigint").alias("int_startip"),
            F.col("int_endip").try_cast("bigint").alias("int_endip"),
            F.col("user_type").cast("string").alias("user_type"),
            F.col(self.location_column).try_cast("int").alias("location_code"),
        )


RangeSource = RangeFiles | RangeDatabase
