"""Helpers for building small input tables. All clients, domains and addresses are synthetic."""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dnsrollup.feeds import STANDARD_PATTERNS
from dnsrollup.sources.tables import SCHEMAS, table_path

NOON = datetime(2024, 1, 1, 12)

_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def ip_to_int(address: str) -> int:
    return int(ipaddress.ip_address(address))


def after_noon(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after noon on the default test date."""
    return NOON + timedelta(seconds=seconds)


def line(
    client: str = "10.0.0.1",
    domain: str = "www.example.com",
    time: datetime | str = NOON,
    answers: str = "192.0.2.1",
) -> str:
    timestamp = time if isinstance(time, str) else time.strftime("%Y%m%d%H%M%S")
    return f"{client}|{domain}|{timestamp}|{answers}|0"


def messages(
    lines: Iterable[str | None],
    first_offset: int = 0,
    arrived_at: datetime = NOON,
    topic: str = "north",
    partition: int = 0,
) -> list[tuple]:
    """Build ``dns_messages`` rows with consecutive offsets."""
    lines_with_offsets = enumerate(lines, first_offset)
    return [
        (topic, partition, offset, arrived_at, "rs-1", log_line)
        for offset, log_line in lines_with_offsets
    ]


def make_feed_row(
    topic: str = "north",
    province: str = "1",
    delimiter: str = "|",
    min_fields: int = 4,
    patterns: Sequence[str | None] = STANDARD_PATTERNS,
    batch_seconds: int = 300,
) -> tuple:
    """Build a ``job_settings`` row."""
    return (
        topic,
        province,
        f"count_{topic}",
        delimiter,
        min_fields,
        list(patterns),
        batch_seconds,
    )


def salt_key(key: str) -> str:
    return f"{hashlib.md5(key.encode()).hexdigest()[:8]}|{key}"


def make_counter_row(
    time: datetime = NOON,
    domain: str = "www.example.com",
    count: int | str | None = 1,
    answer: str = "192.0.2.1",
    user_type: str = "1",
    province: str = "750000",
) -> tuple:
    """Build a ``stored_counters`` row."""
    slot = f"{time.minute // 5 + 1:02d}|{time:%Y%m%d%H}"
    key = salt_key(f"{slot}|{domain}|NULL|3|{answer}|{user_type}|{province}")
    return (key, None if count is None else str(count), f"{time:%Y%m%d}")


DEFAULT_ROWS = {
    "job_settings": [make_feed_row()],
    "ip_ranges": [
        (ip_to_int("10.0.0.0"), ip_to_int("10.0.200.127"), "1", 750000),
        (ip_to_int("10.1.0.0"), ip_to_int("10.1.200.127"), "2", 750000),
        (ip_to_int("10.0.0.0"), ip_to_int("10.255.255.255"), "9", 110000),
    ],
    "cdn_domains": [("examplecdn.net",), ("testedge.com",)],
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _TYPES[type_name])
        for name, type_name in re.findall(r"(\w+) ([A-Z_<>]+)", schema)
    ]
    column_names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(column_names, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_rows(path: Path | str, table_name: str, rows: Iterable[tuple]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables. Omitted tables use their ``DEFAULT_ROWS`` entry or are empty."""
    for name in SCHEMAS:
        rows = tables.get(name, DEFAULT_ROWS.get(name, []))
        write_rows(table_path(str(data_dir), name), name, rows)
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
