"""Partition pruning by day and predicate pushdown by five-minute slot.

Spark lists every file in a table even when filtering on a partition column. That is too slow for a
micro-batch, so these readers load only the required partition directories.
"""

from __future__ import annotations

import re
from collections.abc import Container, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.files import HadoopPath
from dnsrollup.functions.times import SLOT, day_text, from_epoch_seconds

# Codegen puts the range filters and the scan in one method; the JIT skips methods over 8,000 bytes.
MAX_PUSHDOWN_RANGES = 24
# Writer options for tables sorted by slot. A Parquet page is the smallest unit a reader can skip.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


@dataclass(frozen=True)
class Days:
    """Inclusive range of ``yyyyMMdd`` days from ``first`` to ``last``. Both bounds are optional."""

    first: str | None = None
    last: str | None = None

    def __post_init__(self) -> None:
        for day in (self.first, self.last):
            if day is not None:
                validate_day(day)

    def __contains__(self, day: str) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    @property
    def is_bounded(self) -> bool:
        return bool(self.first or self.last)

    def select(self, df: DataFrame, day: Column | str = "day") -> DataFrame:
        """Filter to rows whose day is within the range."""
        day = F.col(day) if isinstance(day, str) else day
        df = df.filter(day >= self.first) if self.first else df
        return df.filter(day <= self.last) if self.last else df


ALL_DAYS = Days()


@dataclass(frozen=True)
class SlotRanges:
    """Inclusive ranges of slot numbers and the days that contain them."""

    days: Container[str]
    runs: Sequence[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, day: Column | str, slot_col: Column | str) -> SlotRanges:
        """Compute a batch's slot ranges. Collected data grows with time span, not row count.

        Ranges are merged across the smallest gaps to stay within ``MAX_PUSHDOWN_RANGES``.
        """
        slots_by_day = df.groupBy(day).agg(F.collect_set(slot_col)).collect()
        slots = sorted({slot for _, day_slots in slots_by_day for slot in day_slots})
        gaps = [
            (prev_slot, slot)
            for prev_slot, slot in pairwise(slots)
            if slot > prev_slot + 1
        ]
        largest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_PUSHDOWN_RANGES - 1]
        )
        bounds = [
            *slots[:1],
            *(bound for gap in largest_gaps for bound in gap),
            *slots[-1:],
        ]
        return cls(
            {day for day, _ in slots_by_day}, list(zip(bounds[0::2], bounds[1::2]))
        )

    @classmethod
    def between(cls, df: DataFrame, start_expr: str, end_expr: str) -> SlotRanges:
        """Compute the epoch-based slot ranges covering each row's interval in epoch seconds."""
        slots_expr = f"sequence(({start_expr}) DIV {SLOT}, ({end_expr}) DIV {SLOT})"
        slots_df = df.selectExpr(f"explode({slots_expr}) AS number").distinct()
        return cls.of(
            slots_df, day_text(from_epoch_seconds(F.col("number") * SLOT)), "number"
        )

    def cover(self, column: str) -> Column:
        """Build a slot number predicate that allows Parquet page skipping. Nulls also match."""
        predicates = (
            f"({column} >= {first}L AND {column} <= {last}L)"
            for first, last in self.runs
        )
        return F.expr(" OR ".join([*predicates, f"{column} IS NULL"]))


def validate_day(day: str) -> str:
    if not re.fullmatch("[0-9]{8}", day):
        raise ValueError(f"a day is written yyyyMMdd, not {day!r}")
    return day


def list_partition_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each partition value to its ``column=value`` directory under ``path``."""
    names = HadoopPath(spark, path).names()
    return {name.partition("=")[2]: f"{path}/{name}" for name in names if "=" in name}


def read_folders(
    spark: SparkSession, base_path: str, folders: list[str], schema: str
) -> DataFrame:
    """Read zero or more partition directories. ``schema`` must list the partition columns last."""
    if not folders:
        return spark.sql(
            f"SELECT CAST(NULL AS STRUCT<{schema}>) AS row LIMIT 0"
        ).select("row.*")
    return spark.read.schema(schema).option("basePath", base_path).parquet(*folders)


def read_partitions(
    spark: SparkSession,
    base_path: str,
    schema: str,
    values: Container[str] | None = None,
) -> DataFrame:
    """Read all top-level partitions, or those in ``values``. A missing table reads as empty."""
    partitions = list_partition_folders(spark, base_path).items()
    folders = [
        folder for value, folder in partitions if values is None or value in values
    ]
    return read_folders(spark, base_path, folders, schema)
