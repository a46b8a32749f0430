"""Append-only, merge-on-read Parquet tables built from named loads.

The cost of an append depends on the size of the load rather than the table, which lets a stream
maintain totals that never expire. Storage layout::

    entry=<first>-<last>-<attempt>-<load>/part=<day, or "mixed">/*.parquet
    _committed[_<page>]/<first>-<last>-<attempt>-<load>
    _loads/<load>/<page>

Loads are numbered from 0, and an entry contains loads ``first`` through ``last``. An entry becomes
visible once its empty commit marker exists, so loads are atomic for readers. Files are never
modified or deleted. A table supports only one writer at a time.

When a page of commit markers is full, the live markers are copied to the next page, so a batch only
lists one short page regardless of the table's age. ``_loads`` maps earlier loads to their pages.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Container, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.files import HadoopPath
from dnsrollup.plans.joins import join_skewed
from dnsrollup.sinks.tables import cluster_for_write
from dnsrollup.sources.partitions import (
    ALL_DAYS,
    SMALL_PAGE_OPTIONS,
    Days,
    SlotRanges,
    list_partition_folders,
    read_folders,
)
from dnsrollup.sources.tables import parse_column_names

Merge = Callable[[DataFrame], DataFrame]

COMPACT_EVERY = 16
REPLACED_MARKERS_PER_PAGE = 64

_LOAD_NAME = re.compile(r"[0-9A-Za-z][0-9A-Za-z_.-]*")
_COMPACTED = "_folded"
_MIXED_DAYS = "mixed"
_OPEN_PAGE_MARKER = "_OPEN"


def merge_by(keys: Sequence[str], **aggregates: str) -> Merge:
    """Build a merge function that groups by ``keys`` and applies a SQL aggregate per column."""

    def merge(df: DataFrame) -> DataFrame:
        columns = [
            F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
        ]
        return df.groupBy(*keys).agg(*columns)

    return merge


class _Entry(NamedTuple):
    first: int
    last: int
    attempt: str
    load: str

    @classmethod
    def parse(cls, name: str) -> _Entry:
        first, last, attempt, load_id = name.split("-", 3)
        return cls(int(first), int(last), attempt, load_id)

    @property
    def name(self) -> str:
        return f"{self.first:09d}-{self.last:09d}-{self.attempt}-{self.load}"


class Ledger:
    """A merge-on-read table that applies ``merge`` to the rows of all its loads.

    ``merge`` must preserve the columns and give the same result if some loads are pre-merged.

    ``day_column`` is the column that readers filter on. New loads are written without
    repartitioning to avoid a shuffle, and are partitioned by day during compaction. ``slot`` is a
    row's five-minute slot number. Files are sorted by it so that reads can skip unrelated slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Merge,
        day_column: str | None = None,
        slot: Column | None = None,
        fold_every: int = COMPACT_EVERY,
    ) -> None:
        if fold_every < 2:
            raise ValueError("fold_every must be at least 2")
        self.spark = spark
        self.path = path
        self._schema = schema
        self._columns = parse_column_names(schema)
        self._merge = merge
        self._day_column = day_column
        self._slot = slot
        self._fold_every = fold_every

    def has(self, load_id: str) -> bool:
        return any(entry.load == load_id for entry in self._entries(load_id))

    def load_count(self) -> int:
        return max((entry.last + 1 for entry in self._entries()), default=0)

    def add(self, load_id: str, df: DataFrame, by_day: bool = False) -> bool:
        """Append a load unless its ID already exists, and return whether it is now committed.

        Empty loads are not recorded. ``by_day`` partitions a multi-day load on the initial write.
        """
        if not _LOAD_NAME.fullmatch(load_id):
            raise ValueError(
                f"a load name holds letters, digits, '_', '.' and '-' only: {load_id!r}"
            )
        if self.has(load_id):
            return True
        live = self._live_on_fresh_page()
        load_number = live[-1].last + 1 if live else 0
        for interval in (self._fold_every**2, self._fold_every):
            if load_number % interval == 0:
                self._fold(
                    [entry for entry in live if entry.first >= load_number - interval]
                )
                break
        return self._commit(load_number, load_number, load_id, df, by_day)

    def compact(self) -> list[str]:
        """Compact all loads but the last, which may be replayed, and return ``obsolete_folders``.

        By default, ``add`` compacts every 16 loads and every 16 of the resulting entries. Larger
        compactions are left to this method, which must not run concurrently with the writer.
        """
        self._fold(self._live_on_fresh_page()[:-1])
        return self.obsolete_folders()

    def load_rows(self, load_id: str) -> DataFrame:
        """Return the rows added by a load. The result is empty for an unknown or empty load."""
        df = self._scan(
            [entry for entry in self._entries(load_id) if entry.load == load_id]
        )
        return df.drop("_slot")

    def rows(self, days: Days = ALL_DAYS, before: str | None = None) -> DataFrame:
        """Return the unmerged rows for the given days.

        ``before`` excludes the load with that ID and all later loads.
        """
        df = self._scan(self._live_before(before), days if days.is_bounded else None)
        return days.select(df.drop("_slot"), self._day_column)

    def rows_around(self, slots: SlotRanges, before: str | None = None) -> DataFrame:
        """Like ``rows``, but filtered to ``slots``. May include rows from slots between them."""
        df = self._scan(self._live_before(before), slots.days)
        return df.filter(slots.cover("_slot")).drop("_slot")

    def other_rows_around(self, slots: SlotRanges, load_id: str) -> DataFrame:
        """Like ``rows_around``, but exclude only the given load and keep later ones."""
        other_entries = [
            entry
            for entry in _get_live_entries(self._entries())
            if entry.load != load_id
        ]
        return (
            self._scan(other_entries, slots.days)
            .filter(slots.cover("_slot"))
            .drop("_slot")
        )

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Return the merged rows for the given days."""
        return self.merged(self.rows(days))

    def rows_near(self, load_id: str) -> DataFrame:
        """Return earlier rows that may share a key with the given load, pruned by its slots."""
        if self._slot is None:
            return self.rows(before=load_id)
        slots = SlotRanges.of(self.load_rows(load_id), self._day_column, self._slot)
        return self.rows_around(slots, before=load_id)

    def touched_by(self, load_id: str, keys: Sequence[str]) -> DataFrame:
        """Return merged rows, as of a load, for the keys it updated. Only its slots are read."""
        added = self.load_rows(load_id)
        earlier = self.rows_near(load_id)
        matched = join_skewed(
            earlier, added.select(*keys).distinct(), keys, "left_semi"
        )
        return self.merged(added.unionByName(matched))

    def merged(self, df: DataFrame) -> DataFrame:
        """Apply this table's merge function to any DataFrame with the same columns."""
        return self._merge(df).selectExpr(*self._columns)

    def obsolete_folders(self) -> list[str]:
        """List the folders of compacted loads and abandoned attempts that can be cleaned up.

        Attempts that may still be running are excluded.
        """
        live = _get_live_entries(self._entries())
        last_committed = live[-1].last if live else 0
        names = HadoopPath(self.spark, self.path).names()
        entries = [
            _Entry.parse(name.partition("=")[2]) for name in names if "=" in name
        ]
        return [
            self._folder(entry)
            for entry in entries
            if entry.last < last_committed and entry not in live
        ]

    def _entries(self, load_id: str | None = None) -> list[_Entry]:
        """List the entries on the latest marker page, or on the earlier page with ``load_id``."""
        pages = (
            load_id and HadoopPath(self.spark, f"{self.path}/_loads/{load_id}").names()
        )
        page = min(map(int, pages)) if pages else self._last_page()
        markers = HadoopPath(self.spark, self._page(page)).names()
        return [_Entry.parse(name) for name in markers if name != _OPEN_PAGE_MARKER]

    def _live_before(self, load_id: str | None) -> list[_Entry]:
        entries = self._entries(load_id)
        cutoff = next((entry.first for entry in entries if entry.load == load_id), None)
        return _get_live_entries(
            [entry for entry in entries if cutoff is None or entry.last < cutoff]
        )

    def _live_on_fresh_page(self) -> list[_Entry]:
        """Return the live entries, rolling over to a new marker page if the current one is full."""
        entries = self._entries()
        live = _get_live_entries(entries)
        if len(entries) - len(live) >= REPLACED_MARKERS_PER_PAGE:
            page = self._last_page()
            for load_id in {entry.load for entry in entries} - {_COMPACTED}:
                HadoopPath(self.spark, f"{self.path}/_loads/{load_id}/{page}").touch()
            for name in [*(entry.name for entry in live), _OPEN_PAGE_MARKER]:
                HadoopPath(self.spark, f"{self._page(page + 1)}/{name}").touch()
        return live

    def _last_page(self) -> int:
        page, step = 0, 1
        while step:
            if HadoopPath(
                self.spark, f"{self._page(page + step)}/{_OPEN_PAGE_MARKER}"
            ).exists():
                page, step = page + step, 2 * step
            else:
                step //= 2
        return page

    def _page(self, number: int) -> str:
        return (
            f"{self.path}/_committed_{number}" if number else f"{self.path}/_committed"
        )

    def _folder(self, entry: _Entry) -> str:
        return f"{self.path}/entry={entry.name}"

    def _scan(
        self, entries: Sequence[_Entry], days: Container[str] | None = None
    ) -> DataFrame:
        folders = [self._folder(entry) for entry in entries]
        if days is not None:
            partitions = (
                partition
                for root in folders
                for partition in list_partition_folders(self.spark, root).items()
            )
            folders = [
                folder
                for day, folder in partitions
                if day == _MIXED_DAYS or day in days
            ]
        schema = f"{self._schema}, _slot BIGINT, entry STRING, part STRING"
        return read_folders(self.spark, self.path, folders, schema).drop(
            "entry", "part"
        )

    def _fold(self, entries: Sequence[_Entry]) -> None:
        if len(entries) > 1:
            compacted = self._merge(self._scan(entries).drop("_slot"))
            self._commit(
                entries[0].first, entries[-1].last, _COMPACTED, compacted, by_day=True
            )

    def _commit(
        self, first: int, last: int, load_id: str, df: DataFrame, by_day: bool
    ) -> bool:
        entry = _Entry(first, last, uuid.uuid4().hex[:12], load_id)
        fields = map(str.split, self._schema.split(","))
        columns = [
            f"CAST({name} AS {data_type}) AS {name}" for name, data_type in fields
        ]
        if by_day and self._day_column:
            df = cluster_for_write(
                df.selectExpr(*columns, f"{self._day_column} AS part"), "part"
            )
        else:
            df = df.selectExpr(*columns, f"'{_MIXED_DAYS}' AS part")
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        if self._slot is not None:
            df = df.withColumn("_slot", self._slot).sortWithinPartitions(
                "part", "_slot"
            )
            options |= SMALL_PAGE_OPTIONS
        folder = self._folder(entry)
        df.write.options(**options).partitionBy("part").parquet(folder)
        if not list_partition_folders(self.spark, folder):
            HadoopPath(self.spark, folder).remove_if_empty()
            return False
        HadoopPath(self.spark, f"{self._page(self._last_page())}/{entry.name}").touch()
        return True


class UpsertTable:
    """A keyed table with last-write-wins semantics across loads."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        value_columns = [
            name for name in parse_column_names(schema) if name not in keys
        ]
        latest_values = {name: f"max_by({name}, revision)" for name in value_columns}
        merge = merge_by(keys, revision="max(revision)", **latest_values)
        self._ledger = Ledger(spark, path, f"{schema}, revision BIGINT", merge)

    def put(self, load_id: str, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key. Repeating a load is a no-op."""
        self._ledger.add(load_id, df.withColumn("revision", F.lit(self.load_count())))

    def load_count(self) -> int:
        return self._ledger.load_count()

    def compact(self) -> list[str]:
        return self._ledger.compact()

    def changes(self, load_id: str) -> DataFrame:
        """Return the rows upserted by the given load."""
        return self._ledger.load_rows(load_id).drop("revision")

    def read(self) -> DataFrame:
        df = self._ledger.rows()
        return (self._ledger.merged(df) if self.load_count() > 1 else df).drop(
            "revision"
        )


def _get_live_entries(entries: Sequence[_Entry]) -> list[_Entry]:
    """Return the entries that have not been superseded by compaction, oldest first."""
    live: list[_Entry] = []
    for entry in sorted(entries, key=lambda entry: (entry.first, -entry.last)):
        if not live or entry.last > live[-1].last:
            live.append(entry)
        elif entry.first == entry.last == live[-1].first == live[-1].last:
            raise RuntimeError(
                f"two writers committed at once: {live[-1].name}, {entry.name}"
            )
    return live
