"""The durable counter table: a running total per salted row key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.functions.keys import key_day, key_slot, stored_count
from dnsrollup.sinks.ledger import Ledger, merge_by
from dnsrollup.sinks.tables import overwrite_table
from dnsrollup.sources.partitions import ALL_DAYS, Days

OPENING_LOAD = "opening-totals"


class CounterTable:
    """Running totals to which each load is applied at most once, however late its data arrives.

    The table is stored under ``path/totals``, partitioned by the day in the row key.
    """

    _SCHEMA = (
        "row_key STRING, cnt BIGINT, day STRING, is_counted BOOLEAN, key_day STRING"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        # The day from a counted load is authoritative, so it overrides an imported day cell.
        merge = merge_by(
            ["row_key", "key_day"],
            cnt="sum(cnt)",
            day="max_by(day, is_counted)",
            is_counted="max(is_counted)",
        )
        self.quarantine_path = f"{path}/unreadable"
        slot = key_slot(F.col("row_key"))
        self.ledger = Ledger(
            spark, f"{path}/totals", self._SCHEMA, merge, "key_day", slot
        )

    def start_from(self, stored_counters: DataFrame) -> None:
        """Import existing totals once, quarantining rows whose count cannot be parsed."""
        if self.ledger.has(OPENING_LOAD):
            return
        parsed_df = stored_counters.withColumn("cnt", stored_count(F.col("cnt_text")))
        overwrite_table(
            parsed_df.filter("cnt IS NULL").drop("cnt"), self.quarantine_path
        )
        valid_df = parsed_df.filter("cnt IS NOT NULL").withColumnRenamed(
            "day_text", "day"
        )
        self._add(OPENING_LOAD, valid_df, is_counted=False)

    def add(self, load_id: str, counts: DataFrame) -> bool:
        """Add ``row_key``, ``cnt`` and ``day`` rows as a load. Return False if it is empty."""
        return self._add(load_id, counts, is_counted=True)

    def added_by(self, load_id: str) -> DataFrame:
        """Return the counts added by the given load."""
        return self.ledger.load_rows(load_id).select("row_key", "cnt", "day")

    def totals(self, days: Days = ALL_DAYS) -> DataFrame:
        """Return ``row_key``, ``cnt`` and ``day`` for each key in the given day range."""
        return self.ledger.read(days).select("row_key", "cnt", "day")

    def totals_touched_by(self, load_id: str) -> DataFrame:
        """Return the totals, as of a load, for the keys it updated. Only its slots are read."""
        return self.ledger.touched_by(load_id, ["row_key"]).select(
            "row_key", "cnt", "day"
        )

    def merge_report(self, load_id: str) -> DataFrame:
        """Compare each key before and after a load: ``inserted``, ``updated`` or ``untouched``."""
        stored = self.ledger.rows(before=load_id).withColumnRenamed("cnt", "stored")
        added = self.ledger.load_rows(load_id).withColumnRenamed("cnt", "added")
        merge = merge_by(
            ["row_key"],
            stored_cnt="sum(stored)",
            added="sum(added)",
            day="max_by(day, is_counted)",
        )
        return merge(stored.unionByName(added, allowMissingColumns=True)).selectExpr(
            "row_key",
            "stored_cnt",
            "coalesce(added, 0) AS added_cnt",
            "coalesce(stored_cnt, 0) + coalesce(added, 0) AS cnt",
            "day",
            "CASE WHEN stored_cnt IS NULL THEN 'inserted' WHEN added IS NULL THEN 'untouched'"
            " ELSE 'updated' END AS outcome",
        )

    def as_stored_counters(self, days: Days = ALL_DAYS) -> DataFrame:
        """Return the totals in the ``stored_counters`` schema read by the warehouse jobs."""
        return self.totals(days).selectExpr(
            "row_key", "string(cnt) AS cnt_text", "day AS day_text"
        )

    def compact(self) -> list[str]:
        """Compact the loads and return the folders that are now obsolete."""
        return self.ledger.compact()

    def _add(self, load_id: str, counts: DataFrame, is_counted: bool) -> bool:
        columns = {
            "is_counted": F.lit(is_counted),
            "key_day": key_day(F.col("row_key")),
        }
        return self.ledger.add(
            load_id, counts.withColumns(columns), by_day=not is_counted
        )
