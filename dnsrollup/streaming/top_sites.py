"""Streaming top-N site ranking over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.functions.times import HOUR, SLOT, from_epoch_seconds
from dnsrollup.operators.lookups import to_lookups
from dnsrollup.operators.sites import SiteRules
from dnsrollup.plans.ordering import top_per_group
from dnsrollup.sinks.ledger import Ledger, merge_by
from dnsrollup.sources.partitions import SlotRanges
from dnsrollup.streaming.base import StreamJob

# Maximum difference between the start times of two slots in the same window.
_WINDOW_LOOKBACK_SECONDS = HOUR - SLOT


class SlidingTopSites(StreamJob):
    """Ranks the top sites in one-hour windows that slide by one slot. Late rows update the ranking.

    Counts only increase, so a window's top sites must come from its previous top sites or the sites
    updated by the batch. Each batch therefore recomputes only the updated sites and merges them
    into the existing ranking.
    """

    def __init__(
        self, spark: SparkSession, path: str, sites: SiteRules, places: int = 5
    ) -> None:
        super().__init__(spark, path)
        self._sites = sites
        self._places = places
        self._slots = Ledger(
            spark,
            f"{path}/slots",
            "site STRING, second BIGINT, lookups BIGINT, day STRING",
            merge_by(["site", "second", "day"], lookups="sum(lookups)"),
            day_column="day",
            slot=F.expr(f"second DIV {SLOT}"),
        )
        self._ranking = Ledger(
            spark,
            f"{path}/ranking",
            "window_start TIMESTAMP_NTZ, place INT, site STRING, lookups BIGINT",
            lambda df: self._leaders(
                df.groupBy("window_start", "site").agg(
                    F.max("lookups").alias("lookups")
                )
            ),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        slot_start_expr = f"second - second % {SLOT} AS second"
        return to_lookups(self.check(messages)).selectExpr(
            "domain", slot_start_expr, "day"
        )

    def add_batch(self, load_id: str, batch_df: DataFrame) -> None:
        lookups = self._sites.with_site(batch_df).withColumn("lookups", F.lit(1))
        if self._slots.add(load_id, self._slots.merged(lookups)):
            self._ranking.add(load_id, self._leaders(self._grown_windows(load_id)))

    def read(self) -> DataFrame:
        return self._ranking.read()

    def _grown_windows(self, load_id: str) -> DataFrame:
        """Recompute the total count for each (window, site) pair updated by the load."""
        new_counts = self._slots.load_rows(load_id)
        stored_counts = self._earlier_slots_near(new_counts, load_id)
        return (
            new_counts.selectExpr("site", "second", "lookups", "true AS is_added")
            .union(stored_counts.selectExpr("site", "second", "lookups", "false"))
            .selectExpr(
                "*",
                f"explode(sequence(second - {_WINDOW_LOOKBACK_SECONDS}, second, {SLOT})) AS start",
            )
            .groupBy("start", "site")
            .agg(
                F.expr("sum(lookups) AS lookups"),
                F.expr("bool_or(is_added) AS has_grown"),
            )
            .filter("has_grown")
            .withColumn("window_start", from_epoch_seconds(F.col("start")))
        )

    def _earlier_slots_near(self, new_counts: DataFrame, load_id: str) -> DataFrame:
        """Read the updated sites' stored slot counts for hours that overlap an affected window."""
        hours_expr = f"sequence((second - {_WINDOW_LOOKBACK_SECONDS}) DIV {HOUR}, (second + {_WINDOW_LOOKBACK_SECONDS}) DIV {HOUR})"
        affected_keys = new_counts.selectExpr("site", f"explode({hours_expr}) AS hour")
        slot_ranges = SlotRanges.between(
            new_counts,
            f"second - {_WINDOW_LOOKBACK_SECONDS}",
            f"second + {_WINDOW_LOOKBACK_SECONDS}",
        )
        stored_counts = self._slots.rows_around(slot_ranges, before=load_id)
        stored_counts = stored_counts.selectExpr("*", f"second DIV {HOUR} AS hour")
        return stored_counts.join(
            affected_keys.distinct(), ["site", "hour"], "left_semi"
        )

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_per_group(counts, ["window_start"], "lookups", "site", self._places)
