"""Streaming jobs for running five-minute counts and late-arrival metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.feeds import Feed
from dnsrollup.functions.times import SLOT, hour_text, period_start, slot_of_minute
from dnsrollup.operators.address_plan import AddressPlan
from dnsrollup.operators.counting import (
    DIMENSIONS,
    count_by_slot,
    get_countable_records,
    with_row_keys,
)
from dnsrollup.operators.sites import SiteRules
from dnsrollup.sinks.cells import CellLayout, CellStore, to_cells
from dnsrollup.sinks.counters import CounterTable
from dnsrollup.sinks.ledger import Ledger, merge_by
from dnsrollup.streaming.base import StreamJob


class RunningCounts(StreamJob):
    """Validates, enriches and aggregates each batch, then adds the counts to the counter table.

    If ``sites`` is set, row keys contain the resolved site and level. If ``cell_store`` is set, the
    new totals for the updated keys are exported after each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feeds: Sequence[Feed],
        ip_ranges: DataFrame,
        sites: SiteRules | None = None,
        cell_store: CellStore | None = None,
        cell_layout: CellLayout | None = None,
    ) -> None:
        super().__init__(spark, path, feeds)
        self.counters = CounterTable(spark, f"{path}/counters")
        self.plan = AddressPlan(ip_ranges, feeds)
        self._sites = sites
        self._cell_store = cell_store
        self._cell_layout = cell_layout or CellLayout()

    def prepare(self, messages: DataFrame) -> DataFrame:
        return get_countable_records(self.check(messages), self.plan).select(
            *DIMENSIONS
        )

    def add_batch(self, load_id: str, batch_df: DataFrame) -> None:
        has_counts = self.counters.add(
            load_id, with_row_keys(count_by_slot(batch_df), self._sites)
        )
        if has_counts and self._cell_store:
            cells = to_cells(
                self.counters.totals_touched_by(load_id), self._cell_layout
            )
            self._cell_store.put(self._cell_layout.table, load_id, cells)

    def read(self) -> DataFrame:
        return self.counters.totals()


class SlotLateness(StreamJob):
    """Tracks total and late record counts per province and slot. The counts never expire.

    A record is late if its five-minute arrival slot is after its event-time slot.
    """

    _SLOT = ("province", "hour", "slot")
    _SCHEMA = (
        "province STRING, hour STRING, slot STRING, arrival_slot STRING, cnt BIGINT,"
        " last_arrived_at TIMESTAMP_NTZ"
    )

    def __init__(
        self, spark: SparkSession, path: str, address_plan: AddressPlan
    ) -> None:
        super().__init__(spark, path)
        self._plan = address_plan
        merge_fn = merge_by(
            [*self._SLOT, "arrival_slot"],
            cnt="sum(cnt)",
            last_arrived_at="max(last_arrived_at)",
        )
        self._totals = Ledger(spark, f"{path}/totals", self._SCHEMA, merge_fn)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return get_countable_records(self.check(messages), self._plan).select(
            *self._SLOT, "arrived_at"
        )

    def add_batch(self, load_id: str, batch_df: DataFrame) -> None:
        arrival_time = F.col("last_arrived_at")
        totals = (
            batch_df.groupBy(*self._SLOT, period_start(F.col("arrived_at"), SLOT))
            .agg(
                F.expr("count(*) AS cnt"), F.expr("max(arrived_at) AS last_arrived_at")
            )
            .withColumn(
                "arrival_slot",
                F.concat(
                    hour_text(arrival_time), slot_of_minute(F.minute(arrival_time))
                ),
            )
        )
        self._totals.add(load_id, totals)

    def read(self) -> DataFrame:
        return (
            self._totals.read()
            .groupBy(*self._SLOT)
            .agg(
                F.expr("sum(cnt) AS cnt"),
                F.expr("sum(if(arrival_slot > hour || slot, cnt, 0)) AS late_cnt"),
                F.expr("count(*) AS arrival_slots"),
                F.expr("max(last_arrived_at) AS last_arrived_at"),
            )
        )
