"""Append-only slot totals for consumers that cannot handle updates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.functions.times import (
    DAY,
    MINUTE,
    SLOT,
    extract_day_prefix,
    epoch_seconds,
    period_number,
    slot_start,
    from_epoch_seconds,
)
from dnsrollup.operators.address_plan import AddressPlan
from dnsrollup.operators.counting import DIMENSIONS, get_countable_records
from dnsrollup.plans.columns import with_computed
from dnsrollup.plans.joins import broadcast_if_small, join_skewed
from dnsrollup.plans.scratch import materialize
from dnsrollup.sinks.ledger import Ledger, merge_by
from dnsrollup.sinks.tables import overwrite_partitions
from dnsrollup.sources.partitions import Days, SlotRanges, read_partitions
from dnsrollup.sources.replay import ReplaySource
from dnsrollup.sources.tables import MESSAGE_ID
from dnsrollup.streaming.base import StreamJob, cached

_KEYS = ["slot_start", "province", "user_type", "domain"]
_TOTALS_SCHEMA = "slot_start TIMESTAMP_NTZ, province STRING, user_type STRING, domain STRING, cnt BIGINT"
_DIVERTED_SCHEMA = (
    "topic STRING, partition_id BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP_NTZ, "
    + ", ".join(f"{name} STRING" for name in (*DIMENSIONS, "reason", "batch"))
)


class ClosedSlots(StreamJob):
    """Publishes each slot's totals once, ``grace_seconds`` after the slot ends.

    Stream time is the latest arrival time seen. Event times do not advance it, because clock skew
    on a single resolver could close every slot. A record goes to the side output, with a reason, if
    it has an ``impossible_time``, arrived ``too_late``, or is read after its slot was
    ``already_published``. The last case occurs only if arrivals are out of order by more than
    ``disorder_seconds``, which is added to the publishing delay.

    During a replay, stream time never passes the earliest arrival in any unread file, so files can
    be read in any order. When the replay ends, it publishes only the slots that are open, and the
    job can resume from there.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        address_plan: AddressPlan,
        grace_seconds: int = 10 * MINUTE,
        disorder_seconds: int = 0,
    ) -> None:
        super().__init__(spark, path)
        self._plan = address_plan
        self._open_seconds = SLOT + grace_seconds
        self._held_seconds = self._open_seconds + disorder_seconds
        self._open = Ledger(
            spark,
            f"{path}/open",
            f"{_TOTALS_SCHEMA}, day STRING",
            merge_by([*_KEYS, "day"], cnt="sum(cnt)"),
            day_column="day",
            slot=period_number(F.col("slot_start"), SLOT),
        )
        self._published = Ledger(
            spark, f"{path}/published", _TOTALS_SCHEMA, lambda df: df
        )
        self._published_at_end = Ledger(
            spark, f"{path}/at_end", _TOTALS_SCHEMA, lambda df: df
        )
        self._files_read = Ledger(spark, f"{path}/files", "file STRING", lambda df: df)
        self._first_arrivals: DataFrame | None = None
        # Publishing watermark: slots starting at or before this epoch second have been published.
        merge_watermarks = merge_by([], second="max(second)")
        self._horizons = Ledger(
            spark, f"{path}/horizon", "second BIGINT", merge_watermarks
        )

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        records_df = get_countable_records(self.check(messages_df), self._plan)
        file_cols = [] if self._first_arrivals is None else ["file"]
        return with_computed(
            records_df.select(*MESSAGE_ID, "arrived_at", *DIMENSIONS, *file_cols),
            slot_start=slot_start(F.col("hour"), F.col("slot")),
        )

    def add_batch(self, load_id: str, rows: DataFrame) -> None:
        watermark = self._horizon_before(load_id)
        start = epoch_seconds(F.col("slot_start"))
        arrival = epoch_seconds(F.col("arrived_at"))
        reason = (
            F.when(start.isNull(), "impossible_time")
            .when(arrival >= start + self._open_seconds, "too_late")
            .when((start <= watermark) | F.col("was_closed"), "already_published")
        )
        classified_df = self._with_closed_at_end(rows, watermark).withColumn(
            "reason", reason
        )
        with cached(classified_df.drop("was_closed")) as records_df:
            diverted_df = records_df.filter("reason IS NOT NULL").withColumn(
                "batch", F.lit(load_id)
            )
            overwrite_partitions(
                diverted_df.drop("file"), f"{self.path}/diverted", "batch"
            )
            on_time_df = records_df.filter("reason IS NULL").withColumn(
                "day", extract_day_prefix("hour")
            )
            self._open.add(
                load_id,
                on_time_df.groupBy(*_KEYS, "day").agg(F.expr("count(*) AS cnt")),
            )
            stream_time = self._clock_after(load_id, records_df)
        if stream_time is not None:
            self._publish(load_id, watermark, stream_time - self._held_seconds)

    def close_all(self) -> None:
        """Publish all currently open slots. Slots with no records yet are unaffected."""
        watermark = self._horizon_before(None)
        open_df = self._open.rows(Days(first=_epoch_seconds_to_day(watermark + 1)))
        load_id = f"end-after-{self._open.load_count()}"
        self._published_at_end.add(
            load_id, self._unpublished_totals(open_df, watermark)
        )

    def read(self) -> DataFrame:
        return self._published.read().union(self._published_at_end.read())

    def diverted(self) -> DataFrame:
        """Return the records excluded from the totals, with their ``reason``."""
        return read_partitions(self.spark, f"{self.path}/diverted", _DIVERTED_SCHEMA)

    def _replay(self, source: ReplaySource, checkpoint: str) -> None:
        first_arrival = epoch_seconds(F.min("arrived_at")).alias("second")
        self._first_arrivals = materialize(
            source.read().groupBy("file").agg(first_arrival), "files"
        )
        try:
            super()._replay(source, checkpoint)
            self._files_read.add(
                f"end-{self._files_read.load_count()}", self._unread_files()
            )
        finally:
            self._first_arrivals = None
        self.close_all()

    def _clock_after(self, load_id: str, records_df: DataFrame) -> int | None:
        max_arrival = records_df.agg(epoch_seconds(F.max("arrived_at"))).first()[0]
        if max_arrival is None or self._first_arrivals is None:
            return max_arrival
        self._files_read.add(load_id, records_df.select("file").distinct())
        return (
            self._unread_files()
            .agg(F.least(F.min("second"), F.lit(max_arrival)))
            .first()[0]
        )

    def _unread_files(self) -> DataFrame:
        return self._first_arrivals.join(self._files_read.rows(), "file", "left_anti")

    def _horizon_before(self, load_id: str | None) -> int:
        return (
            self._horizons.rows(before=load_id)
            .agg(F.expr("coalesce(max(second), -1)"))
            .first()[0]
        )

    def _publish(self, load_id: str, watermark: int, new_watermark: int) -> None:
        if new_watermark <= watermark:
            return
        days = Days(
            _epoch_seconds_to_day(watermark + 1), _epoch_seconds_to_day(new_watermark)
        )
        slots = SlotRanges(days, [((watermark + 1) // SLOT, new_watermark // SLOT)])
        closing_df = self._open.rows_around(slots).filter(
            F.col("slot_start") <= from_epoch_seconds(new_watermark)
        )
        self._published.add(load_id, self._unpublished_totals(closing_df, watermark))
        self._horizons.add(load_id, self.spark.sql(f"SELECT {new_watermark} AS second"))

    def _unpublished_totals(self, df: DataFrame, watermark: int) -> DataFrame:
        pending_df = df.filter(F.col("slot_start") > from_epoch_seconds(watermark))
        return self._open.merged(
            self._with_closed_at_end(pending_df, watermark).filter("NOT was_closed")
        )

    def _with_closed_at_end(self, df: DataFrame, watermark: int) -> DataFrame:
        """Add ``was_closed`` to flag slots published ahead of the watermark when a replay ended."""
        if not self._published_at_end.load_count():
            return df.withColumn("was_closed", F.lit(False))
        published_early_df = self._published_at_end.rows().filter(
            F.col("slot_start") > from_epoch_seconds(watermark)
        )
        closed_df = broadcast_if_small(
            published_early_df.selectExpr("slot_start", "true AS was_closed").distinct()
        )
        return join_skewed(df, closed_df, ["slot_start"], "left").fillna(
            {"was_closed": False}
        )


def _epoch_seconds_to_day(seconds: int) -> str:
    return f"{date(1970, 1, 1) + timedelta(days=seconds // DAY):%Y%m%d}"
