"""Distinguish transient DNS lookup failures from persistent ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.functions.times import MINUTE, SLOT, from_epoch_seconds
from dnsrollup.operators.lookups import to_lookups
from dnsrollup.plans.joins import apply_bloom_filter
from dnsrollup.sinks.ledger import Ledger, merge_by
from dnsrollup.sources.messages import require_offsets
from dnsrollup.sources.partitions import SlotRanges
from dnsrollup.sources.tables import MESSAGE_ID
from dnsrollup.streaming.base import StreamJob, cached

_FAILURE_COLUMNS = [*MESSAGE_ID, "client", "domain", "second", "day"]
_MINUTE = ["client", "domain", "minute"]


class FailureRecovery(StreamJob):
    """Computes the seconds from each unanswered lookup to the client's next success for the domain.

    ``recovered_after`` is null if there is no success within ``within_seconds``. Failures and
    successes may arrive in either order. Successes are stored as one bitmap of seconds per minute,
    so each failure joins to only a few rows regardless of success volume. Most successes follow no
    failure and are dropped by a Bloom filter on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, within_seconds: int = 60
    ) -> None:
        super().__init__(spark, path)
        self._within = within_seconds
        self._successes = Ledger(
            spark,
            f"{path}/successes",
            "client STRING, domain STRING, minute BIGINT, seconds BIGINT, day STRING",
            merge_by([*_MINUTE, "day"], seconds="bit_or(seconds)"),
            day_column="day",
            slot=F.expr(f"minute * {MINUTE} DIV {SLOT}"),
        )
        self._failures = Ledger(
            spark,
            f"{path}/failures",
            "topic STRING, partition_id BIGINT, msg_offset BIGINT, client STRING, domain STRING,"
            " second BIGINT, day STRING, recovered_after BIGINT",
            merge_by(_FAILURE_COLUMNS, recovered_after="min(recovered_after)"),
            day_column="day",
            slot=F.expr(f"second DIV {SLOT}"),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return to_lookups(self.check(require_offsets(messages))).select(
            *_FAILURE_COLUMNS, "is_unanswered"
        )

    def add_batch(self, load_id: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            successes = batch_df.filter("NOT is_unanswered").selectExpr(
                "*",
                f"second DIV {MINUTE} AS minute",
                f"shiftleft(1L, int(second % {MINUTE})) AS seconds",
            )
            self._successes.add(load_id, self._successes.merged(successes))
            new_successes = self._successes.load_rows(load_id)
            new_failures = batch_df.filter("is_unanswered").select(*_FAILURE_COLUMNS)

            lookahead_slots = SlotRanges.between(
                new_failures, "second", f"second + {self._within}"
            )
            minute_start = f"minute * {MINUTE}"
            lookback_slots = SlotRanges.between(
                successes, f"{minute_start} - {self._within}", minute_start
            )
            stored_failures = self._failures.rows_around(lookback_slots, before=load_id)
            stored_successes = self._successes.other_rows_around(
                lookahead_slots, load_id
            )

            new_failure_minutes = self._per_minute(new_failures)
            failure_minutes = _union_new_and_stored(
                new_failure_minutes, self._per_minute(stored_failures)
            )
            candidate_successes = _union_new_and_stored(
                apply_bloom_filter(new_successes, failure_minutes, _MINUTE),
                apply_bloom_filter(stored_successes, new_failure_minutes, _MINUTE),
            )
            self._failures.add(
                load_id,
                self._failures.merged(
                    self._waits(failure_minutes, candidate_successes)
                ),
            )

    def read(self) -> DataFrame:
        event_time = from_epoch_seconds(F.col("second")).alias("event_time")
        return self._failures.read().select(
            *MESSAGE_ID, "client", "domain", event_time, "recovered_after"
        )

    def _per_minute(self, failures: DataFrame) -> DataFrame:
        """Explode each failure into one row per ``minute`` that overlaps its recovery window."""
        minutes_expr = (
            f"sequence(second DIV {MINUTE}, (second + {self._within}) DIV {MINUTE})"
        )
        return failures.selectExpr(
            *_FAILURE_COLUMNS, f"explode({minutes_expr}) AS minute"
        )

    def _waits(self, failure_minutes: DataFrame, successes: DataFrame) -> DataFrame:
        """Compute each failure's delay to the next success per minute, where either side is new.

        A new failure always keeps the row for its own minute, so it is stored even without a match.
        """
        success_bitmaps = successes.selectExpr(
            *_MINUTE, "seconds", "is_new AS is_new_answer"
        )
        is_failure_minute = f"minute = second DIV {MINUTE}"
        return (
            failure_minutes.join(success_bitmaps, _MINUTE, "left")
            .filter(
                f"if(is_new, seconds IS NOT NULL OR {is_failure_minute}, is_new_answer)"
            )
            .selectExpr("*", f"int(minute * {MINUTE} - second) AS until_minute")
            .selectExpr("*", "shiftright(seconds, greatest(-until_minute, 0)) AS later")
            .selectExpr(
                "*",
                "greatest(until_minute, 0) + bit_count((later & -later) - 1) AS wait",
            )
            .selectExpr(
                *_FAILURE_COLUMNS,
                f"bigint(if(later != 0 AND wait <= {self._within}, wait, NULL)) AS recovered_after",
            )
        )


def _union_new_and_stored(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union both inputs using the columns of ``new_df`` and add an ``is_new`` flag."""
    flagged_stored_df = stored_df.selectExpr(*new_df.columns, "false AS is_new")
    return new_df.selectExpr("*", "true AS is_new").union(flagged_stored_df)
