"""Client sessionization that stays correct with arbitrarily late lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dnsrollup.functions.times import from_epoch_seconds
from dnsrollup.operators.lookups import to_lookups
from dnsrollup.sinks.ledger import Ledger, merge_by
from dnsrollup.streaming.base import StreamJob

_MEASURES = {
    "opens": "min(opens)",
    "closes": "max(closes)",
    "lookups": "sum(lookups)",
    "unanswered": "sum(unanswered)",
}


class ClientSessions(StreamJob):
    """Groups each client's lookups into sessions, split on gaps longer than ``gap_seconds``.

    Each batch appends its own partial sessions without reading stored state, regardless of session
    length. The table's merge function combines partial sessions that are within the gap: on every
    read, and on disk during compaction.
    """

    _SCHEMA = (
        "client STRING, opens BIGINT, closes BIGINT, lookups BIGINT, unanswered BIGINT"
    )

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 1800) -> None:
        super().__init__(spark, path)
        self._gap = gap_seconds
        self._sessions = Ledger(spark, f"{path}/sessions", self._SCHEMA, self._joined)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return to_lookups(self.check(messages)).selectExpr(
            "client",
            "second AS opens",
            "second AS closes",
            "1 AS lookups",
            "int(is_unanswered) AS unanswered",
        )

    def add_batch(self, load_id: str, batch_df: DataFrame) -> None:
        # Lookups in the same gap-sized bucket always share a session. Pre-aggregating them reduces
        # even a high-volume client, such as a gateway, to a few rows per day before the sort.
        bucketed_df = batch_df.selectExpr("*", f"opens DIV {self._gap} AS period")
        self._sessions.add(
            load_id,
            self._joined(merge_by(["client", "period"], **_MEASURES)(bucketed_df)),
        )

    def read(self) -> DataFrame:
        return self._sessions.read().select(
            "client",
            from_epoch_seconds(F.col("opens")).alias("session_start"),
            from_epoch_seconds(F.col("closes")).alias("session_end"),
            "lookups",
            "unanswered",
        )

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        client_window = Window.partitionBy("client").orderBy("opens")
        previous_end = F.max("closes").over(
            client_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions.withColumn(
                "follows_pause", F.col("opens") - previous_end > self._gap
            )
            .withColumn("pauses", F.count_if("follows_pause").over(client_window))
            .transform(merge_by(["client", "pauses"], **_MEASURES))
            .drop("pauses")
        )
