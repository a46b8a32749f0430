"""Streaming alerts. Each batch updates only the affected keys, from the slots that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.functions.domains import parent_names
from dnsrollup.functions.times import HOUR, MINUTE, SLOT, period_number, period_start
from dnsrollup.operators.lookups import to_lookups
from dnsrollup.operators.sites import SiteRules
from dnsrollup.plans.joins import broadcast_if_small, join_skewed, apply_bloom_filter
from dnsrollup.plans.scratch import ScratchSpace, materialize
from dnsrollup.sinks.ledger import Ledger, UpsertTable, merge_by
from dnsrollup.sinks.tables import write_once
from dnsrollup.sources.tables import MESSAGE_ID
from dnsrollup.streaming.base import StreamJob


class RejectRateAlerts(StreamJob):
    """Alerts on hours in which more than ``max_rate`` of a feed's lines fail validation.

    Later lines for the same hour update the alert, and clear it if the rate recovers.
    """

    _HOUR = ["topic", "hour_start"]
    _HOUR_SCHEMA = "topic STRING, hour_start TIMESTAMP_NTZ"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_lines: int = 10,
        max_rate: float = 0.25,
    ) -> None:
        super().__init__(spark, path)
        self._is_alert = (
            f"line_count >= {min_lines} AND rejected > line_count * {max_rate}"
        )
        self._reasons = Ledger(
            spark,
            f"{path}/reasons",
            f"{self._HOUR_SCHEMA}, reject_reason STRING, lines BIGINT",
            merge_by([*self._HOUR, "reject_reason"], lines="sum(lines)"),
        )
        self.alerts = UpsertTable(
            spark,
            f"{path}/alerts",
            f"{self._HOUR_SCHEMA}, line_count BIGINT, rejected BIGINT, reject_rate DOUBLE,"
            " main_reason STRING, is_alert BOOLEAN",
            self._HOUR,
        )

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        hour_start = period_start(F.col("arrived_at"), HOUR).alias("hour_start")
        return self.check(messages_df).select("topic", hour_start, "reject_reason")

    def add_batch(self, load_id: str, rows: DataFrame) -> None:
        counts_df = rows.groupBy(*rows.columns).agg(F.expr("count(*) AS lines"))
        if not self._reasons.add(load_id, counts_df):
            return
        rejected_filter = "FILTER (WHERE reject_reason IS NOT NULL)"
        hourly_df = (
            self._reasons.touched_by(load_id, self._HOUR)
            .groupBy(*self._HOUR)
            .agg(
                F.expr("sum(lines) AS line_count"),
                F.expr(f"coalesce(sum(lines) {rejected_filter}, 0) AS rejected"),
                F.expr(f"min(struct(-lines, reject_reason)) {rejected_filter} AS main"),
            )
            .selectExpr(
                "*",
                "rejected / line_count AS reject_rate",
                "main.reject_reason AS main_reason",
                f"{self._is_alert} AS is_alert",
            )
        )
        self.alerts.put(load_id, hourly_df)

    def read(self) -> DataFrame:
        return self.alerts.read().filter("is_alert").drop("is_alert")


class FloodAlerts(StreamJob):
    """Alerts on clients that make at least ``min_lookups`` lookups for one site within a minute."""

    _MINUTE = ["client", "site", "minute_start"]
    _MINUTE_SCHEMA = "client STRING, site STRING, minute_start TIMESTAMP_NTZ"

    def __init__(
        self, spark: SparkSession, path: str, sites: SiteRules, min_lookups: int = 20
    ) -> None:
        super().__init__(spark, path)
        self._sites = sites
        self._is_alert = f"is_new AND lookups >= {min_lookups}"
        # Store one row per domain to keep distinct counts exact without a set per client.
        self._names = Ledger(
            spark,
            f"{path}/names",
            f"{self._MINUTE_SCHEMA}, domain STRING, lookups BIGINT, unanswered BIGINT, day STRING",
            merge_by(
                [*self._MINUTE, "domain", "day"],
                lookups="sum(lookups)",
                unanswered="sum(unanswered)",
            ),
            day_column="day",
            slot=period_number(F.col("minute_start"), SLOT),
        )
        self.alerts = UpsertTable(
            spark,
            f"{path}/alerts",
            f"{self._MINUTE_SCHEMA}, lookups BIGINT, domains BIGINT, unanswered BIGINT",
            self._MINUTE,
        )

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        minute_start = period_start(F.col("event_time"), MINUTE).alias("minute_start")
        lookups_df = to_lookups(self.check(messages_df))
        return lookups_df.select(
            "client", "domain", "day", minute_start, "is_unanswered"
        )

    def add_batch(self, load_id: str, rows: DataFrame) -> None:
        # Domains rarely repeat within a minute, so skip pre-aggregation to avoid a shuffle.
        counts_df = rows.selectExpr(
            "*", "1 AS lookups", "int(is_unanswered) AS unanswered"
        )
        if not self._names.add(load_id, self._sites.with_site(counts_df)):
            return
        new_df = self._names.load_rows(load_id).withColumn("is_new", F.lit(True))
        combined_df = new_df.unionByName(
            self._names.rows_near(load_id).withColumn("is_new", F.lit(False))
        )
        per_minute_df = (
            self._in_busy_minutes(combined_df)
            .groupBy(*self._MINUTE)
            .agg(
                F.expr("sum(lookups) AS lookups"),
                F.expr("count(DISTINCT domain) AS domains"),
                F.expr("sum(unanswered) AS unanswered"),
                F.expr("any(is_new) AS is_new"),
            )
        )
        self.alerts.put(load_id, per_minute_df.filter(self._is_alert))

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _in_busy_minutes(self, counts_df: DataFrame) -> DataFrame:
        """Prefilter to groups that may trigger an alert, shuffling hashes instead of full keys.

        Hash collisions can only inflate counts, so they cause no false negatives.
        """
        hashed_df = counts_df.withColumn("digest", F.xxhash64(*self._MINUTE))
        totals_df = hashed_df.groupBy("digest").agg(
            F.expr("sum(lookups) AS lookups"), F.expr("any(is_new) AS is_new")
        )
        return apply_bloom_filter(
            hashed_df, totals_df.filter(self._is_alert), ["digest"]
        )


class NewDomains(StreamJob):
    """Reports the first lookup of each domain that is not in ``known``.

    Known domains are persisted on the first run. A batch writes previously unseen domains and
    updates an existing report only if it has an earlier arrival. The batch's domains are broadcast
    when small enough, so the stored tables are scanned but not shuffled.
    """

    _ORDER = ("arrived_at", *MESSAGE_ID)
    _DETAILS = ("client", "event_time", "answered")
    _SCHEMA = (
        "domain STRING, arrived_at TIMESTAMP_NTZ, topic STRING, partition_id BIGINT,"
        " msg_offset BIGINT, client STRING, event_time TIMESTAMP_NTZ, answered BOOLEAN"
    )

    def __init__(self, spark: SparkSession, path: str, known: DataFrame) -> None:
        super().__init__(spark, path)
        self._known = write_once(known.select("domain").distinct(), f"{path}/known")
        self.reports = Ledger(
            spark, f"{path}/reports", self._SCHEMA, self._first_lookups
        )

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        lookups_df = to_lookups(self.check(messages_df)).selectExpr(
            "*", "NOT is_unanswered AS answered"
        )
        return lookups_df.select("domain", *self._ORDER, *self._DETAILS)

    def add_batch(self, load_id: str, rows: DataFrame) -> None:
        sort_key = f"struct({', '.join(self._ORDER)})"
        scratch = ScratchSpace(self.spark)
        first_lookups_df = scratch.materialize(
            self._first_lookups(rows), "first-lookups"
        )
        batch_domains_df = broadcast_if_small(first_lookups_df.select("domain"))
        reported_df = self.reports.rows().join(batch_domains_df, "domain", "left_semi")
        known_df = self._known.join(batch_domains_df, "domain", "left_semi")
        updates_df = first_lookups_df.join(known_df, "domain", "left_anti").join(
            reported_df.selectExpr("domain AS reported", f"{sort_key} AS reported_as"),
            F.expr(f"reported = domain AND reported_as <= {sort_key}"),
            "left_anti",
        )
        self.reports.add(load_id, updates_df)
        scratch.free()

    def read(self) -> DataFrame:
        return self.reports.read().drop("partition_id", "msg_offset")

    def _first_lookups(self, lookups_df: DataFrame) -> DataFrame:
        earliest = F.min(F.struct(*self._ORDER, *self._DETAILS)).alias("earliest")
        return lookups_df.groupBy("domain").agg(earliest).select("domain", "earliest.*")


class WatchlistHits(StreamJob):
    """Counts lookups of watchlist domains and their subdomains, per client and listed domain.

    Each lookup is attributed to the longest matching entry. Matching uses a hash join on parent
    domains, so the watchlist can be any size.
    """

    _SCHEMA = (
        "client STRING, listed_domain STRING, hits BIGINT, first_time TIMESTAMP_NTZ,"
        " last_time TIMESTAMP_NTZ"
    )
    _MEASURES = {
        "hits": "sum(hits)",
        "first_time": "min(first_time)",
        "last_time": "max(last_time)",
    }

    def __init__(self, spark: SparkSession, path: str, watchlist_df: DataFrame) -> None:
        super().__init__(spark, path)
        self._watchlist = broadcast_if_small(materialize(watchlist_df, "watchlist"))
        merge = merge_by(["client", "listed_domain"], **self._MEASURES)
        self._hits = Ledger(spark, f"{path}/hits", self._SCHEMA, merge)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return to_lookups(self.check(messages_df)).selectExpr(
            "client",
            "domain",
            "1 AS hits",
            "event_time AS first_time",
            "event_time AS last_time",
        )

    def add_batch(self, load_id: str, rows: DataFrame) -> None:
        parents_df = rows.withColumn(
            "listed_domain", F.explode(parent_names(F.col("domain")))
        )
        aggregate_matches = merge_by(
            ["client", "domain", "listed_domain"], **self._MEASURES
        )
        longest_matches_df = (
            aggregate_matches(
                join_skewed(parents_df, self._watchlist, ["listed_domain"])
            )
            .groupBy("client", "domain", *self._MEASURES)
            .agg(
                F.expr("max_by(listed_domain, length(listed_domain)) AS listed_domain")
            )
        )
        self._hits.add(load_id, self._hits.merged(longest_matches_df))

    def read(self) -> DataFrame:
        return self._hits.read()
