"""Job inputs and output locations."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.feeds import Feed
from dnsrollup.functions.times import day_text
from dnsrollup.operators.address_plan import AddressPlan
from dnsrollup.operators.counters import get_facts_from_table, decode_valid_rows
from dnsrollup.operators.lookups import (
    aggregate_answers,
    get_lookups_from_table,
    to_lookups,
)
from dnsrollup.operators.sites import SiteRules
from dnsrollup.operators.validation import check_lines, filter_valid, split_lines
from dnsrollup.plans.scratch import create_temp_folder
from dnsrollup.sinks.tables import filter_accepted
from dnsrollup.sources.messages import TextFiles
from dnsrollup.sources.partitions import ALL_DAYS, Days, list_partition_folders
from dnsrollup.sources.ranges import RangeFiles, RangeSource
from dnsrollup.sources.tables import (
    SCHEMAS,
    load_feeds,
    read_with_schema,
    read_table,
    table_path,
)


@dataclass(frozen=True)
class Dataset:
    """A folder of input tables, with optional source overrides and date filters.

    ``feeds`` overrides ``job_settings``, ``ranges`` overrides ``ip_ranges``, and ``text_log``
    overrides ``dns_messages``; ``cdn_domains`` is the path of that table. ``lookups`` and ``facts``
    are the paths of the tables written by ``lookup_events`` and ``warehouse_day_load``, which let
    reports skip parsing the log and decoding the counters.

    ``days`` filters the lookups and decoded counters, and ``arrival_days`` filters the raw log. A
    job raises ``ValueError`` if it cannot apply a filter to its input.
    """

    folder: str
    feeds: tuple[Feed, ...] | None = None
    ranges: RangeSource | None = None
    text_log: TextFiles | None = None
    cdn_domains: str | None = None
    lookups: str | None = None
    facts: str | None = None
    days: Days = ALL_DAYS
    arrival_days: Days = ALL_DAYS


Data = str | Dataset


class Inputs:
    """Provides a job's input tables and the derived DataFrames shared across jobs."""

    def __init__(self, spark: SparkSession, data: Data) -> None:
        self._spark = spark
        self._data = data if isinstance(data, Dataset) else Dataset(data)

    def path(self, table_name: str) -> str:
        return table_path(self._data.folder, table_name)

    def table(self, table_name: str) -> DataFrame:
        return read_table(self._spark, self._data.folder, table_name)

    @property
    def archive(self) -> str:
        """Path of the archived log files used for streaming replay."""
        if (
            self._data.days.is_bounded
            or self._data.arrival_days.is_bounded
            or self._data.text_log
        ):
            raise ValueError(
                "a replay reads the whole archive: no bounds on days, and no text log"
            )
        return self.path("dns_messages")

    @cached_property
    def feeds(self) -> list[Feed]:
        feeds_override = self._data.feeds
        return (
            load_feeds(self.table("job_settings"))
            if feeds_override is None
            else list(feeds_override)
        )

    @cached_property
    def address_plan(self) -> AddressPlan:
        return AddressPlan(self.ip_ranges(), self.feeds)

    @cached_property
    def sites(self) -> SiteRules:
        path = self._data.cdn_domains or self.path("cdn_domains")
        return SiteRules(read_with_schema(self._spark, path, SCHEMAS["cdn_domains"]))

    def ip_ranges(self) -> DataFrame:
        return (self._data.ranges or RangeFiles(self.path("ip_ranges"))).read(
            self._spark
        )

    def messages(self) -> DataFrame:
        """Return the raw log messages."""
        if self._data.days.is_bounded:
            raise ValueError(
                "this job reads the raw log, which only arrival days can bound"
            )
        return self._log()

    def stored_counters(self) -> DataFrame:
        """Return the raw dump of the counter table."""
        if self._data.days.is_bounded:
            raise ValueError(
                "this job reads the whole counter table and takes no bounds on days"
            )
        return self.table("stored_counters")

    def split_lines(self) -> DataFrame:
        return split_lines(self.messages())

    def checked_lines(self) -> DataFrame:
        return check_lines(self.messages())

    def located_lines(self) -> DataFrame:
        """Return valid lines enriched with their province and matching client IP range."""
        return self.address_plan.locate(filter_valid(self.checked_lines()))

    def lookups(self) -> DataFrame:
        if not self._data.lookups:
            return self._data.days.select(to_lookups(check_lines(self._log())))
        lookups_df = get_lookups_from_table(self._accepted_days(self._data.lookups))
        return self._data.arrival_days.select(lookups_df, day_text(F.col("arrived_at")))

    def site_lookups(self) -> DataFrame:
        return self.sites.with_site(self.lookups())

    def site_answers(self) -> DataFrame:
        return self.sites.with_site(aggregate_answers(self.lookups()))

    def lookup_messages(self) -> DataFrame:
        """Return IDs and arrival times to fingerprint the lookups' log without parsing it."""
        return self.lookups() if self._data.lookups else self._log()

    def facts(self) -> DataFrame:
        """Return the valid stored counter rows, decoded."""
        if self._data.arrival_days.is_bounded:
            raise ValueError("this job reads counters, which have no arrival days")
        if self._data.facts:
            return get_facts_from_table(self._accepted_days(self._data.facts))
        return self._data.days.select(decode_valid_rows(self.table("stored_counters")))

    def site_facts(self) -> DataFrame:
        return self.sites.with_site(self.facts())

    def _log(self) -> DataFrame:
        days = self._data.arrival_days
        path = self.path("dns_messages")
        if self._data.text_log:
            return days.select(
                self._data.text_log.read(self._spark), day_text(F.col("arrived_at"))
            )
        folders = (
            list_partition_folders(self._spark, path).values()
            if days.is_bounded
            else ()
        )
        if any(folder.startswith(f"{path}/arrival_day=") for folder in folders):
            log_df = read_with_schema(
                self._spark, path, f"{SCHEMAS['dns_messages']}, arrival_day STRING"
            )
            return days.select(log_df, "arrival_day").drop("arrival_day")
        return days.select(self.table("dns_messages"), day_text(F.col("arrived_at")))

    def _accepted_days(self, path: str) -> DataFrame:
        # Force the day partition column to string; Spark would otherwise infer a numeric type.
        schema = self._spark.read.parquet(path).withColumn("day", F.lit("")).schema
        return self._data.days.select(
            filter_accepted(self._spark.read.schema(schema).parquet(path))
        )


def job_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return a job's output folder. Without ``out_dir``, it is removed on application exit."""
    return f"{out_dir or create_temp_folder(spark, 'tables')}/{job_name}"
