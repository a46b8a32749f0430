"""Jobs that validate, join and analyze the IP range table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.feeds import CLIENT
from dnsrollup.functions.lines import field_at
from dnsrollup.jobs.inputs import Data, Inputs, job_folder
from dnsrollup.operators import address_plan, counting
from dnsrollup.sinks.tables import overwrite_table
from dnsrollup.sources.ranges import RangeFiles, RangeSource
from dnsrollup.sources.tables import MESSAGE_ID


def province_ranges(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Return the valid IP ranges of provinces that have a feed.

    Invalid rows are written to the ``unusable`` table.
    """
    inputs = Inputs(spark, data)
    ranges_df = inputs.ip_ranges()
    folder = job_folder(spark, out_dir, "province_ranges")
    overwrite_table(address_plan.find_invalid_ranges(ranges_df), f"{folder}/unusable")
    return address_plan.filter_ranges_for_feeds(ranges_df, inputs.feeds)


def user_type_range_join(spark: SparkSession, data: Data) -> DataFrame:
    """Return each valid line with the user type of its client's IP range, or null if unmatched."""
    src_ip_col = field_at(CLIENT).alias("src_ip")
    located_df = Inputs(spark, data).located_lines()
    return located_df.select(
        *MESSAGE_ID, src_ip_col, "ip_number", "province", "user_type"
    )


def flatten_ip_ranges(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write a table of non-overlapping ranges as a drop-in replacement for ``ip_ranges``."""
    flattened_df = address_plan.flatten(Inputs(spark, data).ip_ranges())
    return overwrite_table(
        flattened_df, job_folder(spark, out_dir, "flatten_ip_ranges")
    )


def ip_range_conflicts(spark: SparkSession, data: Data) -> DataFrame:
    """Find overlapping range pairs with conflicting user types, for maintainers to resolve."""
    return address_plan.find_range_conflicts(Inputs(spark, data).ip_ranges())


def ip_range_usage(spark: SparkSession, data: Data) -> DataFrame:
    """Compute traffic and active addresses per configured range, including unused ranges."""
    inputs = Inputs(spark, data)
    return address_plan.compute_range_usage(
        inputs.located_lines(), inputs.address_plan.ranges
    )


def unmatched_client_blocks(spark: SparkSession, data: Data) -> DataFrame:
    """Find client networks missing from the range table, with their traffic and nearest range."""
    inputs = Inputs(spark, data)
    return address_plan.find_unmatched_blocks(
        inputs.located_lines(), inputs.address_plan.ranges
    )


def range_change_impact(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    edited: RangeSource | None = None,
) -> DataFrame:
    """Report the counts that an edited range table would reclassify, drop or add.

    The edited ranges are read from ``edited``, defaulting to ``ip_ranges_edited``. Writes a
    ``changes`` table and a ``totals`` table aggregated by province and old and new user type.
    """
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "range_change_impact")
    new_ranges_df = (edited or RangeFiles(inputs.path("ip_ranges_edited"))).read(spark)
    new_plan = address_plan.AddressPlan(new_ranges_df, inputs.feeds)
    reclassified_df = counting.find_reclassified_counts(
        inputs.checked_lines(), inputs.address_plan, new_plan
    )
    changes_df = overwrite_table(reclassified_df, f"{folder}/changes")
    grouped_changes = changes_df.groupBy("province", "old_type", "new_type", "effect")
    overwrite_table(grouped_changes.agg(F.sum("cnt").alias("cnt")), f"{folder}/totals")
    return changes_df
