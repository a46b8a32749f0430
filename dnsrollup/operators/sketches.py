"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.functions.times import (
    HOUR,
    day_text,
    hour_text,
    from_epoch_seconds,
    whole_seconds_between,
)

# 2**13 registers: at most 8 KiB per sketch, for a standard error of about 1%.
AUDIENCE_PRECISION = 13
# The count error for a frequent item is below 0.04% of its group's row count.
TRACKED_DOMAINS = 10_000
# The rank error for a quantile is below 0.05% of its group's row count.
QUANTILE_ACCURACY = 2000

_MERGE_GROUPS = 256


def build_hourly_audience_sketches(site_lookups: DataFrame) -> DataFrame:
    """Compute exact ``lookups`` and a HyperLogLog client sketch, ``audience``, per site and hour."""
    return (
        site_lookups.groupBy("site", "day", F.expr(f"second - second % {HOUR} AS hour"))
        .agg(
            F.expr("count(*) AS lookups"),
            F.hll_sketch_agg("client", AUDIENCE_PRECISION).alias("audience"),
        )
        .withColumn("hour", hour_text(from_epoch_seconds(F.col("hour"))))
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Sum lookups and estimate distinct clients per site by hour, by day and overall."""
    merge_exprs = [
        F.expr("sum(lookups) AS lookups"),
        F.expr("hll_union_agg(audience) AS audience"),
    ]
    hourly = sketches.groupBy("site", "hour").agg(*merge_exprs)
    daily = sketches.groupBy("site", "day").agg(*merge_exprs)
    overall = daily.groupBy("site").agg(*merge_exprs)

    def estimate_clients(
        period_sketches: DataFrame, grain: str, period_sql: str
    ) -> DataFrame:
        return period_sketches.selectExpr(
            "site",
            f"'{grain}' AS grain",
            f"{period_sql} AS period",
            "lookups",
            "least(hll_sketch_estimate(audience), lookups) AS clients",
        )

    return (
        estimate_clients(hourly, "hour", "hour")
        .union(estimate_clients(daily, "day", "day"))
        .union(estimate_clients(overall, "all", "'all'"))
    )


def find_heavy_hitters(lookups: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find domains with at least ``min_share`` of a feed's lookups, using a frequent-items sketch.

    The threshold is 90% of ``min_share`` to allow for estimation error in either direction.
    Per-task sketches are merged in two stages, so no single task receives all of a feed's sketches.
    """
    share_threshold = 0.9 * min_share
    max_items_tracked = max(TRACKED_DOMAINS, math.ceil(40 / min_share))
    return (
        lookups.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("topic", "merge_group")
        .agg(
            F.expr("count(*) AS lookups"),
            F.expr(f"approx_top_k_accumulate(domain, {max_items_tracked}) AS summary"),
        )
        .groupBy("topic")
        .agg(
            F.expr("sum(lookups) AS total_lookups"),
            F.expr(f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"),
        )
        .selectExpr(
            "topic",
            f"inline(approx_top_k_estimate(summary, {math.ceil(2 / share_threshold)})) AS (domain, lookups)",
            "total_lookups",
        )
        .filter(F.col("lookups") >= F.col("total_lookups") * share_threshold)
    )


def estimate_delay_quantiles(lookups: DataFrame) -> DataFrame:
    """Compute min, max and approximate quantiles of delay in seconds, per feed and arrival day."""
    delay = whole_seconds_between(F.col("event_time"), F.col("arrived_at"))
    return (
        lookups.withColumn("delay", delay)
        .groupBy("topic", F.expr("date(arrived_at) AS arrival_day"))
        .agg(
            F.expr("count(*) AS lookups"),
            F.expr("min(delay) AS min_delay"),
            F.percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.expr("max(delay) AS max_delay"),
        )
        .withColumn("arrival_day", day_text(F.col("arrival_day")))
        .selectExpr(
            "* EXCEPT (quantiles, max_delay)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p95",
            "quantiles[2] AS p99",
            "max_delay",
        )
    )
