"""Forecast each province's hourly lookups from its full history.

The forecast is a level multiplied by a seasonal profile. The *level* is the weighted median of the
province's daily totals, with weights that decay exponentially with a four-week half-life. The
*profile* is the share of that level in each hour of a weekday or weekend day. It is a mean across
days, weighted by recency and by how close each day's total is to the level, which downweights
outages and outliers. The higher the day-to-day variance of a province's hourly shares, the more its
profile is shrunk toward the network-wide profile.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsrollup.functions.times import HOUR, period_number, from_epoch_seconds
from dnsrollup.plans.scratch import materialize

HALF_LIFE_DAYS = 28.0

# Forecasts decay to 0 for a province whose only rows are many years old, e.g. from a wrong clock.
_MIN_WEIGHT = 1e-18


def forecast_hours(
    facts_df: DataFrame,
    cutoff: date,
    horizon_hours: int = 48,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return the hourly ``forecast`` starting at ``cutoff``, trained on all earlier rows.

    ``actual`` is the observed load, and ``naive`` is the load in the same hour on the day before
    the cutoff. Every province with a row before the cutoff gets the full forecast horizon.
    """
    cutoff_epoch_hour = (cutoff - date(1970, 1, 1)).days * 24
    calendar_cols = {
        "day": F.expr("floor(ahead / 24)"),
        "hour": F.expr("pmod(ahead, 24)"),
        "is_weekend": F.expr(f"pmod(floor(ahead / 24) + {cutoff.weekday()}, 7) >= 5"),
    }
    hourly_loads_df = (
        facts_df.groupBy(
            "province",
            (period_number(F.col("slot_start"), HOUR) - cutoff_epoch_hour).alias(
                "ahead"
            ),
        )
        .agg(F.expr("sum(cnt) AS load"))
        .withColumns(calendar_cols)
    )
    hourly_loads_df = materialize(hourly_loads_df, "hourly-loads")
    history_df = hourly_loads_df.filter("ahead < 0")
    naive_df = history_df.filter("day = -1").selectExpr(
        "province", "hour", "load AS naive"
    )
    return (
        history_df.select("province")
        .distinct()
        .selectExpr("*", f"explode(sequence(0L, {horizon_hours - 1})) AS ahead")
        .withColumns(calendar_cols)
        .join(
            _compute_expected_load(history_df, half_life_days),
            ["province", "is_weekend", "hour"],
            "left",
        )
        .join(
            hourly_loads_df.select("province", "ahead", "load"),
            ["province", "ahead"],
            "left",
        )
        .join(naive_df, ["province", "hour"], "left")
        .select(
            "province",
            from_epoch_seconds((F.col("ahead") + cutoff_epoch_hour) * HOUR).alias(
                "hour_start"
            ),
            F.expr("coalesce(load, 0) AS actual"),
            F.expr("coalesce(naive, 0) AS naive"),
            F.expr("coalesce(forecast, 0D) AS forecast"),
        )
    )


def compute_forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Sum model and naive absolute errors per province; a null province marks the grand total."""
    return forecasts_df.rollup("province").agg(
        F.expr("sum(abs(forecast - actual)) AS forecast_error"),
        F.expr("sum(abs(naive - actual)) AS naive_error"),
    )


def _compute_expected_load(history_df: DataFrame, half_life_days: float) -> DataFrame:
    """Compute the ``forecast`` per province, day type (weekday or weekend) and hour."""
    profile_keys = ("province", "is_weekend")
    profiles_df = (
        _weight_daily_loads(history_df, half_life_days)
        .selectExpr("*", "explode(sequence(0L, 23)) AS hour")
        .selectExpr("*", "coalesce(try_element_at(loads, hour), 0) / level AS share")
        .selectExpr("*", "is_weekend AS was_weekend")
        .withColumn("is_weekend", F.explode(F.lit([False, True])))
        # A tiny weight makes the other day type a fallback for when this type has no history.
        .withColumn("weight", F.expr("weight * if(is_weekend = was_weekend, 1, 1e-9)"))
        .groupBy(*profile_keys, "hour", "level")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("try_divide(sum(weight * share), sum(weight)) AS own"),
            F.expr("try_divide(sum(weight * share * share), sum(weight)) AS square"),
            F.expr("try_divide(pow(sum(weight), 2), sum(weight * weight)) AS days"),
        )
    )
    network_share = _windowed_ratio(
        "weight * level * own", "weight * level", "is_weekend", "hour"
    )
    sampling_variance_sql = (
        "coalesce(greatest(square - own * own, 0) / greatest(days - 1, 1e-3), 0)"
    )
    shrinkage = F.least(
        _windowed_ratio(sampling_variance_sql, "pow(own - network, 2)", *profile_keys),
        F.lit(1.0),
    )
    return (
        profiles_df.withColumn("network", network_share)
        .withColumn("doubt", shrinkage)
        .selectExpr("*", "level * (own * (1 - doubt) + network * doubt) AS load")
        .selectExpr(
            "*", f"round(load * weight / (weight + {_MIN_WEIGHT}), 6) AS forecast"
        )
        .select(*profile_keys, "hour", "forecast")
    )


def _weight_daily_loads(history_df: DataFrame, half_life_days: float) -> DataFrame:
    """Return each day's hourly ``loads`` and ``weight``, with its province's ``level``."""
    province_window = Window.partitionBy("province")
    cumulative_weight = F.sum("recency").over(province_window.orderBy("total"))
    return (
        history_df.groupBy("province", "day", "is_weekend")
        .agg(
            F.expr("sum(double(load)) AS total"),
            F.expr("map_from_entries(collect_list(struct(hour, load))) AS loads"),
        )
        .selectExpr("*", f"pow(2, day / {half_life_days}D) AS recency")
        .filter("total > 0")
        .withColumn(
            "is_upper", cumulative_weight >= F.sum("recency").over(province_window) / 2
        )
        .withColumn(
            "level", F.expr("min(if(is_upper, total, NULL))").over(province_window)
        )
        .selectExpr(
            "*", "recency * pow(least(total / level, level / total), 3) AS weight"
        )
    )


def _windowed_ratio(numerator: str, denominator: str, *partition_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols)
    return F.try_divide(
        F.sum(F.expr(numerator)).over(window), F.sum(F.expr(denominator)).over(window)
    )
