"""Unsupervised anomaly scoring of daily client activity against clients of the same user type.

The baseline uses quantiles, which are robust to the outliers being detected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.operators.address_plan import (
    UNKNOWN_USER_TYPE,
    AddressPlan,
    with_province,
)

# Each feature increases with a type of threat: floods, scans, tunnels, generated domains, beacons.
# Rates are smoothed with a pseudocount of five lookups so low-volume days cannot look extreme.
FEATURE_EXPRESSIONS = {
    "volume": "ln(lookups)",
    "breadth": "ln(sites)",
    "intensity": "ln(lookups / active_hours)",
    "names_per_site": "ln(most_names)",
    "repetition": "ln(lookups / names)",
    "failures": "3 * unanswered / (lookups + 5)",
    "long_names": "3 * long_names / (lookups + 5)",
    "restlessness": "active_hours / 8",
}

_LONG_NAME_THRESHOLD = 50
_MIN_SPREAD = 0.2
# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816

_CLIENT_DAY_KEYS = ["day", "province", "client"]


def compute_daily_features(
    site_lookups_df: DataFrame, address_plan: AddressPlan
) -> DataFrame:
    """Compute ``FEATURE_EXPRESSIONS`` per client and day. Unknown user types default to ``-1``."""
    daily_stats_df = (
        with_province(site_lookups_df, address_plan.feeds)
        .filter("province IS NOT NULL")
        .groupBy(*_CLIENT_DAY_KEYS, "site")
        .agg(
            F.expr("count(*) AS lookups"),
            F.expr("count(DISTINCT domain) AS names"),
            F.expr("count_if(is_unanswered) AS unanswered"),
            F.expr(f"count_if(length(domain) >= {_LONG_NAME_THRESHOLD}) AS long_names"),
            F.expr("bit_or(shiftleft(1, hour(event_time))) AS hours"),
        )
        .groupBy(*_CLIENT_DAY_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("lookups", "names", "unanswered", "long_names")
            ),
            F.expr("count(*) AS sites"),
            F.expr("max(names) AS most_names"),
            F.expr("bit_count(bit_or(hours)) AS active_hours"),
        )
    )
    return address_plan.with_user_type(daily_stats_df, F.col("client")).selectExpr(
        *_CLIENT_DAY_KEYS,
        f"coalesce(user_type, '{UNKNOWN_USER_TYPE}') AS user_type",
        "lookups",
        *(
            f"{expression} AS {feature}"
            for feature, expression in FEATURE_EXPRESSIONS.items()
        ),
    )


def fit_baseline(features_df: DataFrame) -> DataFrame:
    """Fit the baseline: the median and 90th percentile of each feature per user type."""
    quantiles = [
        F.percentile_approx(name, [0.5, 0.9]).alias(f"usual_{name}")
        for name in FEATURE_EXPRESSIONS
    ]
    return features_df.groupBy("user_type").agg(
        F.expr("count(*) AS client_days"), *quantiles
    )


def score(features_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Return the anomaly ``score`` and top feature (``main_signal``) per client and day.

    The score is the distance from the user type's medians, in robust standard deviations. Only
    values above the median contribute, so a low-activity day scores 0 with a null ``main_signal``.
    """
    excess_structs_sql = ", ".join(
        f"struct({_excess_score_sql(name)} AS excess, '{name}' AS signal)"
        for name in FEATURE_EXPRESSIONS
    )
    sum_squares_sql = " + ".join(
        f"pow(excesses[{i}].excess, 2)" for i in range(len(FEATURE_EXPRESSIONS))
    )
    return (
        features_df.join(baseline_df, "user_type")
        .selectExpr("*", f"array({excess_structs_sql}) AS excesses")
        .selectExpr(
            *_CLIENT_DAY_KEYS,
            "user_type",
            "lookups",
            f"sqrt({sum_squares_sql}) AS score",
            "if(array_max(excesses).excess > 0, array_max(excesses).signal, NULL) AS main_signal",
        )
    )


def _excess_score_sql(feature: str) -> str:
    median = f"usual_{feature}[0]"
    p90 = f"usual_{feature}[1]"
    robust_stddev = f"greatest(({p90} - {median}) / {_P90_Z_SCORE}, {_MIN_SPREAD})"
    return f"greatest({feature} - {median}, 0) / {robust_stddev}"
