"""Clustering of sites by their hour-of-day lookup distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOURS = range(24)
_MAX_ATTEMPTS = 10


def build_daily_profiles(site_facts: DataFrame, min_lookups: int = 100) -> DataFrame:
    """Return total ``lookups`` and hourly shares (``profile``) for sites with enough lookups."""
    shares = ", ".join(
        f"try_divide(sum(if(at = {hour}, cnt, 0)), sum(cnt))" for hour in _HOURS
    )
    return (
        site_facts.selectExpr("site", "hour(slot_start) AS at", "cnt")
        .groupBy("site")
        .agg(F.expr("sum(cnt) AS lookups"), F.expr(f"array({shares}) AS profile"))
        .filter(f"lookups >= {max(min_lookups, 1)}")
    )


def cluster(profiles: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Add ``cluster_id`` by running k-means to convergence.

    Retries with a new seed if a cluster is empty despite there being enough distinct profiles.
    """
    k = profiles.select("profile").distinct().limit(n_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(predictionCol="cluster_id", k=k, maxIter=300, tol=1e-5)
    for seed in range(_MAX_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return model.transform(features).drop("features")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size (``sites``) and centroid (``mean_profile``)."""
    hourly_means = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    return clustered.groupBy("cluster_id").agg(
        F.expr("count(*) AS sites"), F.expr(f"array({hourly_means}) AS mean_profile")
    )


def with_centroid_distance(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each site with its cluster and Euclidean ``distance`` to the cluster centroid."""
    squared_diffs = (
        "zip_with(profile, mean_profile, (own, mean) -> (own - mean) * (own - mean))"
    )
    return clustered.join(centroids, "cluster_id").selectExpr(
        "site",
        "lookups",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )
