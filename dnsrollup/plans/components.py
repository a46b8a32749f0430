"""Connected components by randomised contraction.

Every node merges into a nearby node with a small hash. That shrinks the graph by a constant factor
for any topology, so even long chains need a logarithmic number of iterations. See Boegeholz, Brand
and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.plans.joins import join_skewed
from dnsrollup.plans.scratch import materialize


def connected_components(
    edges: DataFrame, estimated_edges: int | None = None
) -> DataFrame:
    """Label each ``node`` in the ``(a, b)`` edges with a representative of its ``component``."""
    edges = _materialize_edges(edges, estimated_edges)
    components = edges.selectExpr("a AS node", "a AS component").limit(0)
    merge_history: list[DataFrame] = []
    while n_edges := edges.count():
        merge_targets = materialize(
            _find_merge_targets(edges, seed=len(merge_history)), "merges", n_edges
        )
        merge_history.append(merge_targets)
        for endpoint in ("a", "b"):
            mapping = merge_targets.withColumnRenamed("node", endpoint)
            edges = (
                join_skewed(edges, mapping, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("target", endpoint)
            )
        edges = _materialize_edges(edges, n_edges)

    for merge_targets in reversed(merge_history):
        target_components = components.withColumnRenamed("node", "target")
        components = join_skewed(
            merge_targets, target_components, ["target"], "left"
        ).selectExpr("node", "coalesce(component, target) AS component")
    return components


def _materialize_edges(edges: DataFrame, estimated_edges: int | None) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct(), "edges", estimated_edges)


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's merge ``target`` using a seeded hash.

    The target is the node's lowest-hash neighbour or that neighbour's own lowest-hash neighbour,
    whichever hashes lower.
    """
    hashed_a, hashed_b = (
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)"
        for endpoint in ("a", "b")
    )
    min_neighbours = (
        edges.selectExpr(f"stack(2, a, {hashed_b}, b, {hashed_a}) AS (node, near)")
        .groupBy("node")
        .agg(F.min("near").alias("near"))
    )
    second_hop = min_neighbours.selectExpr("node AS via", "near AS far")
    candidates = join_skewed(
        min_neighbours.selectExpr("*", "near.node AS via"), second_hop, ["via"]
    )
    return candidates.selectExpr("node", "least(near, far).node AS target")
