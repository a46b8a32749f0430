"""PageRank, solved to a given error tolerance.

The scores are proportional to the solution of ``y = 1 + damping * P'y``, where ``P`` holds each
link's share of its source's outgoing weight. That form needs no sum over the dangling nodes, so
several propagation steps run as one query.

Power iteration can need over a hundred steps. Instead, the steps of each cycle are combined to
minimize the residual, which is restarted GMRES (Saad and Schultz, 1986). Only the small matrix of
their inner products is collected to the driver.

The links are partitioned once, with those of high-degree nodes salted across several shards. Each
step shuffles only the scores and the resulting partial sums.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.plans.joins import join_skewed
from dnsrollup.plans.scratch import ScratchSpace, materialize
from dnsrollup.plans.sizing import partitions_for_rows

LINKS_PER_SHARD = 1_000_000

_LINKS_PER_TASK = 2_000_000
_STEPS_PER_QUERY = 4
_STEPS_PER_CYCLE = 16
_CHAIN_DOUBLINGS = 4


def pagerank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Add a ``score`` to every ``node``, given links with ``source``, ``target`` and ``weight``.

    The scores sum to 1, and each has a relative error of at most about ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    nodes = materialize(
        nodes.withColumn("id", F.monotonically_increasing_id()), "nodes"
    )
    setup_scratch = ScratchSpace(nodes.sparkSession)
    shares = setup_scratch.materialize(
        _compute_link_shares(nodes, links, damping), "shares"
    )
    shortcuts = _build_chain_shortcuts(shares, setup_scratch)
    compressed_links = shares.join(shortcuts, "target", "left_anti").unionByName(
        shortcuts.drop("inherited")
    )
    shard_counts = compressed_links.groupBy("id").agg(
        F.expr(f"ceil(count(*) / {LINKS_PER_SHARD}) AS shards")
    )

    # step_0 is the residual of the equation. Its largest entry bounds the relative error of y.
    state = setup_scratch.materialize(
        nodes.join(shortcuts.selectExpr("target AS id", "inherited"), "id", "left")
        .join(shard_counts, "id", "left")
        .selectExpr(
            "id",
            "coalesce(shards, 1) AS shards",
            "0D AS y",
            "1 + coalesce(inherited, 0) AS step_0",
        ),
        "start",
    )
    transitions = _partition_transitions(
        setup_scratch.materialize(_build_transitions(compressed_links, state), "moves")
    )
    cycle_scratch = ScratchSpace(nodes.sparkSession)
    try:
        for _ in range(_compute_max_cycles(state.count(), damping, tolerance)):
            previous_scratch, cycle_scratch = cycle_scratch, ScratchSpace(
                nodes.sparkSession
            )
            state, error = _combine_steps(
                _run_cycle_steps(state, transitions, cycle_scratch)
            )
            previous_scratch.free()
            if error <= tolerance:
                break
        else:
            raise ArithmeticError(f"PageRank is stuck at an error of {error:.1e}")
    finally:
        transitions.unpersist()
        setup_scratch.free()
    scores = state.select(
        "id", (F.col("y") / state.agg(F.sum("y")).scalar()).alias("score")
    )
    return nodes.join(scores, "id").drop("id")


def _compute_max_cycles(n_nodes: int, damping: float, tolerance: float) -> int:
    """Return enough cycles for power iteration, whose steps scale the L1 residual by ``damping``."""
    steps = math.log((n_nodes + 1) / (tolerance * (1 - damping))) / (1 - damping)
    return max(1, math.ceil(steps / _STEPS_PER_CYCLE))


def _build_transitions(shares: DataFrame, state: DataFrame) -> DataFrame:
    """Assign each link a ``shard`` and add a self-loop per node to pass its columns through."""
    sharded = join_skewed(shares, state.select("id", "shards"), ["id"]).selectExpr(
        "id", "pmod(xxhash64(target), shards) AS shard", "target", "share"
    )
    return sharded.union(state.selectExpr("id", "0L", "id", "NULL"))


def _partition_transitions(transitions: DataFrame) -> DataFrame:
    """Repartition and sort the transitions by join key, then cache them.

    Lost cache blocks are recomputed from the materialized table. In every step each partition
    shuffles one partial sum per target, so the partition count is no higher than the core count
    and task size require.
    """
    n_partitions = partitions_for_rows(
        transitions.sparkSession, transitions.count(), _LINKS_PER_TASK
    )
    join_keys = ["id", "shard"]
    cached = (
        transitions.repartition(n_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    # The planner only uses a cache's partitioning once the cache is materialized.
    cached.count()
    return cached


def _compute_link_shares(
    nodes: DataFrame, links: DataFrame, damping: float
) -> DataFrame:
    """Return the links as numeric (``id``, ``target``) pairs with their damped weight ``share``."""
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    sources = out_weights.join(nodes.selectExpr("node AS source", "id"), "source")
    targets = nodes.selectExpr("node AS target", "id AS target_id")
    indexed_links = join_skewed(
        join_skewed(links, sources, ["source"]), targets, ["target"]
    )
    share_sql = f"{damping}D * weight / outgoing AS share"
    return indexed_links.selectExpr("id", "target_id AS target", share_sql)


def _build_chain_shortcuts(shares: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Link each ``target`` of in-degree 1 to a distant ancestor using pointer doubling.

    Each shortcut satisfies ``y[target] = 1 + inherited + share * y[id]``. Along a chain, no
    combination of steps converges faster than power iteration, and a client that queries a
    sequence of generated domain names creates long chains.
    """
    shortcuts = scratch.materialize(
        shares.groupBy("target")
        .agg(
            F.expr("count(*) AS links"),
            F.expr("max(id) AS id"),
            F.expr("max(share) AS share"),
        )
        .filter("links = 1")
        .selectExpr("target", "id", "share", "0D AS inherited"),
        "chains",
    )
    for _ in range(_CHAIN_DOUBLINGS):
        ancestors = shortcuts.selectExpr(
            "target AS id", "struct(id, share, inherited) AS above"
        )
        doubled = join_skewed(shortcuts, ancestors, ["id"], "left").selectExpr(
            "target",
            "coalesce(above.id, id) AS id",
            "share * coalesce(above.share, 1) AS share",
            "inherited + share * coalesce(1 + above.inherited, 0) AS inherited",
        )
        shortcuts = scratch.materialize(doubled, "chains")
    return shortcuts


def _run_cycle_steps(
    state: DataFrame, transitions: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add one cycle's columns from ``step_1`` on, each propagated from the previous step."""
    steps = latest = state
    for start_step in range(0, _STEPS_PER_CYCLE, _STEPS_PER_QUERY):
        hops = _propagate_hops(
            latest.selectExpr("id", "shards", f"step_{start_step} AS hop_0"),
            transitions,
        )
        step_cols = (f"step_{start_step + 1 + hop}" for hop in range(_STEPS_PER_QUERY))
        latest = scratch.materialize(hops, "hops").toDF("id", "shards", *step_cols)
        steps = steps.join(latest.drop("shards"), "id")
    return scratch.materialize(steps, "steps")


def _propagate_hops(values: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate ``hop_0`` along the links repeatedly, producing one column per hop."""
    for hop in range(1, _STEPS_PER_QUERY + 1):
        passthrough_cols = [
            "shards",
            *(f"hop_{previous_hop}" for previous_hop in range(1, hop)),
        ]
        agg_exprs = [
            f"sum(if(share IS NULL, {name}, 0)) AS {name}" for name in passthrough_cols
        ]
        agg_exprs.append(f"coalesce(sum(share * hop_{hop - 1}), 0) AS hop_{hop}")
        per_shard = values.selectExpr(
            "*", "explode_outer(sequence(0, shards - 1)) AS shard"
        )
        contributions = transitions.join(per_shard, ["id", "shard"])
        values = contributions.groupBy(F.expr("target AS id")).agg(
            *map(F.expr, agg_exprs)
        )
    return values


def _combine_steps(steps: DataFrame) -> tuple[DataFrame, float]:
    """Combine a cycle's steps and return the next state and its error.

    The unweighted sum is guaranteed to reduce the L1 residual, so the least-squares weights are
    only used when they reduce it further.
    """
    unweighted = _advance_state(steps, np.ones(_STEPS_PER_CYCLE))
    fitted = _advance_state(steps, _fit_step_weights(steps))
    unweighted_l1, unweighted_error = _compute_residual_norms(unweighted)
    fitted_l1, fitted_error = _compute_residual_norms(fitted)
    return (
        (fitted, fitted_error)
        if fitted_l1 < unweighted_l1
        else (unweighted, unweighted_error)
    )


def _advance_state(steps: DataFrame, weights: np.ndarray) -> DataFrame:
    update_sql = " + ".join(
        f"{weight:.17e}D * step_{k}" for k, weight in enumerate(weights)
    )
    reduction_sql = " + ".join(
        f"{weight:.17e}D * {_residual_reduction_sql(k)}"
        for k, weight in enumerate(weights)
    )
    return steps.selectExpr(
        "id",
        "shards",
        f"y + ({update_sql}) AS y",
        f"step_0 - ({reduction_sql}) AS step_0",
    )


def _compute_residual_norms(state: DataFrame) -> tuple[float, float]:
    """Return the L1 and max norms of the residual."""
    l1_norm, max_norm = state.selectExpr("sum(abs(step_0))", "max(abs(step_0))").first()
    return l1_norm or 0.0, max_norm or 0.0


def _fit_step_weights(steps: DataFrame) -> np.ndarray:
    """Solve the normal equations for the step weights that minimize the squared residual."""
    reductions = [_residual_reduction_sql(step) for step in range(_STEPS_PER_CYCLE)]
    inner_products = ", ".join(
        f"sum(effect * {other})" for other in [*reductions, "step_0"]
    )
    equations = np.zeros((len(reductions), len(reductions) + 1))
    by_step = steps.selectExpr(
        "*", f"posexplode(array({', '.join(reductions)})) AS (step, effect)"
    )
    for step, sums in (
        by_step.groupBy("step").agg(F.expr(f"array({inner_products})")).collect()
    ):
        equations[step] = sums
    norms = np.sqrt(equations.diagonal())
    norms[norms == 0] = 1.0
    scaled_gram = equations[:, :-1] / np.outer(norms, norms)
    return (
        np.linalg.lstsq(scaled_gram, equations[:, -1] / norms, rcond=1e-15)[0] / norms
    )


def _residual_reduction_sql(step: int) -> str:
    """Return SQL for the residual reduction from adding this step's column to the solution."""
    return f"(step_{step} - step_{step + 1})"
