"""Tests that compare the graph algorithms with exact reference solutions."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pytest

from dnsrollup.jobs.security import site_navigation_rank
from dnsrollup.plans import similarity
from dnsrollup.plans.components import connected_components
from dnsrollup.plans.pagerank import _propagate_hops, _partition_transitions, pagerank
from dnsrollup.plans.scratch import ScratchSpace
from dnsrollup.plans.similarity import find_similar_sets
from tests.support.compare import run_reference_query
from tests.support.plans import configured, get_query_plan
from tests.support.stages import count_shuffled_rows
from tests.support.tables import make_df, collect_sorted_rows


def solve_exact_pagerank(nodes, weights):
    """Solve PageRank as a linear system, distributing dangling nodes' scores to all nodes."""
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"c{i:03d}" for i in range(300)]
    star = ["hub", *(f"s{i}" for i in range(50))]
    pair_and_loop = [("x", "y"), ("y", "x"), ("z", "z")]
    edges = [*pairwise(chain), *((leaf, "hub") for leaf in star), *pair_and_loop]

    nodes_by_component = {}
    for node, component in connected_components(
        make_df(spark, edges, "a STRING, b STRING")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)

    assert sorted(map(sorted, nodes_by_component.values())) == [
        chain,
        sorted(star),
        ["x", "y"],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize(
    "weights",
    [
        {},
        {
            **dict.fromkeys([*pairwise(ascii_letters[:40]), *pairwise("XYZX")], 1),
            **{
                ("c", "X"): 3,
                ("c", "U"): 2,
                ("t", "c"): 1,
                ("V", "W"): 5,
                ("W", "V"): 1,
            },
        },
    ],
    ids=["no links", "a chain, traps, dead ends and loners"],
)
def test_pagerank_matches_exact_solution(spark, weights, monkeypatch):
    monkeypatch.setattr("dnsrollup.plans.pagerank.LINKS_PER_SHARD", 1)
    nodes_df = make_df(spark, list(ascii_letters), "node STRING")
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = pagerank(
        nodes_df, make_df(spark, edges, "source STRING, target STRING, weight BIGINT")
    )
    expected = solve_exact_pagerank(ascii_letters, weights)
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=1e-8)


def test_pagerank_shuffles_edges_once_and_cleans_up_intermediate_tables(
    spark, monkeypatch
):
    plans = []
    original_materialize = ScratchSpace.materialize

    def materialize_spy(scratch, df, label):
        plans.extend([get_query_plan(df)] * (label == "hops"))
        return original_materialize(scratch, df, label)

    monkeypatch.setattr(ScratchSpace, "materialize", materialize_spy)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    edges_df = make_df(
        spark, [("a", "b", 1)], "source STRING, target STRING, weight BIGINT"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pagerank(make_df(spark, list("ab"), "node STRING"), edges_df)

    for plan in plans:
        shuffle_origins = re.findall(
            r"Exchange\nInput .*share.*\nArguments: .*\), (\w+)", plan
        )
        assert (
            set(shuffle_origins) == {"REPARTITION_BY_NUM"}
            and "InMemoryTableScan" in plan
        )
    remaining_labels = {
        path.name.rpartition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    }
    assert plans and remaining_labels == {"nodes", "hops", "steps"}


def test_pagerank_iteration_shuffle_is_bounded_with_many_shuffle_partitions(spark):
    num_nodes = 400
    num_cores = spark.sparkContext.defaultParallelism
    edges_df = spark.range(num_nodes * num_nodes).selectExpr(
        f"id DIV {num_nodes} AS id",
        "0L AS shard",
        f"id % {num_nodes} AS target",
        "0.001D AS share",
    )
    scratch = ScratchSpace(spark)
    hops_df = spark.range(num_nodes).selectExpr("id", "1L AS shards", "1D AS hop_0")
    edges_df = edges_df.union(hops_df.selectExpr("id", "0L", "id", "NULL"))
    with configured(spark, {"spark.sql.shuffle.partitions": str(8 * num_cores)}):
        transitions_df = _partition_transitions(scratch.materialize(edges_df, "moves"))
        num_shuffled_rows = count_shuffled_rows(
            spark, _propagate_hops(hops_df, transitions_df).collect
        )
    transitions_df.unpersist()
    scratch.free()
    assert num_shuffled_rows <= 4 * num_nodes * (num_cores + 1)


def test_navigation_rank_matches_exact_solution(spark, awkward_tables):
    lookups = run_reference_query("site_lookups", awkward_tables).to_pylist()
    visits = sorted(
        {(row["client"], row["event_time"], row["site"]) for row in lookups}
    )
    weights = Counter(
        (source, target)
        for (client, source_time, source), (
            next_client,
            target_time,
            target,
        ) in pairwise(visits)
        if client == next_client
        and source != target
        and (target_time - source_time).total_seconds() <= 300
    )
    expected = solve_exact_pagerank(sorted({site for *_, site in visits}), weights)

    ranked_rows = site_navigation_rank(spark, awkward_tables).collect()

    assert {row.site: row.score for row in ranked_rows} == pytest.approx(
        expected, rel=1e-8
    )
    assert len(ranked_rows) == len(expected)
    for row in ranked_rows:
        assert row.in_weight == sum(
            n for (_, target), n in weights.items() if target == row.site
        )
        assert row.out_weight == sum(
            n for (source, _), n in weights.items() if source == row.site
        )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    sets = {}
    for group in range(12):
        pool = rng.sample(range(300), rng.choice([4, 7, 15, 33, 70]))
        for variant in range(8):
            members = rng.sample(pool, rng.randint(len(pool) // 3, len(pool)))
            frequent_members = rng.sample("ABCDEFGHIJKL", rng.choice([1, 10, 12, 12]))
            sets[f"{group}-{variant}"] = {*frequent_members, *map(str, members)}
    sets["copy"] = sets["0-0"]
    memberships = [
        (owner, member) for owner, members in sets.items() for member in members
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(
            sorted(name for name in sets if len(sets[name]) >= 3), 2
        )
        if len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]

    pairs_df = find_similar_sets(
        make_df(spark, memberships, "owner STRING, member STRING"), threshold, 3
    )

    assert expected and collect_sorted_rows(pairs_df, "a", "b", "shared") == expected


def test_members_shared_by_all_sets_do_not_cause_join_explosion(spark):
    # Four of each set's seven members are in all sets. Joining on them would yield 450 million pairs.
    memberships_df = spark.range(7 * 30_000).selectExpr(
        "string(id DIV 7) AS owner",
        "string(if(id % 7 < 4 OR id < 14, id % 7, id)) AS member",
    )
    assert collect_sorted_rows(find_similar_sets(memberships_df, 0.5)) == [
        ("0", "1", 7, 1.0)
    ]


def test_frequent_members_yield_few_candidates_without_missing_pairs(
    spark, monkeypatch
):
    rng, candidate_dfs = random.Random(0), []
    frequent_member_sets = [frozenset(rng.sample(range(40), 4)) for _ in range(4000)]
    rows = [
        (str(n), str(member))
        for n, members in enumerate(frequent_member_sets)
        for member in (f"own{n}", *members)
    ]
    original_candidates = similarity._candidates
    monkeypatch.setattr(
        similarity,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[0],
    )

    num_pairs = find_similar_sets(
        make_df(spark, rows, "owner STRING, member STRING"), 0.5
    ).count()
    assert num_pairs == sum(
        n * (n - 1) // 2 for n in Counter(frequent_member_sets).values()
    )
    assert candidate_dfs[0].count() < 2 * len(frequent_member_sets)
