"""Tests for top-k inner product search against a brute-force all-pairs reference."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dnsrollup.llm import jobs, statements
from dnsrollup.llm.top_k import ColumnarBlock, quantize, top_k_inner_products
from tests.llm.corpus import run_reference_query
from tests.support.compare import assert_tables_equal


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    results = []
    for query_id, query in dict(vectors).items():
        if query_id % 5 == 0:
            scored = [
                (-sum(map(int.__mul__, query, v)), i)
                for i, v in vectors
                if i != query_id
            ]
            results += [
                (query_id, rank, i, -s)
                for rank, (s, i) in enumerate(sorted(scored)[:k], 1)
            ]
    return sorted(results)


def search(spark, rows, k, **options):
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    vectors = quantize(
        df.selectExpr("*", "1 AS vector", "2 AS score", "3 AS tile"), 256
    )
    result = top_k_inner_products(
        vectors.filter("vec_id % 5 = 0"), vectors, k, **options
    )
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("block_rows", [16, 1000])
def test_top_k_matches_brute_force(spark, block_rows):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(40)]) for i in range(-20, 100)]
    rows += [(i, rows[0][1]) for i in range(200, 240)] + [rows[20], rows[21]]
    rows += [(300, []), (305, [0.0] * 40), (310, [-0.001, 9.0]), (315, [1.0] * 50)]
    rows += [(400, [4e6, 0.004]), (401, [4e6, 0.004]), (402, [4e6, 0.008])]
    invalid_rows = [
        (500, None),
        (505, [1.0, None]),
        (510, [math.nan]),
        (515, [-math.inf]),
    ]
    invalid_rows += [(None, [5.0]), (520, [1e30])]

    assert search(
        spark, rows + invalid_rows, 5, block_rows=block_rows
    ) == brute_force_top_k(rows, 5)


def test_fewer_candidates_than_k(spark):
    assert search(spark, [(0, [1.0]), (1, [-1.0])], 5) == [(0, 1, 1, -65536)]
    assert search(spark, [(0, [1.0])], 5) == []


def test_bounds_prune_most_dimensions_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-100, 100, (50, 128))
    vectors = np.repeat(centroids, 40, axis=0) + rng.integers(-5, 5, (2000, 128))
    block = ColumnarBlock(np.arange(2000), vectors.T, k=5)

    _, _, scores = block.search(np.array([-1]), vectors[:1].T)
    assert scores.tolist() == sorted(vectors @ vectors[0], reverse=True)[:5]
    assert block.products < vectors.size / 3


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 400),
    st.integers(0, 70),
    st.integers(1, 7),
    st.sampled_from([(1, float), (100, float), (2**26, np.int64)]),
)
def test_block_search_is_exact_for_ties_clusters_and_large_scores(
    n_rows, n_dims, k, value_spec
):
    (spread, dtype), rng = value_spec, np.random.default_rng([n_rows, n_dims])
    centroids = rng.integers(-spread, spread + 1, (n_rows // 10 + 1, n_dims))
    vectors = rng.choice(centroids, n_rows) + rng.integers(0, 2, (n_rows, n_dims))
    ids = rng.permutation(n_rows)
    actual = ColumnarBlock(ids, vectors.T.astype(dtype), k).search(
        ids[:9], vectors[:9].T.astype(dtype)
    )

    expected = []
    for query_id, query in zip(ids[:9], vectors):
        ranked = sorted(
            (-score, i) for score, i in zip(vectors @ query, ids) if i != query_id
        )
        expected += [[query_id, i, -neg_score] for neg_score, i in ranked[:k]]
    assert actual.T.tolist() == expected


def test_job_matches_reference_query(spark, medium_tables):
    result = jobs.nearest_vectors(spark, medium_tables).toArrow()
    assert_tables_equal(
        result, run_reference_query(statements.NEAREST_VECTORS, medium_tables)
    )
