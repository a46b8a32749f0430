"""Tests for the token length histogram against token counts from the tokenizer library."""

import math
import random
from fractions import Fraction

import pytest

from dnsrollup.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text_df, generate_prose


@pytest.fixture(scope="module")
def measured(spark, encoder, library_ids):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, size) for size in [*range(1, 30), 300, 2000]
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), *enumerate(texts[:9]), (None, "no id")]
    docs = make_text_df(spark, rows).selectExpr("*", "-1 AS n_tokens", "'x' AS length")
    return length_histogram(docs, encoder), sorted(
        len(library_ids(text)) for _, text in rows
    )


def test_histogram_and_suffix_sums_match_reference(measured):
    histogram, lengths = measured
    rows = histogram.sort("length").collect()
    assert [row.length for row in rows for _ in range(row.n_docs)] == lengths
    for row in rows:
        lengths_above = [length for length in lengths if length > row.length]
        assert (row.docs_above, row.tokens_above) == (
            len(lengths_above),
            sum(lengths_above),
        )
        assert row.next_length == min(lengths_above, default=None)
        assert (row.total_docs, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.truncated_tokens == sum(
            min(length, row.length) for length in lengths
        )


def test_truncated_totals_for_arbitrary_context_limits(measured):
    histogram, lengths = measured
    limits = [*range(200), 4095, 4096, 10**10]
    assert sorted(map(tuple, truncated_totals(histogram, limits).collect())) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]


def test_limit_below_min_length_truncates_all_documents(spark, encoder):
    histogram = length_histogram(
        make_text_df(spark, [(1, "a b c"), (2, "a b c d")]), encoder
    )
    assert list(map(tuple, truncated_totals(histogram, [2]).collect())) == [(2, 2, 4)]


def test_quantiles_use_nearest_rank(measured):
    histogram, lengths = measured
    quantiles = [0, 0.01, 0.14, 0.5, 0.56, 0.99, 1]
    ranks = [max(math.ceil(Fraction(str(q)) * len(lengths)), 1) for q in quantiles]
    expected = [(q, lengths[rank - 1]) for q, rank in zip(quantiles, ranks)]
    assert (
        sorted(map(tuple, length_quantiles(histogram, quantiles).collect())) == expected
    )
