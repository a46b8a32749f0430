"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dnsrollup.llm import jobs, statements
from dnsrollup.llm.arrays import mix64, counts_to_offsets
from dnsrollup.llm.jaccard.divide_skip import InvertedIndex, SetBlock, merge_skip
from dnsrollup.llm.jaccard.join import BlockSize, JaccardJoin
from dnsrollup.llm.jaccard.shingles import Similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_text_df,
    run_reference_query,
    words,
)
from tests.support.compare import assert_tables_equal

TINY_BLOCKS = {
    "first_blocks": BlockSize(4, 10_000),
    "paired_blocks": BlockSize(7, 10_000),
}


def shingles(text, width=5):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_links(rows, similarity):
    shingle_sets = [(doc_id, shingles(text, similarity.words)) for doc_id, text in rows]
    return {
        (min(a, b), max(a, b)): len(left & right)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    }


def brute_force_components(rows, similarity=Similarity()):
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in brute_force_links(rows, similarity):
        low, high = sorted((labels[a], labels[b]))
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return sorted(
        (i, len(shingles(text, similarity.words)), labels[i]) for i, text in rows
    )


def components(spark, rows, join=JaccardJoin()):
    return [
        tuple(row[:3]) for row in join.components(make_text_df(spark, rows)).collect()
    ]


def generate_near_duplicates(seed):
    """Generate edited copies, a chain of overlapping texts, shared passages and edge cases."""
    rng = random.Random(seed)

    def apply_edits(base, n_edits):
        copy = list(base)
        for _ in range(n_edits):
            index = rng.randrange(len(copy))
            copy[index : index + rng.randint(0, 2)] = words(rng, rng.randint(0, 1))
        return copy

    passage = words(rng, 60)
    chain = words(rng, 200)
    cluster_base = words(rng, 90)
    texts = [apply_edits(cluster_base, rng.randint(1, 4)) for _ in range(70)]
    texts += [chain[start : start + 80] for start in range(0, 120, 8)]
    texts += [passage + words(rng, rng.randint(0, 30)) for _ in range(40)]
    for base in (words(rng, rng.randint(8, 120)) for _ in range(30)):
        texts += [
            apply_edits(base, rng.randint(0, 3)) for _ in range(rng.randint(1, 4))
        ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@given(
    st.lists(st.tuples(st.sets(st.integers(0, 15)), st.integers(1, 4)), max_size=8),
    st.integers(1, 12),
    st.sets(st.integers(0, 15)),
)
def test_merge_skip_matches_brute_force_counts(weighted_sets, threshold, candidates):
    counts = Counter(
        value for members, weight in weighted_sets for value in [*members] * weight
    )
    lists = [sorted(members) for members, _ in weighted_sets]
    weights = [w for _, w in weighted_sets]
    expected = [
        (value, counts[value])
        for value in sorted(candidates)
        if counts[value] >= threshold
    ]
    assert list(merge_skip(lists, weights, threshold, sorted(candidates))) == expected


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(1, 14), min_size=1), min_size=1, max_size=12),
    st.sampled_from([30, 75, 100]),
)
def test_divide_skip_finds_every_link_with_its_overlap(sets, percent):
    hashes = mix64(
        np.array([member for members in sets for member in members], np.uint64)
    )
    block = SetBlock(
        hashes, counts_to_offsets(list(map(len, sets))), Similarity(percent=percent)
    )
    for query, query_set in enumerate(sets):
        assert list(block.links(query, np.arange(query))) == [
            (candidate, len(query_set & candidate_set))
            for candidate, candidate_set in enumerate(sets[:query])
            if 100 * len(query_set & candidate_set)
            >= percent * len(query_set | candidate_set)
        ]


def test_near_duplicate_cluster_needs_one_search_per_member(monkeypatch):
    calls, search = [], InvertedIndex.search
    monkeypatch.setattr(
        InvertedIndex, "search", lambda *args: calls.append(args) or search(*args)
    )
    sets = [[*range(1, 100), 1000 + i] for i in range(500)]
    block = SetBlock(
        mix64(np.array(sets, np.uint64).ravel()),
        counts_to_offsets([100] * 500),
        Similarity(),
    )

    assert len(set(block.connect(np.arange(500)))) == 1
    assert len(calls) == 499


@pytest.mark.parametrize(
    "seed, join",
    [
        (1, JaccardJoin()),
        (2, JaccardJoin(**TINY_BLOCKS)),
        (3, JaccardJoin(Similarity(words=3, percent=85), **TINY_BLOCKS)),
    ],
)
def test_components_match_brute_force(spark, seed, join):
    rows = generate_near_duplicates(seed)
    assert sorted(components(spark, rows, join)) == brute_force_components(
        rows, join.similarity
    )


def test_pairs_and_equivalence_classes_cover_all_links(spark):
    rows = generate_near_duplicates(4)
    links, classes = JaccardJoin(**TINY_BLOCKS).pairs(make_text_df(spark, rows))
    class_by_doc = {row.doc_id: row.class_id for row in classes.collect()}
    expected = {
        (*sorted((class_by_doc[a], class_by_doc[b])), overlap)
        for (a, b), overlap in brute_force_links(rows, Similarity()).items()
        if class_by_doc[a] != class_by_doc[b]
    }
    assert sorted(tuple(row[:3]) for row in links.collect()) == sorted(expected)
    assert all(
        shingles(dict(rows)[class_by_doc[i]]) == shingles(text) for i, text in rows
    )


def test_handles_threshold_boundary_null_ids_duplicate_ids_and_long_texts(spark):
    def make_text(start, stop):
        return " ".join(f"w{number}" for number in range(start, stop))

    rows = [
        *[(1, make_text(0, 7)), (2, make_text(0, 8))],
        *[(3, make_text(100, 178)), (4, make_text(100, 204))],
        *[(None, make_text(0, 7)), (None, None)],
        *[(5, make_text(300, 320)), (5, make_text(300, 320))],
        *[(6, "left"), (7, "right"), (8, "left"), (8, "right"), (8, None)],
        *[
            (9, make_text(1000, 201_000)),
            (10, make_text(1000, 151_003)),
            (11, make_text(1000, 100_000)),
        ],
    ]
    assert Counter(components(spark, rows)) == Counter(
        [
            *[(1, 3, 1), (2, 4, 1)],
            *[(3, 74, 3), (4, 100, 4)],
            *[(None, 3, None), (None, 0, None)],
            *[(5, 16, 5), (5, 16, 5)],
            *[(6, 1, 6), (7, 1, 6), (8, 1, 6), (8, 1, 6), (8, 0, 6)],
            *[(9, 199_996, 9), (10, 149_999, 9), (11, 98_996, 11)],
        ]
    )


def test_keep_one_per_group_deduplicates_and_preserves_columns(spark):
    docs = make_text_df(
        spark, [(3, "a b"), (1, "A  b"), (2, None), (4, None), (None, "a b")]
    )
    docs = docs.selectExpr("*", "7 AS component_id", "8 AS spare_id", "9 AS n_shingles")
    deduped = JaccardJoin().keep_one_per_group(docs)
    assert deduped.columns == docs.columns
    assert Counter(deduped.collect()) == Counter(
        docs.filter("doc_id IS DISTINCT FROM 3").collect()
    )


def test_job_matches_reference_query(spark, medium_tables):
    result = jobs.near_duplicate_groups(spark, medium_tables).toArrow()
    assert_tables_equal(
        result, run_reference_query(statements.NEAR_DUPLICATE_GROUPS, medium_tables)
    )
