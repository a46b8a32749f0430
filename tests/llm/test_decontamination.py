"""Test decontamination against a brute-force n-gram search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from dnsrollup.llm import jobs, statements
from dnsrollup.llm.decontamination import (
    BROADCAST_TEXT_BYTES,
    WindowIndex,
    cut_hit_spans,
    drop_contaminated,
    find_contamination,
)
from dnsrollup.llm.words import LETTER_OR_DIGIT, TextBlock, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_text_df,
    run_reference_query,
    words,
)
from tests.support.compare import assert_tables_equal
from tests.support.plans import get_query_plan


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, items):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        n = min(13, len(item_words))
        ngrams = [
            item_words[start : start + n]
            for start in range(len(item_words) - n + 1)
            if item_words
        ]
        for start in range(len(doc_words)):
            if doc_words[start : start + n] in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(doc_words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_TEXT_BYTES, 400])
def test_hits_match_brute_force_search(spark, broadcast_bytes):
    rng = random.Random(1)
    long_item = words(rng, 30)
    short_item = words(rng, 13)
    null_id_item = words(rng, 14)
    items = [
        (2, long_item),
        (10, long_item[5:25]),
        (10, long_item[5:25]),
        (3, short_item),
        (None, null_id_item),
    ]
    items = [(item_id, " ".join(item_words)) for item_id, item_words in items]
    items += [(4, "École, ÉCOLE!"), (5, "ONE"), (6, None), (7, "?!")]
    excerpts = [
        long_item,
        long_item[:13],
        long_item[:12],
        long_item[12:],
        short_item * 2,
        short_item[:6],
        short_item[6:],
        null_id_item,
    ]
    texts = [
        ", ".join(words(rng, n) + excerpt).upper()
        for excerpt in excerpts
        for n in (0, 247, 248)
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(words(rng, 30_000) + long_item)]

    docs = make_text_df(spark, enumerate(texts))
    benchmark = make_text_df(spark, items, "item_id")
    result = find_contamination(docs, benchmark, broadcast_text_bytes=broadcast_bytes)
    rows = (
        result.sort("doc_id")
        .select("n_words", "n_hit", "item_ids", "contaminated")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        brute_force_contamination(text, items) for text in texts
    ]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.zeros(len(words), np.uint64))
    index = WindowIndex(
        pa.table({"item_id": ["1", "2"], "text": ["red fox", "old owl"]}), 13
    )
    doc_words = TextBlock.of(pa.array(["a red owl", "an old owl"])).words(
        LETTER_OR_DIGIT
    )

    match_starts, _, window_ids = index.occurrences(doc_words)
    assert index.items_by_text(doc_words.text_of(match_starts), window_ids) == {
        1: {"2"}
    }


def test_removes_hit_spans_or_contaminated_documents(spark):
    texts = [
        "Vor é: the Red, fox; then red fox",
        "red fox",
        "a fox",
        None,
        "so " * 50 + "red fox.",
    ]
    result = find_contamination(
        make_text_df(spark, enumerate(texts)),
        make_text_df(spark, [(1, "red fox")], "item_id"),
    ).sort("doc_id")

    expected_texts = ["Vor é: the ; then ", "", "a fox", None, "so " * 50 + "."]
    assert [row.text for row in cut_hit_spans(result).collect()] == expected_texts
    assert [row.text for row in drop_contaminated(result).collect()] == texts[2:]


def test_handles_duplicate_rows_and_column_name_collisions_without_shuffle(spark):
    docs = make_text_df(spark, [(None, "a b"), (None, "a b")])
    docs = docs.selectExpr("*", "'x' AS n_hit", "1 AS hit_spans", "2 AS `odd.name`")
    result = find_contamination(
        docs, make_text_df(spark, [(1, "b")], "item_id")
    ).filter("contaminated")

    assert [(row.n_hit, row["odd.name"]) for row in result.collect()] == [
        (1, 2),
        (1, 2),
    ]
    assert "Exchange" not in get_query_plan(result)
    assert len(re.findall(r"\) ArrowEvalPython", get_query_plan(result))) == 1


def test_empty_benchmark_produces_no_hits(spark):
    row = find_contamination(
        make_text_df(spark, [(1, "a b")]), make_text_df(spark, [], "item_id")
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_job_matches_reference_query(spark, small_tables):
    result = jobs.benchmark_contamination(spark, small_tables).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_tables_equal(
        result, run_reference_query(statements.BENCHMARK_CONTAMINATION, small_tables)
    )


def test_handles_long_text_repeating_an_ngram_shared_by_many_items(spark):
    docs = make_text_df(spark, [(1, "é asked often, " * 200_000)]).selectExpr(
        "*", "1 bytes", "2 i"
    )
    benchmark = make_text_df(
        spark, [(item_id, "asked often") for item_id in range(5000)], "item_id"
    )
    row = cut_hit_spans(find_contamination(docs, benchmark)).first()

    assert (row.n_hit, len(row.hit_spans), len(row.item_ids)) == (
        400_000,
        200_000,
        5000,
    )
    assert row.text == "é , " * 200_000
