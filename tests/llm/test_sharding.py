"""Tests for sharding against a recursive reference implementation of extendible hashing."""

import random
from collections import Counter

import pytest

from dnsrollup.llm.sharding import (
    HASH_BITS,
    KEYS,
    assign_shards,
    row_hash,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text_df
from tests.support.plans import get_query_plan


def split(rows, limit, depth=0):
    """Map ``(address, bytes)`` rows to ``(address, shard_id, depth, shard_bytes, shard_rows)``."""
    size = sum(n_bytes for _, n_bytes in rows)
    if size <= limit or len({address for address, _ in rows}) == 1:
        return [
            (address, address >> HASH_BITS - depth, depth, size, len(rows))
            for address, _ in rows
        ]
    buckets = (
        [row for row in rows if row[0] >> HASH_BITS - depth - 1 & 1 == bit]
        for bit in (0, 1)
    )
    return [
        assignment
        for bucket in buckets
        for assignment in split(bucket, limit, depth + 1)
    ]


def make_corpus(count):
    rng = random.Random(1)
    return [(doc_id, "é" * rng.choice([5, 20, 100, 450])) for doc_id in range(count)]


@pytest.mark.parametrize("limit", [1000, 20_000, 10**9])
def test_splits_only_oversized_buckets(spark, limit):
    rows = (
        make_corpus(400)
        + [(None, text) for text in EDGE_CASE_TEXTS]
        + [(7, "again " * 50)] * 5
    )
    docs = make_text_df(spark, rows).withColumn("address", row_hash(KEYS))
    row_sizes = [
        (row.address, len((row.text or "").encode())) for row in docs.collect()
    ]
    sharded = assign_shards(docs.selectExpr("*", "'x' AS depth", "1 AS bytes"), limit)
    actual = sharded.collect()

    assignments = [
        (r.address, r.shard_id, r.depth, r.shard_bytes, r.shard_rows) for r in actual
    ]
    assert Counter(assignments) == Counter(split(row_sizes, limit))
    assert all(
        row.oversized == (row.shard_bytes > limit) and row.bytes == 1 for row in actual
    )
    assert not any(
        node in get_query_plan(sharded)
        for node in ("Python", "NestedLoop", "Cartesian")
    )


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        {
            row.doc_id: row
            for row in assign_shards(
                make_text_df(spark, make_corpus(count)), 5000
            ).collect()
        }
        for count in (300, 330)
    )
    for doc_id, old in before.items():
        assert after[doc_id].shard_id >> after[doc_id].depth - old.depth == old.shard_id
    assert (
        sum(after[doc_id].shard_id == old.shard_id for doc_id, old in before.items())
        > 150
    )


def test_write_shards_round_trip(spark, tmp_path):
    sharded = assign_shards(make_text_df(spark, make_corpus(100)), 8000)
    write_shards(sharded, str(tmp_path / "shards"))

    files = list(tmp_path.glob("shards/shard_id=*/*.parquet"))
    assert len(files) == sharded.select("shard_id").distinct().count() > 1
    reloaded = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
    assert sorted(map(tuple, reloaded.collect())) == make_corpus(100)
