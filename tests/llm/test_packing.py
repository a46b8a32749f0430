"""Tests for sequence packing: best-fit placement against a linear scan, and token ID round trips."""

import math
import random
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dnsrollup.llm import jobs
from dnsrollup.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_best_fit,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text_df, generate_prose


def encode_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def split_into_chunks(ids, capacity):
    starts = range(0, len(ids), capacity)
    return [
        (start // capacity, start, ids[start : start + capacity]) for start in starts
    ]


@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([16, 17, 31]))
def test_places_each_piece_in_best_fit_sequence(lengths, capacity):
    packer, remaining = BestFitPacker(capacity), []
    for length in sorted(lengths, reverse=True):
        if all(space < length for space in remaining):
            remaining.append(capacity)
        sequence, offset = packer.place(length)
        assert (
            capacity - offset
            == remaining[sequence]
            == min(r for r in remaining if r >= length)
        )
        remaining[sequence] -= length


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        BestFitPacker(8).place(9)


@pytest.mark.parametrize("shard_pieces", [100, 10_000])
def test_sequences_contain_each_token_exactly_once(
    spark, encoder, library_ids, shard_pieces
):
    rng = random.Random(1)
    texts = (
        [generate_prose(rng, rng.randint(1, 9)) for _ in range(150)]
        + ["a " * 63, "a " * 64]
        + EDGE_CASE_TEXTS
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs = make_text_df(spark, rows).selectExpr("*", "1 AS pieces", "2 AS length")
    pieces = tokenize_and_split(docs, encoder, end_id=1, capacity=64).selectExpr(
        "'x' AS offset", "*"
    )
    packed = pack_best_fit(pieces, capacity=64, shard_pieces=shard_pieces)
    actual = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}

    assert Counter(
        (r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in actual
    ) == Counter(
        (doc_id, piece, start, len(ids), encode_token_ids(ids))
        for doc_id, text in rows
        for piece, start, ids in split_into_chunks([*library_ids(text), 1], 64)
    )
    for row in actual:
        assert (
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
            == row.ids
        )
    assert all(len(row.ids) == 4 * row.length <= 4 * 64 for row in sequences.values())
    min_sequences = math.ceil(sum(row.length for row in actual) / 64)
    assert len(sequences) <= 1.02 * min_sequences + math.ceil(
        len(actual) / shard_pieces
    )


def test_job_returns_token_id_checksums(spark, small_tables, library_ids):
    docs = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    result = jobs.packed_pieces(spark, small_tables)

    assert (
        result.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert sorted(tuple(row[:5]) for row in result.collect()) == sorted(
        (doc["doc_id"], piece, start, len(ids), zlib.crc32(encode_token_ids(ids)))
        for doc in docs
        for piece, start, ids in split_into_chunks([*library_ids(doc["text"]), 1], 4096)
    )
