"""Tests for word splitting, hashing and token IDs against plain Python and the tokenizer library."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dnsrollup.llm.arrays import HashSet, mix64
from dnsrollup.llm.jobs import load_encoder
from dnsrollup.llm.tokenizer import Encoder, WordEncoder
from dnsrollup.llm.words import NOT_SPACE, TextBlock, block_slices
from tests.llm.corpus import EDGE_CASE_TEXTS

EDGE_CASE_TEXT_STRATEGY = st.text(
    "aAbÉéßÿİ\u0301\u030a\u00a0\x00\x1c \t\n.,!'s1<|>", max_size=40
)
TEXT_LIST_STRATEGY = st.lists(
    st.none() | EDGE_CASE_TEXT_STRATEGY | st.text(max_size=30), max_size=8
)


@given(TEXT_LIST_STRATEGY)
def test_words_match_regex_and_hash_without_collisions(texts):
    words = TextBlock.of(pa.array(texts, pa.string())).words(NOT_SPACE)
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()) for text in texts
    ]
    actual = words.spellings().to_pylist()

    assert actual == sum(expected, [])
    assert words.counts().tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    hashes = TextBlock.of(pa.array(variants)).words(NOT_SPACE).hashes()
    assert len(set(hashes.tolist())) == 100


def test_blocks_cover_all_rows_without_splitting_long_texts():
    texts = pa.array(["abc", None, "x" * 25, "", "defg", "hijkl"])
    assert [
        texts[block_slice].to_pylist() for block_slice in block_slices(texts, 10)
    ] == [
        ["abc", None, "x" * 25],
        ["", "defg"],
        ["hijkl"],
    ]


@pytest.mark.parametrize("members", [0, 1, 500])
def test_hash_set_finds_only_members(members):
    hashes = mix64(np.arange(1, 100_000, dtype=np.uint64))
    hash_set = HashSet(np.sort(hashes[:members]))
    query_indices, member_indices = hash_set.find(hashes)
    assert query_indices.tolist() == list(range(members))
    assert (hash_set.hashes[member_indices] == hashes[:members]).all()


def test_cached_word_encoding_matches_full_text_tokenization(library_ids):
    encoder = load_encoder()

    @settings(max_examples=300, deadline=None)
    @given(TEXT_LIST_STRATEGY | st.just(EDGE_CASE_TEXTS[:-1]))
    def assert_matches_library(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        ids_per_text = [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ]
        assert ids_per_text == list(map(library_ids, texts))

    assert_matches_library()


def test_vocabulary_that_encodes_whitespace_requires_plain_encoder():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="within words"):
        WordEncoder(path)

    ids, offsets = Encoder(path).encode(pa.array([None, "two  words\n"]))
    assert ids.tolist() == Tokenizer.from_file(path).encode("two  words\n").ids
    assert offsets.tolist() == [0, 0, len(ids)]
