"""Vectorised tokenisation: texts share one UTF-8 buffer, and words are byte offsets into it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dnsrollup.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    ranges,
    run_offsets,
    segment_sums,
)

BLOCK_BYTES = 1 << 20

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``block_bytes`` to bound memory use. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = run_offsets(counts_to_offsets(sizes)[:-1] // block_bytes)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


@dataclass(frozen=True)
class TextBlock:
    """Concatenated texts, each terminated by a newline. Null texts are treated as empty."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        return cls(b"\n".join([*parts, b""]), counts_to_offsets(sizes + 1))

    def lower(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return TextBlock(self.data.lower(), self.offsets)

    def marks(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def words(self, byte_table: bytes) -> Words:
        """Tokenise into maximal runs of bytes in a ``byte_class``, which must exclude newline."""
        edges = np.flatnonzero(np.diff(self.marks(byte_table), prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Ordered word spans. Text ``i`` contains the words at indices ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Map word indices to the indices of the texts that contain them."""
        return np.searchsorted(self.offsets, indices, "right") - 1

    def spellings(self, indices: np.ndarray | None = None) -> pa.LargeBinaryArray:
        """Return the bytes of the words at ``indices``, or of all words by default."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in 8-byte chunks."""
        chunk_view = np.ndarray(len(self.data), "<u8", self.data + bytes(7), strides=1)
        sizes = self.ends - self.starts
        hashes = mix64(chunk_view[self.starts] & _LOW_BYTES[sizes.clip(max=8)])
        hashes += sizes.view(np.uint64) * GOLDEN_RATIO_64

        long_words = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_extra_chunks)
        byte_offsets = 8 * ranges(1, n_extra_chunks)
        chunk_sizes = (sizes[word_indices] - byte_offsets).clip(max=8)
        chunks = (
            chunk_view[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTES[chunk_sizes]
        )
        chunk_hashes = mix64(chunks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_words] += segment_sums(
            chunk_hashes, counts_to_offsets(n_extra_chunks), np.uint64
        )
        return hashes


def window_hashes(
    word_hashes: np.ndarray, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width from 1 to ``max_width`` with the hashes of the n-grams starting at each word.

    Windows cross text boundaries. The yielded array is overwritten in place for the next width.
    """
    rolling_hashes = np.zeros(len(word_hashes), np.uint64)
    for width in range(1, max_width + 1):
        incoming_hashes = word_hashes[width - 1 :]
        rolling_hashes[: len(incoming_hashes)] += incoming_hashes
        rolling_hashes *= GOLDEN_RATIO_64
        yield width, rolling_hashes
