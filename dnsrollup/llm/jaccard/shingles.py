"""Word shingling and the Jaccard similarity threshold for matching shingle sets."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from dnsrollup.llm.arrays import (
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
)
from dnsrollup.llm.words import NOT_SPACE, TextBlock, window_hashes


@dataclass(frozen=True)
class Similarity:
    """Match criteria: the shingle size in ``words`` and the minimum Jaccard ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and a percentage from 1 to 100"
            )

    def required_overlap(self, sum_of_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles two sets must share to meet the threshold."""
        return -(-self.percent * sum_of_sizes // (100 + self.percent))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_size`` words produces one shingle, and a text without words produces none.
    """
    words = TextBlock.of(texts).lower().words(NOT_SPACE)
    n_words = words.counts()
    first_word = words.offsets[:-1]
    n_windows = np.where(
        n_words < shingle_size, n_words > 0, n_words - shingle_size + 1
    )
    offsets = counts_to_offsets(n_windows)

    hashes = np.empty(offsets[-1], np.uint64)
    for window_size, rolling_hashes in window_hashes(words.hashes(), shingle_size):
        text_indices = np.flatnonzero(n_words.clip(max=shingle_size) == window_size)
        if len(text_indices):
            counts = n_windows[text_indices]
            selected_hashes = rolling_hashes[ranges(first_word[text_indices], counts)]
            hashes[ranges(offsets[text_indices], counts)] = mix64(selected_hashes)

    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_indices = run_offsets(hashes, offsets_to_parent_indices(offsets))[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
