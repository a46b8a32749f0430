"""T-occurrence search over the posting lists of one block of shingle sets.

A set shares T shingles with a query if it appears in T of the query's lists. DivideSkip separates
out the longest lists, merges the short ones with a heap while skipping sets that cannot reach the
threshold, and probes the long lists for the remaining candidates by binary search. See Li, Lu and
Lu, "Efficient merging and filtering algorithms for approximate string searches", ICDE 2008.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from dnsrollup.llm.arrays import (
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    segment_sums,
)
from dnsrollup.llm.jaccard.shingles import Similarity

# The paper's coefficient for the cost of a probe relative to a merge step.
_MU = 0.0085


class InvertedIndex:
    """Maps each shingle that occurs in multiple sets to the sorted indices of those sets.

    Identical posting lists are stored once, weighted by their number of shingles. Near-duplicates
    therefore have few distinct lists regardless of document length. Lists are indexed in order of
    increasing length.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        order = np.argsort(shingles, kind="stable")
        set_idx = offsets_to_parent_indices(offsets)[order]
        runs = run_offsets(shingles[order])
        signatures = segment_sums(
            mix64(set_idx.view(np.uint64) + np.uint64(1)), runs, np.uint64
        )
        _, run_idx, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )
        lengths = np.diff(runs)[run_idx]
        shared_lists = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 1) :
        ]

        self._n_sets = len(offsets) - 1
        self._weights = weights[shared_lists]
        self._offsets = counts_to_offsets(lengths[shared_lists])
        entries = set_idx[ranges(runs[run_idx[shared_lists]], lengths[shared_lists])]
        list_idx = offsets_to_parent_indices(self._offsets)
        self._entries = memoryview(entries)
        self._probe_keys = list_idx * self._n_sets + entries
        self._lists_by_set = list_idx[np.argsort(entries, kind="stable")]
        self._set_offsets = counts_to_offsets(
            np.bincount(entries, minlength=self._n_sets)
        )

    def search(
        self, query: int, candidates: np.ndarray, min_overlaps: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set index, overlap)`` for each candidate that reaches its minimum overlap.

        ``candidates`` must be sorted in ascending order.
        """
        list_idx = self._lists_by_set[
            self._set_offsets[query] : self._set_offsets[query + 1]
        ]
        weights = self._weights[list_idx]
        threshold = int(min_overlaps.min())
        if weights.sum() < threshold:
            return
        starts = self._offsets[list_idx]
        stops = self._offsets[list_idx + 1]
        max_long_total = min(
            threshold / (_MU * math.log2(stops[-1] - starts[-1]) + 1), threshold - 1
        )
        n_short = np.count_nonzero(np.cumsum(weights[::-1]) > max_long_total)
        long_keys = list_idx[n_short:] * self._n_sets
        long_weights = weights[n_short:]
        long_total = int(long_weights.sum())

        bounds = zip(starts[:n_short].tolist(), stops[:n_short].tolist())
        short_lists = [self._entries[start:stop] for start, stop in bounds]
        min_overlap_by_set = dict(zip(candidates.tolist(), min_overlaps.tolist()))
        merged = merge_skip(
            short_lists,
            weights[:n_short].tolist(),
            threshold - long_total,
            list(min_overlap_by_set),
        )
        for candidate, overlap in merged:
            if overlap + long_total >= min_overlap_by_set[candidate]:
                overlap += int(long_weights[self._probe(long_keys + candidate)].sum())
                if overlap >= min_overlap_by_set[candidate]:
                    yield candidate, overlap

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        return (
            self._probe_keys.take(np.searchsorted(self._probe_keys, keys), mode="clip")
            == keys
        )


def merge_skip(
    lists: Sequence[Sequence[int]],
    weights: Sequence[int],
    threshold: int,
    candidates: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield ``(candidate, weight)`` for candidates whose total list weight reaches ``threshold``.

    Each list and ``candidates`` must be sorted in ascending order. Lists at the top of the heap
    whose combined weight is below the threshold cannot produce a result before the next heap
    value, so they skip ahead to it by binary search.
    """
    heap: list[tuple[int, int, int]] = []
    to_advance = [(0, list_idx, 0) for list_idx in range(len(lists))]
    lower_bound = 0
    while (candidate_idx := bisect_left(candidates, lower_bound)) < len(candidates):
        target = candidates[candidate_idx]
        while heap and heap[0][0] < target:
            to_advance.append(heapq.heappop(heap))
        for _, list_idx, position in to_advance:
            position = bisect_left(lists[list_idx], target, position)
            if position < len(lists[list_idx]):
                heapq.heappush(heap, (lists[list_idx][position], list_idx, position))

        to_advance, weight = [], 0
        while heap and (
            heap[0][0] == target or weight + weights[heap[0][1]] < threshold
        ):
            to_advance.append(heapq.heappop(heap))
            weight += weights[to_advance[-1][1]]
        if weight >= threshold:
            yield target, weight
            lower_bound = target + 1
        elif heap:
            lower_bound = heap[0][0]
        else:
            return


class SetBlock:
    """A block of non-empty shingle sets to search for similar pairs."""

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, similarity: Similarity
    ) -> None:
        self._shingles = shingles
        self._offsets = offsets
        self._similarity = similarity
        self.sizes = np.diff(offsets)

        # Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound
        # on the size of their sets' symmetric difference.
        width = math.ceil(self.sizes.mean() / 8)
        bit_idx = (shingles % np.uint64(64 * width)).view(np.int64)
        bitmaps = np.zeros(len(self.sizes) * width, np.int64)
        np.bitwise_xor.at(
            bitmaps,
            offsets_to_parent_indices(offsets) * width + (bit_idx >> 6),
            1 << (bit_idx & 63),
        )
        self._bitmaps = bitmaps.view(np.uint64).reshape(-1, width)

    def links(self, query: int, candidates: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ``(set index, overlap)`` for each candidate that is similar to the query.

        ``candidates`` must be sorted in ascending order.
        """
        return self._search(query, self._possible(query, candidates))

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Merge the component labels of similar sets, skipping pairs that already share a label."""
        labels = labels.copy()
        for query in range(1, len(labels)):
            candidates = self._possible(
                query, np.flatnonzero(labels[:query] != labels[query])
            )
            while match := next(self._search(query, candidates), None):
                match_idx = match[0]
                labels[labels == labels[query]] = labels[match_idx]
                candidates = candidates[
                    (candidates > match_idx) & (labels[candidates] != labels[match_idx])
                ]
        return labels

    def _possible(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the size and bitmap filters."""
        size_sums = self.sizes[candidates] + self.sizes[query]
        min_diff = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[query]
        ).sum(1, np.int64)
        min_diff = np.maximum(min_diff, abs(self.sizes[candidates] - self.sizes[query]))
        return candidates[
            size_sums - min_diff >= 2 * self._similarity.required_overlap(size_sums)
        ]

    def _search(self, query: int, candidates: np.ndarray) -> Iterator[tuple[int, int]]:
        if len(candidates):
            min_overlaps = self._similarity.required_overlap(
                self.sizes[candidates] + self.sizes[query]
            )
            yield from self._lists.search(query, candidates, min_overlaps)

    @cached_property
    def _lists(self) -> InvertedIndex:
        return InvertedIndex(self._shingles, self._offsets)
