"""Detection and removal of benchmark contamination in training documents.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A *window* is
a word 13-gram from a benchmark item, or the whole item if it is shorter. The windows are
broadcast as a hash set, each document is scanned within its partition, and each hash match is
verified word by word. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.llm.arrays import (
    HashSet,
    list_array,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    struct_array,
)
from dnsrollup.llm.frames import broadcast_with_code, with_arrow_columns
from dnsrollup.llm.words import LETTER_OR_DIGIT, TextBlock, Words, window_hashes
from dnsrollup.plans.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BROADCAST_TEXT_BYTES = 8 << 20

_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate each ``text`` with its overlap with the benchmark (``item_id`` and ``text`` rows).

    ``n_words`` counts all words and ``n_hit`` counts those covered by a matching window.
    ``hit_spans`` holds the runs of matched words as end-exclusive UTF-8 byte offsets.
    ``item_ids`` lists the items with matching windows, as sorted strings. A document is
    ``contaminated`` if it has matches covering at least ``contaminated_percent`` of its words.

    A benchmark with more than ``broadcast_text_bytes`` of text is hash-partitioned into chunks of
    about that size. The documents are scanned once per chunk, which gives the same result.

    A null or empty text has no words, in either table. An item without an id still matches but is
    not listed, and duplicate items count once. Each document row produces exactly one output row,
    regardless of its other columns; existing columns with the names above are replaced. An empty
    benchmark matches nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 8)
    ).first()[0]
    n_chunks = max(1, math.ceil((n_bytes or 0) / broadcast_text_bytes))
    item_chunk = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks))

    annotated = docs.withColumns(
        {
            "hit_spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("ARRAY<STRING>"),
        }
    )
    for chunk in range(n_chunks):
        index = WindowIndex(
            items.filter(item_chunk == chunk).distinct().toArrow(), window_words
        )
        # Materialize between chunks so that no task holds more than one chunk's index.
        annotated = _add_window_matches(
            materialize(annotated, "hits") if chunk else annotated, index
        )
    condition = f"n_hit > 0 AND 100 * n_hit >= {contaminated_percent} * n_words"
    return annotated.withColumn("contaminated", F.expr(condition))


def drop_contaminated(annotated: DataFrame) -> DataFrame:
    """Drop contaminated rows from the output of ``find_contamination``, leaving texts unchanged."""
    return annotated.filter("NOT contaminated")


def cut_hit_spans(annotated: DataFrame) -> DataFrame:
    """Remove the matched spans from ``text`` in the output of ``find_contamination``."""
    gap_start = "int(coalesce(get(hit_spans, i - 1).end, 0))"
    gap_end = "int(coalesce(get(hit_spans, i).start, length(bytes)))"
    gap_text = f"string(substring(bytes, {gap_start} + 1, {gap_end} - {gap_start}))"
    joined_gaps = (
        f"array_join(transform(sequence(0, size(hit_spans)), i -> {gap_text}), '')"
    )
    # The outer transform binds the text's bytes once, to avoid copying them for each span.
    cleaned_text = f"transform(array(binary(text)), bytes -> {joined_gaps})[0]"
    return annotated.withColumn("text", F.expr(f"if(n_hit = 0, text, {cleaned_text})"))


class WindowIndex:
    """An index of distinct benchmark windows, sorted by hash, with their words and source items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = TextBlock.of(items["text"]).lower().words(LETTER_OR_DIGIT)
        encoded = words.spellings().dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._code_of = {
            word: code for code, word in enumerate(encoded.dictionary.to_pylist())
        }
        self._item_ids = items["item_id"].to_pylist()

        item_idx = offsets_to_parent_indices(words.offsets)
        widths = words.counts().clip(max=window_words)[item_idx]
        starts = np.flatnonzero(
            np.arange(len(words)) + widths <= words.offsets[item_idx + 1]
        )
        hashes = np.zeros(len(words), np.uint64)
        for width, width_hashes in window_hashes(words.hashes(), window_words):
            np.copyto(hashes, width_hashes, where=widths == width)

        starts = starts[np.argsort(hashes[starts])]
        is_duplicate = self._same_words(
            self._codes, starts[1:], starts[:-1], widths[starts[1:]]
        )
        is_duplicate &= widths[starts[1:]] == widths[starts[:-1]]
        distinct = np.flatnonzero(np.append(True, ~is_duplicate)[: len(starts)])
        self._first = starts[distinct]
        self._width = widths[starts[distinct]]
        self._windows = HashSet(hashes[self._first])
        self._items = item_idx[starts]
        self._item_offsets = np.append(distinct, len(starts))
        self._widths = set(self._width.tolist())

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, width and window index of each verified match."""
        empty = np.empty((2, 0), np.int64)
        starts, window_idx = np.concatenate([empty, *self._hash_matches(words)], axis=1)
        widths = self._width[window_idx]
        in_bounds = starts + widths <= words.offsets[words.text_of(starts) + 1]
        starts = starts[in_bounds]
        widths = widths[in_bounds]
        window_idx = window_idx[in_bounds]

        covered = np.flatnonzero(
            _intervals_to_mask(len(words), starts, starts + widths)
        )
        encoded = words.spellings(covered).dictionary_encode()
        code_map = [
            self._code_of.get(word, -1) for word in encoded.dictionary.to_pylist()
        ]
        codes = np.full(len(words), -1)
        codes[covered] = np.array(code_map, np.int64)[encoded.indices.to_numpy()]
        verified = self._same_words(codes, starts, self._first[window_idx], widths)
        return starts[verified], widths[verified], window_idx[verified]

    def items_by_text(
        self, text_idx: np.ndarray, window_idx: np.ndarray
    ) -> dict[int, set[str]]:
        """Map each text index to the ids of the items that contain its matched windows."""
        text_idx, window_idx = np.divmod(
            np.unique(text_idx << 32 | window_idx), 1 << 32
        )
        starts = self._item_offsets[window_idx]
        counts = self._item_offsets[window_idx + 1] - starts
        pairs = np.unique(
            np.repeat(text_idx, counts) << 32 | self._items[ranges(starts, counts)]
        )
        ids_by_text = defaultdict(set)
        for pair in pairs.tolist():
            if (item_id := self._item_ids[pair & 0xFFFFFFFF]) is not None:
                ids_by_text[pair >> 32].add(item_id)
        return ids_by_text

    def _hash_matches(self, words: Words) -> Iterator[np.ndarray]:
        for width, hashes in window_hashes(
            words.hashes(), max(self._widths, default=0)
        ):
            if width in self._widths:
                starts, positions = self._windows.find(hashes)
                counts = (
                    np.searchsorted(self._windows.hashes, hashes[starts], "right")
                    - positions
                )
                yield np.stack([np.repeat(starts, counts), ranges(positions, counts)])

    def _same_words(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        indexed_starts: np.ndarray,
        widths: np.ndarray,
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for i in range(widths.max(initial=0)):
            indexed_codes = self._codes.take(indexed_starts + i, mode="clip")
            is_equal &= (i >= widths) | (
                codes.take(starts + i, mode="clip") == indexed_codes
            )
        return is_equal


def _add_window_matches(annotated: DataFrame, index: WindowIndex) -> DataFrame:
    index_bc = broadcast_with_code(annotated, index)

    def scan_block(
        texts: pa.Array, spans: pa.ListArray, item_ids: pa.ListArray
    ) -> pa.StructArray:
        block = TextBlock.of(texts)
        words = block.lower().words(LETTER_OR_DIGIT)
        starts, widths, window_idx = index_bc.value.occurrences(words)
        hit_mask = _intervals_to_mask(
            len(words), starts, starts + widths
        ) | _spans_to_word_mask(block, words, spans)

        merged_ids = item_ids.to_pylist()
        for text_idx, ids in index_bc.value.items_by_text(
            words.text_of(starts), window_idx
        ).items():
            merged_ids[text_idx] = sorted(ids.union(merged_ids[text_idx]))
        hit_idx = np.flatnonzero(hit_mask)
        return struct_array(
            n_words=words.counts(),
            n_hit=np.diff(np.searchsorted(hit_idx, words.offsets)),
            hit_spans=_word_mask_to_spans(block, words, hit_idx),
            item_ids=pa.array(merged_ids, pa.list_(pa.string())),
        )

    schema = (
        f"n_words BIGINT, n_hit BIGINT, hit_spans {_SPANS_TYPE}, item_ids ARRAY<STRING>"
    )
    return with_arrow_columns(
        annotated, scan_block, schema, "text", "hit_spans", "item_ids"
    )


def _intervals_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _spans_to_word_mask(
    block: TextBlock, words: Words, spans: pa.ListArray
) -> np.ndarray:
    base = np.repeat(block.offsets[:-1], spans.value_lengths().to_numpy())
    starts, ends = (base + bound.to_numpy() for bound in spans.flatten().flatten())
    return _intervals_to_mask(
        len(words), *np.searchsorted(words.starts, [starts, ends])
    )


def _word_mask_to_spans(
    block: TextBlock, words: Words, hit_idx: np.ndarray
) -> pa.ListArray:
    text_idx = words.text_of(hit_idx)
    runs = run_offsets(text_idx, hit_idx - np.arange(len(hit_idx)))
    first = hit_idx[runs[:-1]]
    last = hit_idx[runs[1:] - 1]
    text_idx = text_idx[runs[:-1]]
    base = block.offsets[text_idx]
    spans = struct_array(start=words.starts[first] - base, end=words.ends[last] - base)
    return list_array(np.searchsorted(first, words.offsets), spans)
