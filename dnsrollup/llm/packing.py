"""Best-fit-decreasing bin packing of documents into training sequences.

Only documents longer than a sequence are split. The pieces are then packed longest first, each into
the open sequence with the least free space that fits it. See Ding et al., "Fewer truncations
improve language modeling", ICML 2024.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.llm.arrays import list_array, counts_to_offsets, ranges, struct_array
from dnsrollup.llm.frames import broadcast_with_code, sanitize_utf8, with_arrow_columns
from dnsrollup.llm.tokenizer import ID_TYPE, Encoder
from dnsrollup.plans.scratch import materialize

CAPACITY = 4096
PIECES_PER_SHARD = 1 << 15

_PIECES_SCHEMA = (
    "pieces ARRAY<STRUCT<piece: INT, start: BIGINT, length: BIGINT, ids: BINARY>>"
)


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32 token ids). A null or empty text produces one piece containing
    only ``end_id``. Every row is treated as a document, even if its id is null or duplicated. Other
    columns are ignored, and empty input produces empty output.
    """
    broadcast_encoder = broadcast_with_code(docs, encoder)

    def split_batch(texts: pa.Array) -> pa.StructArray:
        ids, offsets = broadcast_encoder.value.encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        indices = ranges(0, piece_counts)
        lengths = np.minimum(
            np.repeat(doc_lengths, piece_counts) - indices * capacity, capacity
        )
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(lengths) * ID_TYPE.itemsize),
            pa.py_buffer(terminated_ids),
        ]
        binary_ids = pa.Array.from_buffers(pa.large_binary(), len(indices), buffers)
        pieces = struct_array(
            piece=indices, start=indices * capacity, length=lengths, ids=binary_ids
        )
        return struct_array(pieces=list_array(counts_to_offsets(piece_counts), pieces))

    encoded = with_arrow_columns(
        docs.select("doc_id", "text"), split_batch, _PIECES_SCHEMA, sanitize_utf8()
    )
    return encoded.selectExpr("doc_id", "inline(pieces)")


def pack_best_fit(
    pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are distributed evenly into shards of about ``shard_pieces`` rows, regardless of their
    ids, so each shard reflects the corpus's length distribution. Spark sorts each shard, and a task
    packs it in a streaming pass, keeping only the open sequences in memory. Sharding costs at most
    about one partly filled sequence per shard. Length ties are broken by ``doc_id`` and ``piece``.
    """
    # Until a row is packed, sequence_id temporarily holds a unique row id and then its shard id.
    numbered = pieces.drop("sequence_id", "offset").withColumns(
        {
            "sequence_id": F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("bigint"),
        }
    )
    materialized = materialize(numbered, "pieces")
    n_shards = max(1, math.ceil(materialized.count() / shard_pieces))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers: dict[int, BestFitPacker] = defaultdict(lambda: BestFitPacker(capacity))
        for batch in batches:
            shard_ids = batch["sequence_id"].to_numpy()
            rows = zip(shard_ids.tolist(), batch["length"].to_pylist())
            positions = np.array(
                [packers[shard].place(length) for shard, length in rows], np.int64
            )
            sequence_ids, offsets = positions.reshape(-1, 2).T
            position_columns = [
                pa.array(sequence_ids * n_shards + shard_ids),
                pa.array(offsets),
            ]
            yield pa.record_batch(
                [*batch.columns[:-2], *position_columns], batch.schema.names
            )

    return (
        materialized.withColumn(
            "sequence_id", F.pmod(F.xxhash64("sequence_id"), F.lit(n_shards))
        )
        .repartitionById(n_shards, F.col("sequence_id").cast("int"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
        .mapInArrow(pack_partition, materialized.schema)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``ids`` and ``length`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "length",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by free space in a segment tree.

    Leaf ``r`` stores ``r`` if some sequence has exactly that much free space and 0 otherwise. An
    internal node stores the maximum of its children, so one root-to-leaf pass finds the best fit.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Pack a piece and return its zero-based sequence id and its offset in that sequence."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit {self._capacity}"
            )
        if self._tree[1] < length:
            sequence_id = self._opened
            free_space = self._capacity
            self._opened += 1
        else:
            free_space = self._least_room(length)
            sequence_id = self._with_room[free_space].pop()
            if not self._with_room[free_space]:
                self._set_leaf(free_space, 0)
        if remaining := free_space - length:
            self._with_room[remaining].append(sequence_id)
            self._set_leaf(remaining, remaining)
        return sequence_id, self._capacity - free_space

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])
