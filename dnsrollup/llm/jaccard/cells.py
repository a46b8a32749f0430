"""Blocking of documents into cells, such that every similar pair shares at least one cell.

This is prefix filtering, with shingles ordered by posting list length. A match must cover most of
a document's shingle set, so its longest lists cannot produce a match alone, and the first shingle
it shares with a similar document is on one of the shorter lists in its prefix. Each list's cell is
its minimum document id, and a document is assigned to the cells of its prefix lists.
Near-duplicates have the same minimum id on most lists, so they are co-located in a few cells rather
than once per shingle. A document with enough unique shingles is assigned to no cell, regardless of
the passages it shares.

Postings are shuffled once, as arrays. Those of very frequent shingles are partitioned by document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, count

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
    segment_sums,
)
from dnsrollup.llm.frames import broadcast_with_code, get_shuffle_partitions
from dnsrollup.llm.jaccard.shingles import Similarity, shingle_sets
from dnsrollup.llm.words import block_slices
from dnsrollup.plans.joins import join_skewed

BUCKET_POSTINGS = 2_000_000
MAX_FREQUENT_SHINGLES = 1 << 19

_POSTINGS_SCHEMA = (
    "bucket BIGINT, keys ARRAY<INT>, doc_ids ARRAY<BIGINT>, counts ARRAY<INT>"
)
_CELL_WEIGHTS_SCHEMA = "bucket BIGINT, doc_id ARRAY<BIGINT>, length ARRAY<INT>, cell ARRAY<BIGINT>, weight ARRAY<INT>"
_MEMBERS_SCHEMA = (
    "cell BIGINT, doc_id BIGINT, n_shingles BIGINT, reach BIGINT, typicality DOUBLE"
)
# Lengths are only used for ordering. Frequent shingles sort after all exactly counted shingles.
_LONG_LIST_LENGTH = 1 << 29


class FrequentShingles:
    """Shingles whose posting lists are too long for one task, each with a length and a cell."""

    def __init__(self, block_counts: DataFrame) -> None:
        """Build from rows of ``shingle``, per-block document count (``holders``) and ``doc_id``.

        The join is exact for any choice of shingles, lengths and cells that is used consistently.
        """
        totals = (
            block_counts.groupBy("shingle")
            .agg(F.sum("holders").alias("holders"), F.min("doc_id").alias("cell"))
            .withColumn("grade", F.floor(4 * F.log2("holders")))
        )
        histogram = sorted(totals.groupBy("grade").count().collect(), reverse=True)
        cumulative = accumulate(n_shingles for _, n_shingles in histogram)
        top_bins = [
            bin_id
            for (bin_id, _), n in zip(histogram, cumulative)
            if n <= MAX_FREQUENT_SHINGLES
        ]
        selected = totals.filter(F.col("grade").isin(top_bins)).toArrow()
        shingles = selected["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        self.shingles = HashSet(shingles[order])
        self.lengths = _LONG_LIST_LENGTH + selected["holders"].to_numpy()[order].clip(
            max=_LONG_LIST_LENGTH
        )
        self.cells = selected["cell"].to_numpy()[order]


def assign_cells(
    texts: DataFrame,
    sets: DataFrame,
    frequent: FrequentShingles,
    n_postings: int,
    similarity: Similarity,
) -> DataFrame:
    """Return one row per ``doc_id`` in ``sets`` and assigned ``cell``, with its ``n_shingles``.

    Within a group, ``typicality`` is highest for the document with the fewest unique edits.
    """
    n_buckets = _next_prime(
        max(get_shuffle_partitions(texts), math.ceil(n_postings / BUCKET_POSTINGS))
    )
    frequent_bc = broadcast_with_code(texts, frequent)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in block_slices(batch["text"]):
                yield _build_postings(
                    batch[rows], frequent_bc.value, n_buckets, similarity.words
                )

    def compute_weights(key: tuple[pa.Scalar], postings: pa.Table) -> pa.Table:
        return _compute_cell_weights(
            postings,
            frequent_bc.value if key[0].as_py() >= n_buckets else None,
            n_buckets,
        )

    def select_members(cell_weights: pa.Table, sizes: pa.Table) -> pa.Table:
        return _select_cell_members(cell_weights, sizes, similarity.percent)

    postings = texts.mapInArrow(emit_postings, _POSTINGS_SCHEMA)
    cell_weights = postings.groupBy("bucket").applyInArrow(
        compute_weights, _CELL_WEIGHTS_SCHEMA
    )
    sizes = sets.selectExpr(
        "doc_id", "n_shingles", f"pmod(doc_id, {n_buckets}) AS bucket"
    )
    cogrouped = cell_weights.groupBy("bucket").cogroup(sizes.groupBy("bucket"))
    return cogrouped.applyInArrow(select_members, _MEMBERS_SCHEMA)


def prune_by_overlap_bound(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Drop members that cannot reach the threshold even against the smallest set in their cell.

    In a pair's first shared cell, each document's ``reach`` is an upper bound on their overlap.
    """
    min_sizes = members.groupBy("cell").agg(F.min("n_shingles").alias("smallest"))
    return join_skewed(members, min_sizes, ["cell"]).filter(
        f"{100 + similarity.percent} * reach >= {similarity.percent} * (n_shingles + smallest)"
    )


def _build_postings(
    block: pa.RecordBatch, frequent: FrequentShingles, n_buckets: int, shingle_size: int
) -> pa.RecordBatch:
    """Return one row per bucket with its shingle keys and the key count for each document.

    A key is the half of the hash not used for bucketing. Shingles with colliding keys share a
    posting list, which causes no false negatives. Frequent shingles go to a separate range of
    buckets and are keyed by their index in ``frequent``.
    """
    shingles, offsets = shingle_sets(block["text"], shingle_size)
    doc_ids = block["doc_id"].to_numpy()[offsets_to_parent_indices(offsets)]
    bucket = (shingles >> np.uint64(32)).view(np.int64) * n_buckets >> 32
    keys = shingles.astype(np.int32)
    positions, frequent_idx = frequent.shingles.find(shingles)
    bucket[positions], keys[positions] = (
        n_buckets + doc_ids[positions] % n_buckets,
        frequent_idx,
    )

    order = np.argsort(bucket.astype(np.min_scalar_type(2 * n_buckets)), kind="stable")
    bucket = bucket[order]
    keys = keys[order]
    doc_ids = doc_ids[order]
    bucket_offsets = run_offsets(bucket)
    runs = run_offsets(bucket, doc_ids)
    runs_by_bucket = np.searchsorted(runs, bucket_offsets)
    return pa.record_batch(
        {
            "bucket": bucket[bucket_offsets[:-1]],
            "keys": list_array(bucket_offsets, keys),
            "doc_ids": list_array(runs_by_bucket, doc_ids[runs[:-1]]),
            "counts": list_array(runs_by_bucket, np.diff(runs).astype(np.int32)),
        }
    )


def _compute_cell_weights(
    postings: pa.Table, frequent: FrequentShingles | None, n_buckets: int
) -> pa.Table:
    """Count each document's shared shingles, grouped by posting list length and cell."""
    keys, doc_ids, counts = _flatten_columns(postings, "keys", "doc_ids", "counts")
    doc_id = np.repeat(doc_ids, counts)
    if frequent:
        length = frequent.lengths[keys]
        cell = frequent.cells[keys]
    else:
        packed_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
        list_offsets = run_offsets(packed_keys >> 32)
        shared_lists = np.flatnonzero(np.diff(list_offsets) > 1)
        lengths = np.diff(list_offsets)[shared_lists]
        doc_id = doc_id[
            packed_keys[ranges(list_offsets[shared_lists], lengths)] & 0xFFFFFFFF
        ]
        min_doc_ids = np.minimum.reduceat(doc_id, np.cumsum(lengths) - lengths)
        length = np.repeat(lengths.clip(max=_LONG_LIST_LENGTH), lengths)
        cell = np.repeat(min_doc_ids, lengths)

    order = np.lexsort((cell, length, doc_id, doc_id % n_buckets))
    runs = run_offsets(doc_id[order], length[order], cell[order])
    first_idx = order[runs[:-1]]
    bucket = doc_id[first_idx] % n_buckets
    bucket_offsets = run_offsets(bucket)
    return pa.table(
        {
            "bucket": bucket[bucket_offsets[:-1]],
            "doc_id": list_array(bucket_offsets, doc_id[first_idx]),
            "length": list_array(bucket_offsets, length[first_idx].astype(np.int32)),
            "cell": list_array(bucket_offsets, cell[first_idx]),
            "weight": list_array(bucket_offsets, np.diff(runs).astype(np.int32)),
        }
    )


def _select_cell_members(
    cell_weights: pa.Table, sizes: pa.Table, threshold_percent: int
) -> pa.Table:
    """Assign each document to the cells of its prefix lists.

    Weights accumulate from the longest posting list to the shortest. A list is in the prefix once
    the cumulative weight reaches ``threshold_percent`` of the document's shingles.
    """
    doc_id, length, cell, weight = _flatten_columns(
        cell_weights, "doc_id", "length", "cell", "weight"
    )
    order = np.lexsort((cell, -length, doc_id))
    doc_id = doc_id[order]
    length = length[order]
    cell = cell[order]
    weight = weight[order]
    doc_offsets = run_offsets(doc_id)
    cum_weight = np.cumsum(weight, dtype=np.int64)
    max_overlap = cum_weight - np.repeat(
        (cum_weight - weight)[doc_offsets[:-1]], np.diff(doc_offsets)
    )
    log_freq_sum = np.repeat(
        segment_sums(weight * np.log2(length), doc_offsets, float), np.diff(doc_offsets)
    )

    candidates = pa.table(
        {"doc_id": doc_id, "cell": cell, "reach": max_overlap, "spread": log_freq_sum}
    )
    candidates = candidates.join(sizes, "doc_id", join_type="inner", use_threads=False)
    in_prefix = (
        100 * candidates["reach"].to_numpy()
        >= threshold_percent * candidates["n_shingles"].to_numpy()
    )
    grouped = candidates.filter(in_prefix).group_by(
        ["cell", "doc_id", "n_shingles"], use_threads=False
    )
    members = grouped.aggregate([("reach", "max"), ("spread", "max")])
    typicality = members["spread_max"].to_numpy() / members["n_shingles"].to_numpy()
    members = members.rename_columns({"reach_max": "reach"}).drop_columns("spread_max")
    return members.append_column("typicality", pa.array(typicality))


def _flatten_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].combine_chunks().flatten().to_numpy() for name in names]


def _next_prime(minimum: int) -> int:
    """Return the smallest prime that is at least ``minimum``.

    Ids are bucketed by modulo, and a prime bucket count avoids skew when they have a fixed stride.
    """
    return next(
        n
        for n in count(max(minimum, 2))
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )
