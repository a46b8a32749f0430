"""Exact top-k search by inner product, with columnar branch-and-bound.

Queries and candidates are hash-partitioned into blocks, and a task searches one candidate block
for one query block. It stores the candidates by dimension and accumulates scores a few dimensions
at a time. By the Cauchy-Schwarz inequality, the remaining dimensions add at most the product of
the two vectors' remaining norms, so candidates that cannot reach the k-th best score are pruned.
While many remain, each step is one matrix product for a batch of queries; after that the remaining
pairs are compacted, and only their values are read. See Kuffo, Krippner and Boncz, "PDX: a data
layout for vector similarity search", SIGMOD 2025.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsrollup.llm.arrays import ranges
from dnsrollup.llm.frames import get_shuffle_partitions

BLOCK_ROWS = 1 << 14
DIMENSIONS_PER_STEP = 16

# Below this candidate block size, the overhead outweighs the extra parallelism.
_MIN_BLOCK_ROWS = 256
# Squared norms below these keep every partial inner product exact in a double and in a long.
_EXACT_IN_DOUBLE = 2.0**52
_EXACT_IN_LONG = 2.0**62
_NO_THRESHOLD = -(1 << 62)
_PAIRS_AT_ONCE, _QUERIES_AT_ONCE = 1 << 18, 256
_STRIPES_PER_RANK = 4
# While more than this fraction of pairs is active, a dense scan is cheaper than gathering them.
_COMPACTION_THRESHOLD = 1 / 16


def quantize(df: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component.

    Drops rows with a null id, a null vector, or a null or non-finite component, as well as vectors
    large enough (norm 2^31 after scaling) for their scores to overflow 64 bits.
    """
    scaled = F.transform(column, lambda x: x.cast("double") * scale)
    sq_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    valid_df = df.filter(F.col("vec_id").isNotNull() & (sq_norm_bound < _EXACT_IN_LONG))
    return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``. A candidate with the query's own id is skipped, and
    ties are broken by the smaller id. Shorter vectors are zero-padded. Duplicate candidates are
    ranked separately, while queries are deduplicated by id, keeping the smallest vector. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_candidates = candidates.count()
    query_blocks = max(1, math.ceil(queries.count() / block_rows))
    parallelism = min(
        get_shuffle_partitions(candidates) // query_blocks,
        n_candidates // _MIN_BLOCK_ROWS,
    )
    candidate_blocks = max(1, math.ceil(n_candidates / block_rows), parallelism)

    def assign_tiles(
        df: DataFrame, query_block: Column, candidate_block: Column
    ) -> DataFrame:
        blocks_df = df.select(
            "vec_id", "vector", query_block.alias("q"), candidate_block.alias("c")
        )
        return blocks_df.selectExpr(
            "vec_id", "vector", f"int(q * {candidate_blocks} + c) AS tile"
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k)

    query_tiles = assign_tiles(
        queries, _hash_block_id(query_blocks), _explode_block_ids(candidate_blocks)
    )
    candidate_tiles = assign_tiles(
        candidates, _explode_block_ids(query_blocks), _hash_block_id(candidate_blocks)
    )
    tile_top_k = (
        query_tiles.groupBy("tile")
        .cogroup(candidate_tiles.groupBy("tile"))
        .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    )
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = tile_top_k.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


class ColumnarBlock:
    """A block of candidates in columnar layout, with one row of ``columns`` per dimension.

    ``products`` counts the multiplications used to compute scores across all searches.
    """

    def __init__(self, ids: np.ndarray, columns: np.ndarray, k: int) -> None:
        self._k = k
        self._stripes = min(_STRIPES_PER_RANK * k, len(ids))
        # Assign rows round-robin, so similar adjacent rows can rank first in different stripes.
        order = np.argsort(np.arange(len(ids)) % max(self._stripes, 1), kind="stable")
        self._ids = ids[order]
        self._columns = columns.take(order, axis=1)
        self._norms_from = _remaining_norms(self._columns)
        self.products = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Find the top ``k`` candidates for each column of ``queries``.

        Returns three rows: query ids, candidate ids and scores.
        """
        norms = _remaining_norms(queries)
        n_steps, scores, thresholds, is_active = self._scan(query_ids, queries, norms)
        query_idx, cand_idx = np.divmod(
            np.flatnonzero(is_active), max(len(self._ids), 1)
        )
        scores = scores[query_idx, cand_idx]
        for step in range(n_steps, len(norms) - 1):
            scores += self._partial_scores(
                queries, _dimension_slice(step), query_idx, cand_idx
            )
            remaining_bound = (
                norms[step + 1, query_idx] * self._norms_from[step + 1, cand_idx]
            )
            mask = remaining_bound >= thresholds[query_idx] - scores
            query_idx = query_idx[mask]
            cand_idx = cand_idx[mask]
            scores = scores[mask]

        order = np.lexsort((self._ids[cand_idx], -scores, query_idx))
        top_k = order[ranges(0, np.bincount(query_idx)) < self._k]
        return np.stack(
            [
                query_ids[query_idx[top_k]],
                self._ids[cand_idx[top_k]],
                scores[top_k].astype(int),
            ]
        )

    def _scan(
        self, query_ids: np.ndarray, queries: np.ndarray, norms: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Run a dense scan over all pairs until few enough are active to compact them.

        Returns the step count, partial scores, per-query pruning thresholds and active-pair mask.
        """
        not_self = self._ids != query_ids[:, None]
        scores = np.zeros(not_self.shape, self._columns.dtype)
        thresholds = np.full(len(query_ids), _NO_THRESHOLD, scores.dtype)
        step, is_active = 0, not_self
        while (
            step < len(norms) - 1
            and np.count_nonzero(is_active) > _COMPACTION_THRESHOLD * not_self.size
        ):
            columns = self._columns[_dimension_slice(step)]
            scores += queries[_dimension_slice(step)].T @ columns
            self.products += len(query_ids) * columns.size
            step += 1
            if self._stripes >= self._k:
                thresholds = np.maximum(
                    thresholds, self._bars(queries, step, scores, not_self)
                )
                is_active = (
                    np.outer(norms[step], self._norms_from[step])
                    >= thresholds[:, None] - scores
                )
                is_active &= not_self
        return step, scores, thresholds, is_active

    def _bars(
        self, queries: np.ndarray, step: int, scores: np.ndarray, not_self: np.ndarray
    ) -> np.ndarray:
        """Lower-bound each query's k-th best score by fully scoring each stripe's top candidate."""
        width = len(self._ids) // self._stripes
        stripe_scores = scores[:, : self._stripes * width].reshape(
            len(scores), self._stripes, width
        )
        top_idx = (
            stripe_scores.argmax(axis=2) + width * np.arange(self._stripes)
        ).ravel()
        query_idx = np.repeat(np.arange(len(scores)), self._stripes)
        remaining_dims = slice(step * DIMENSIONS_PER_STEP, None)
        full_scores = scores[query_idx, top_idx] + self._partial_scores(
            queries, remaining_dims, query_idx, top_idx
        )
        full_scores[~not_self[query_idx, top_idx]] = _NO_THRESHOLD
        return np.sort(full_scores.reshape(len(scores), -1))[:, -self._k]

    def _partial_scores(
        self,
        queries: np.ndarray,
        dimensions: slice,
        query_idx: np.ndarray,
        cand_idx: np.ndarray,
    ) -> np.ndarray:
        values = self._columns[dimensions].take(cand_idx, axis=1)
        self.products += values.size
        return np.einsum(
            "dp,dp->p", queries[dimensions].take(query_idx, axis=1), values
        )


def _dimension_slice(step: int) -> slice:
    return slice(step * DIMENSIONS_PER_STEP, (step + 1) * DIMENSIONS_PER_STEP)


def _remaining_norms(columns: np.ndarray) -> np.ndarray:
    """Return the norm of the remaining dimensions at each step, rounded up; 0 after the last."""
    starts = range(0, len(columns) + DIMENSIONS_PER_STEP, DIMENSIONS_PER_STEP)
    sq_norms = [
        np.square(columns[i : i + DIMENSIONS_PER_STEP], dtype=float).sum(0)
        for i in starts
    ]
    return np.sqrt(np.cumsum(sq_norms[::-1], axis=0)[::-1]) * (1 + 1e-9)


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    vectors = pa.concat_tables([queries, candidates], promote_options="permissive")[
        "vector"
    ]
    columns = _to_columnar(vectors.combine_chunks())
    block = ColumnarBlock(
        candidates["vec_id"].to_numpy(), columns[:, len(queries) :], k
    )

    query_ids = queries["vec_id"].to_numpy()
    batch_size = min(
        _QUERIES_AT_ONCE, math.ceil(_PAIRS_AT_ONCE / max(len(candidates), 1))
    )
    batches = np.array_split(
        np.arange(len(queries)), max(1, math.ceil(len(queries) / batch_size))
    )
    results = [block.search(query_ids[batch], columns[:, batch]) for batch in batches]
    return pa.table(
        dict(zip(["query_id", "vec_id", "score"], np.concatenate(results, axis=1)))
    )


def _to_columnar(vectors: pa.ListArray) -> np.ndarray:
    """Return one column per vector, using doubles when exact because they multiply faster."""
    sizes = vectors.value_lengths().to_numpy()
    columns = np.zeros((sizes.max(initial=0), len(sizes)), np.int64)
    columns[ranges(0, sizes), np.repeat(np.arange(len(sizes)), sizes)] = (
        vectors.flatten()
    )
    max_sq_norm = np.square(columns, dtype=float).sum(0).max(initial=0)
    return columns.astype(float) if max_sq_norm < _EXACT_IN_DOUBLE else columns


def _hash_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
