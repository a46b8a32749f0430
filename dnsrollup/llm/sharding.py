"""Size-bounded sharding by extendible hashing, using only DataFrame operations.

A bucket is the set of rows that share a hash prefix. A bucket over the byte limit splits on the
next bit without affecting other buckets, so most shards are stable as the corpus grows. See
Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing", ACM TODS 4(3), 1979.

A bucket id is its hash prefix with a leading 1 bit: the root bucket is 1, and the children of
bucket ``b`` are ``2b`` and ``2b + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrollup.plans.joins import broadcast_if_small
from dnsrollup.plans.scratch import materialize

SHARD_BYTES = 16 << 20
KEYS = ("doc_id", "text")
HASH_BITS = 62

_SHARD_COLUMNS = ("shard_id", "depth", "shard_bytes", "shard_rows", "oversized")
# Extra hash bits examined per pass, beyond the depth that uniformly distributed rows would need.
_SPARE_BITS = 4


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Add each row's ``shard_id`` and the shard metadata from ``build_shard_directory``.

    Row size is the UTF-8 byte length of ``text``, or 0 if it is null. Null keys are hashed like any
    other value. Existing columns with the same names are replaced, and empty input returns no rows.
    """
    directory = build_shard_directory(docs, max_bytes, keys)
    min_depth = directory.agg(F.min("depth")).first()[0] or 0
    df = docs.drop(*_SHARD_COLUMNS)
    hash_col = row_hash(keys)

    # Use the hash prefix at the minimum depth as the join key, then filter to the exact bucket.
    shard_prefix = F.expr(f"shiftright(shard_id, depth - {min_depth})")
    prefix_matches = _bucket_at_depth(hash_col, min_depth) == shard_prefix
    bucket_matches = _bucket_at_depth(hash_col, F.col("depth")) == F.col("shard_id")
    return df.join(broadcast_if_small(directory), prefix_matches & bucket_matches)


def build_shard_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Return ``shard_id``, ``depth``, ``shard_bytes`` and ``shard_rows`` per non-empty shard.

    Rows with identical ``keys`` share a hash and cannot be split across shards. If a row or a group
    of such duplicates exceeds ``max_bytes``, it gets a dedicated shard flagged as ``oversized``.
    """
    if max_bytes <= 0:
        raise ValueError("the byte limit must be positive")
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    hashed_df = materialize(
        docs.select(row_hash(keys).alias("address"), row_bytes.alias("bytes")),
        "addresses",
    )
    max_pending_bytes = hashed_df.agg(F.sum("bytes")).first()[0] or 0

    leaves, first_depth = [], 0
    while max_pending_bytes is not None:
        required_bits = math.ceil(math.log2(max(max_pending_bytes / max_bytes, 1)))
        last_depth = min(first_depth + required_bits + _SPARE_BITS, HASH_BITS)
        buckets = materialize(
            _compute_bucket_sizes(hashed_df, first_depth, last_depth, max_bytes),
            "buckets",
        )
        leaves.append(_leaves(buckets, first_depth))

        pending_df = buckets.filter(f"splits AND depth = {last_depth}")
        max_pending_bytes = pending_df.agg(F.max("shard_bytes")).first()[0]
        in_bucket = _bucket_at_depth(F.col("address"), last_depth) == F.col("shard_id")
        hashed_df = hashed_df.join(pending_df, in_bucket, "left_semi")
        first_depth = last_depth + 1

    directory = reduce(DataFrame.union, leaves).withColumn(
        "oversized", F.col("shard_bytes") > max_bytes
    )
    return materialize(directory.select(*_SHARD_COLUMNS), "directory")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, one Parquet file per shard."""
    sharded_df.repartition("shard_id").write.partitionBy("shard_id").parquet(output_dir)


def row_hash(keys: Sequence[str]) -> Column:
    """Return a row's bucket id at the maximum depth, using all ``HASH_BITS`` bits of its hash."""
    bits = F.shiftrightunsigned(F.xxhash64(*keys), 64 - HASH_BITS)
    return bits.bitwiseOR(F.lit(1 << HASH_BITS))


def _bucket_at_depth(hash_col: Column, depth: Column | int) -> Column:
    return F.call_function("shiftright", hash_col, F.lit(HASH_BITS) - depth)


def _compute_bucket_sizes(
    hashed_df: DataFrame, first_depth: int, last_depth: int, max_bytes: int
) -> DataFrame:
    """Aggregate bucket sizes once at ``last_depth``, then roll them up through ``first_depth``."""
    agg_exprs = [
        F.sum("shard_bytes").alias("shard_bytes"),
        F.sum("shard_rows").alias("shard_rows"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    row_stats = hashed_df.selectExpr(
        "bytes AS shard_bytes",
        "1L AS shard_rows",
        "address AS lowest",
        "address AS highest",
    )
    bucket_stats = row_stats.groupBy(_bucket_at_depth(F.col("lowest"), last_depth)).agg(
        *agg_exprs
    )
    return (
        bucket_stats.withColumn(
            "depth", F.explode(F.sequence(F.lit(first_depth), F.lit(last_depth)))
        )
        .groupBy(
            _bucket_at_depth(F.col("lowest"), F.col("depth")).alias("shard_id"), "depth"
        )
        .agg(*agg_exprs)
        .selectExpr("*", f"shard_bytes > {max_bytes} AND lowest < highest AS splits")
    )


def _leaves(buckets: DataFrame, first_depth: int) -> DataFrame:
    """Return the leaf buckets: those that do not split but whose parent does.

    Any parent of a bucket at ``first_depth`` was already split in the previous pass.
    """
    parents = buckets.filter("splits").selectExpr("shard_id AS parent")
    return (
        buckets.filter("NOT splits")
        .join(parents, F.expr("shiftright(shard_id, 1) = parent"), "left")
        .filter(f"parent IS NOT NULL OR depth = {first_depth}")
    )
