"""Join helpers for size-aware broadcasts, skewed keys and Bloom filtering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.files import HadoopPath
from dnsrollup.plans.columns import with_optimizer_barrier

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_FILE_BYTES = 32 << 20

_BLOOM_FILTER_WORDS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a file-backed table if it is within the file size and row limits.

    A larger table is returned without the hint and uses a shuffle join.
    """
    file_sizes = (
        HadoopPath(df.sparkSession, unquote(file)).size() for file in df.inputFiles()
    )
    within_size_limit = all(
        total <= MAX_BROADCAST_FILE_BYTES for total in accumulate(file_sizes)
    )
    return (
        F.broadcast(df) if within_size_limit and df.offset(max_rows).isEmpty() else df
    )


def join_skewed(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed table to one with few rows per key, spreading hot keys across tasks.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join
    and nothing downstream relies on the join's partitioning. Neither holds next to an aggregate on
    the same keys, so optimizer barriers hide the join keys before and after the join.
    """
    joined = with_optimizer_barrier(skewed_df, *keys).join(
        with_optimizer_barrier(lookup_df, *keys), list(keys), how
    )
    return with_optimizer_barrier(joined, *keys)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys may be in ``keys_df``, without shuffling ``df``.

    Each key sets one bit in a fixed-size broadcast bitmap, so more keys raise the false positive
    rate rather than memory use. Follow with an exact match to remove the false positives.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {_BLOOM_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_bit_set = F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0")
    return df.join(F.broadcast(bitmap), is_bit_set, "left_semi")
