"""Corpus token statistics, computed from an exact histogram of document lengths in tokens.

Texts are tokenized once. Totals, quantiles and context-limit truncation are then derived from
the histogram, which has at most sqrt(2 * tokens) + 1 rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrollup.llm.arrays import struct_array
from dnsrollup.llm.frames import broadcast_with_code, sanitize_utf8, with_arrow_columns
from dnsrollup.llm.tokenizer import Encoder
from dnsrollup.plans.scratch import materialize

# The window is partitioned by length buckets of this width, so no task sorts the whole histogram.
_LENGTH_BUCKET_WIDTH = 1 << 12


def with_token_counts(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, or 0 if it is null or empty."""
    broadcast_encoder = broadcast_with_code(docs, encoder)

    def count_tokens(texts: pa.Array) -> pa.StructArray:
        _, offsets = broadcast_encoder.value.encode(texts)
        return struct_array(n_tokens=np.diff(offsets))

    return with_arrow_columns(docs, count_tokens, "n_tokens BIGINT", sanitize_utf8())


def length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct ``length`` in tokens, with its ``n_docs`` and suffix sums.

    ``docs_above`` and ``tokens_above`` are totals over longer documents, and ``next_length`` is
    their minimum length. ``truncated_tokens`` is the corpus token count after truncating every
    document to this length. ``total_docs`` and ``total_tokens`` are the same in every row.

    Null and empty texts have length 0, rows are not deduplicated, columns other than ``text`` are
    ignored, and empty input returns no rows.
    """
    lengths = with_token_counts(docs.select("text"), encoder)
    histogram = lengths.groupBy(F.col("n_tokens").alias("length")).agg(
        F.count("*").alias("n_docs")
    )
    counts = materialize(histogram, "lengths").selectExpr(
        "*",
        "length * n_docs AS n_tokens",
        f"length DIV {_LENGTH_BUCKET_WIDTH} AS stretch",
    )
    bucket_suffix_sums, total_docs, total_tokens = _compute_bucket_suffix_sums(counts)

    window = Window.partitionBy("stretch").orderBy(F.desc("length"))
    suffix_sums = counts.join(bucket_suffix_sums, "stretch").select(
        "length",
        "n_docs",
        F.coalesce(F.lag("length").over(window), "first_beyond").alias("next_length"),
        *(
            (
                F.sum(count_col).over(window) - F.col(count_col) + F.col(offset_col)
            ).alias(name)
            for name, count_col, offset_col in [
                ("docs_above", "n_docs", "docs_beyond"),
                ("tokens_above", "n_tokens", "tokens_beyond"),
            ]
        ),
        F.lit(total_docs).cast("bigint").alias("total_docs"),
        F.lit(total_tokens).cast("bigint").alias("total_tokens"),
    )
    return suffix_sums.selectExpr(
        "*", f"{_truncated_tokens_sql('length')} AS truncated_tokens"
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return truncation totals for each ``context_limit``.

    ``docs_cut`` counts the truncated documents and ``truncated_tokens`` the tokens that remain.
    """
    is_shortest = "docs_above + n_docs = total_docs"
    limits_df = histogram.withColumn(
        "context_limit", F.explode(F.lit(sorted(set(limits))))
    )
    in_range_df = limits_df.filter(
        "context_limit >= length AND coalesce(context_limit < next_length, true)"
    )
    below_min_df = limits_df.filter(f"context_limit < length AND {is_shortest}")
    return in_range_df.selectExpr(
        "context_limit",
        "docs_above AS docs_cut",
        f"{_truncated_tokens_sql('context_limit')} AS truncated_tokens",
    ).union(
        below_min_df.selectExpr(
            "context_limit", "total_docs", "context_limit * total_docs"
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, for each ``share``, the smallest ``length`` covering that fraction of documents."""
    decimal_probs = F.array(
        *(F.lit(Decimal(str(p))) for p in sorted(set(probabilities)))
    )
    rank = "greatest(ceil(share * total_docs), 1)"
    return (
        histogram.withColumn("share", F.explode(decimal_probs))
        .filter(f"total_docs - docs_above - {rank} BETWEEN 0 AND n_docs - 1")
        .selectExpr("double(share) AS share", "length")
    )


def _truncated_tokens_sql(limit: str) -> str:
    return f"total_tokens - tokens_above + {limit} * docs_above"


def _compute_bucket_suffix_sums(counts: DataFrame) -> tuple[DataFrame, int, int]:
    """Return exclusive suffix sums per length bucket (``stretch``), and document and token totals.

    A text has under 2^31 bytes, which bounds the number of buckets regardless of corpus size.
    """
    buckets = counts.groupBy("stretch").agg(
        F.sum("n_docs"), F.sum("n_tokens"), F.min("length")
    )
    rows = []
    n_docs = 0
    n_tokens = 0
    next_length = None
    for bucket, bucket_docs, bucket_tokens, min_length in sorted(
        buckets.collect(), reverse=True
    ):
        rows.append((bucket, n_docs, n_tokens, next_length))
        n_docs = n_docs + bucket_docs
        n_tokens = n_tokens + bucket_tokens
        next_length = min_length
    schema = (
        "stretch BIGINT, docs_beyond BIGINT, tokens_beyond BIGINT, first_beyond BIGINT"
    )
    return counts.sparkSession.createDataFrame(rows, schema), n_docs, n_tokens
