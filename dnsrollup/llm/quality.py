"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over transformed statistics of the full text. High-quality text
has low variance and low-quality text high variance, so separating them needs a quadratic decision
boundary. See Friedman, "Regularized discriminant analysis", JASA 84(405), 1989.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrollup.llm.arrays import (
    list_array,
    mix64,
    offsets_to_parent_indices,
    struct_array,
    segment_sums,
)
from dnsrollup.llm.frames import with_arrow_columns
from dnsrollup.llm.words import NOT_SPACE, TextBlock, byte_class, window_hashes

_BYTE_CLASSES = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "symbols": byte_class(rb"[!#$%&*<>\\^{|}~]"),
    "punctuation": byte_class(rb"[.,;:?]"),
}
STATISTICS = (
    "log_words",
    "brevity",
    "word_length",
    "short_words",
    "doubled_words",
    "repeated_trigrams",
    *_BYTE_CLASSES,
)

# Prevents a feature with zero variance in the training data from dominating every score.
_MIN_VARIANCE = 1e-3


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` array with the ``STATISTICS`` of ``text``, treating null as empty."""

    def compute_statistics(texts: pa.Array) -> pa.StructArray:
        values = document_statistics(texts)
        offsets = np.arange(len(values) + 1) * len(STATISTICS)
        return struct_array(statistics=list_array(offsets, values.ravel()))

    return with_arrow_columns(
        docs, compute_statistics, "statistics ARRAY<DOUBLE>", "text"
    )


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text.

    To stabilise variance, sizes are log-transformed and proportions use the arcsine square root.
    """
    block = TextBlock.of(texts)
    words = block.words(NOT_SPACE)
    n_words = words.counts()
    word_lengths = words.ends - words.starts
    doc_idx = offsets_to_parent_indices(words.offsets)
    n_bytes = segment_sums(word_lengths, words.offsets)

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + 1)))

    hashes = words.hashes()
    doubled_word_docs = doc_idx[1:][
        (hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    ]
    *_, (_, trigrams) = window_hashes(hashes, 3)
    trigram_keys = doc_idx << 40 | (mix64(trigrams) >> np.uint64(24)).view(np.int64)
    trigram_keys = np.sort(trigram_keys[:-2][doc_idx[2:] == doc_idx[:-2]])
    repeated_trigram_docs = (
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40
    )

    matches = (
        np.flatnonzero(block.marks(members)) for members in _BYTE_CLASSES.values()
    )
    return np.column_stack(
        [
            np.log1p(n_words),
            1 / np.sqrt(1 + n_words),
            np.log1p(n_bytes / n_words.clip(min=1)),
            arcsine_ratio(segment_sums(word_lengths <= 3, words.offsets), n_words),
            arcsine_ratio(
                np.bincount(doubled_word_docs, minlength=len(texts)), n_words
            ),
            arcsine_ratio(
                np.bincount(repeated_trigram_docs, minlength=len(texts)), n_words
            ),
            *(
                arcsine_ratio(np.diff(np.searchsorted(pos, block.offsets)), n_bytes)
                for pos in matches
            ),
        ]
    )


@dataclass(frozen=True)
class ClassDensity:
    """A prior-weighted Gaussian whose covariance is stored as an inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> ClassDensity:
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, stats_col: str) -> Column:
        """Return the weighted log density of an array column, up to a class-independent constant."""

        def whitening_sql(row: np.ndarray) -> str:
            terms = (
                f"{weight:.17e}D * {stats_col}[{i}]" for i, weight in enumerate(row)
            )
            return f"{' + '.join(terms)} + {-row @ self.mean:.17e}D"

        mahalanobis = " + ".join(
            f"pow({whitening_sql(row)}, 2)" for row in self.whitening
        )
        return float(self.log_weight) - F.expr(mahalanobis) / 2


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    @classmethod
    def fit(
        cls, train_df: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
    ) -> QualityModel:
        """Fit the model on all rows with ``statistics`` and a ``label`` of 1 (good) or 0 (poor).

        Each class covariance is shrunk toward the pooled covariance by ``pooling``, then toward the
        diagonal of the overall variances by ``shrinkage``. Rows with any other label, including
        null, are ignored, and rows are not deduplicated. If a class has no rows, every score is the
        smoothed fraction of good rows, which is 0.5 when both classes are empty.
        """
        counts, sums, product_sums = _class_moments(train_df)
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            standard_normal = np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
            return cls(*(ClassDensity.of(*standard_normal, prior) for prior in priors))

        means = sums / counts[:, None]
        scatters = product_sums - sums[:, :, None] * means[:, None, :]
        pooled_cov = scatters.sum(0) / counts.sum()
        variances = np.diag(product_sums.sum(0)) / counts.sum() - np.square(
            sums.sum(0) / counts.sum()
        )
        blended_covs = (1 - pooling) * scatters / counts[
            :, None, None
        ] + pooling * pooled_cov
        shrunk_covs = (1 - shrinkage) * blended_covs + np.diag(
            shrinkage * variances + _MIN_VARIANCE
        )
        return cls(*map(ClassDensity.of, means, shrunk_covs, priors))

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Add ``quality``, the probability of the good class, to the output of ``with_statistics``.

        Every row is scored, including empty texts. An existing ``quality`` column is replaced.
        """
        poor_log_odds = self.poor.log_density("statistics") - self.good.log_density(
            "statistics"
        )
        return stats_df.withColumn("quality", 1 / (1 + F.exp(poor_log_odds)))


def _class_moments(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row count, feature sums and sums of pairwise feature products for each class."""
    size = len(STATISTICS) + 1
    moments_df = (
        train_df.filter("label IN (0, 1)")
        .selectExpr("int(label) AS label", "array_prepend(statistics, 1D) AS x")
        .selectExpr("*", "posexplode(x) AS (row, factor)")
        .groupBy("label", "row")
        .agg(*(F.sum(F.col("factor") * F.col("x")[column]) for column in range(size)))
    )
    moments = np.zeros((2, size, size))
    for label, row, *values in moments_df.collect():
        moments[label, row] = values
    return moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:]
