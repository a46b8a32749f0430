"""Train a toxicity model on a sample of labelled texts and score every sentence of every text."""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dnsrollup.llm.arrays import sigmoid, struct_array
from dnsrollup.llm.frames import broadcast_with_code, sanitize_utf8, with_arrow_columns
from dnsrollup.llm.toxicity.kernel import LandmarkKernel
from dnsrollup.llm.toxicity.sentences import Sentences
from dnsrollup.llm.toxicity.training import (
    NUM_TEXT_FEATURES,
    calibrate,
    fit_sentence_svm,
    compute_text_features,
)
from dnsrollup.plans.joins import broadcast_if_small
from dnsrollup.plans.scratch import materialize

SAMPLE_TEXTS = 1200
SAMPLE_BYTES = 4 << 20

_OVERSAMPLING_FACTOR = 5
# Bottom-k MinHash signature size. Texts with the same signature are treated as duplicates.
_SIGNATURE_WORDS = 6
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_LENGTH = 48
_PARAMETERS_SCHEMA = pa.schema(
    {
        "landmarks": pa.list_(pa.string()),
        "coefficients": pa.list_(pa.float64()),
        "bias": pa.float64(),
        "calibration": pa.list_(pa.float64()),
    }
)


@dataclass
class ToxicityModel:
    """A sentence-level SVM, with calibration weights that map a text's margins to a probability."""

    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray
    _remembered: dict[str, float] = field(default_factory=dict, init=False, repr=False)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity``, the probability that the ``text`` as a whole is toxic.

        A null or empty text scores like one whose sentences are all clean. Each input row produces
        one output row regardless of its other columns. An existing ``toxicity`` column is replaced.
        """
        broadcast_model = broadcast_with_code(docs, replace(self))

        def score_batch(texts: pa.Array) -> pa.StructArray:
            return struct_array(toxicity=broadcast_model.value.probabilities(texts))

        return with_arrow_columns(docs, score_batch, "toxicity DOUBLE", sanitize_utf8())

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        sentences = Sentences.of(texts)
        margins = sentences.add_up(self._word_values(sentences.vocabulary)) + self.bias
        features = compute_text_features(margins, sentences.sentence_offsets)
        return sigmoid((features * self.calibration).sum(axis=1))

    def _word_values(self, words: pa.Array) -> np.ndarray:
        """Return each word's margin contribution, using a bounded cache per worker process."""
        if len(self._remembered) > _WORD_CACHE_SIZE:
            self._remembered.clear()
        keys = words.to_numpy(zero_copy_only=False)
        values = np.fromiter(
            map(self._remembered.get, keys, repeat(np.nan)), float, len(words)
        )
        misses = np.flatnonzero(np.isnan(values))
        values[misses] = self._kernel.expansion(words.take(misses), self.coefficients)
        cacheable = misses[
            pc.binary_length(words).to_numpy()[misses] <= _MAX_CACHED_WORD_LENGTH
        ]
        self._remembered.update(zip(keys[cacheable], values[cacheable].tolist()))
        return values

    @cached_property
    def _kernel(self) -> LandmarkKernel:
        return LandmarkKernel(self.landmarks)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
    n_landmarks: int = 192,
    cost: float = 1.0,
) -> ToxicityModel:
    """Fit a model on the texts, or single sentences, whose ``doc_id`` has a ``label`` of 1 or 0.

    A single task fits the SVM on at most ``sample_texts`` texts and ``sample_bytes`` bytes per
    class. Texts are sampled by hash and never truncated, and exact and most near duplicates are
    removed. Null ids, texts and labels are ignored. If a class has no words, every score is the
    smoothed fraction of toxic labels, or 0 if there are none.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    valid_labels = valid_labels.selectExpr("doc_id", "int(label) AS label")
    counts_by_label = dict(valid_labels.groupBy("label").count().collect())
    counts = np.array([counts_by_label.get(0, 0), counts_by_label.get(1, 0)])

    def fit(sample: pa.Table) -> pa.Table:
        return _fit_parameters(sample, counts, n_landmarks, cost)

    sample = _sample_training_texts(docs, valid_labels, sample_texts, sample_bytes)
    params = (
        sample.groupBy()
        .applyInArrow(fit, from_arrow_schema(_PARAMETERS_SCHEMA))
        .first()
    )
    if params is None:
        log_odds = math.log(counts[1] / (counts[0] + 1)) if counts[1] else -math.inf
        params = [], [], -1.0, [0.0] * (NUM_TEXT_FEATURES - 1) + [log_odds]
    words, coefficients, bias, calibration = params
    landmarks = pa.array(words, pa.string())
    return ToxicityModel(landmarks, np.array(coefficients), bias, np.array(calibration))


def _fit_parameters(
    table: pa.Table, class_sizes: np.ndarray, n_landmarks: int, cost: float
) -> pa.Table:
    """Return the fitted parameters as a single row, or an empty table if a class has no words."""
    table = table.sort_by([("label", "ascending"), ("signature", "ascending")])
    sample = Sentences.of(table["text"])
    labels = table["label"].to_numpy()
    if set(labels[np.diff(sample.sentence_offsets) > 0].tolist()) != {0, 1}:
        return _PARAMETERS_SCHEMA.empty_table()

    svm, margins = fit_sentence_svm(sample, labels == 1, n_landmarks, cost)
    weights = (class_sizes / np.bincount(labels) * len(labels) / class_sizes.sum())[
        labels
    ]
    calibration = calibrate(
        compute_text_features(margins, sample.sentence_offsets), labels, weights
    )
    values = svm.kernel.landmarks.to_pylist(), svm.coefficients, svm.bias, calibration
    return pa.table([[value] for value in values], schema=_PARAMETERS_SCHEMA)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Return a deduplicated sample of at most ``max_texts`` texts and ``max_bytes`` per class.

    Ids are oversampled so that a large group of duplicates cannot fill the sample.
    """
    sampled_ids = materialize(
        _limit_per_class(labels, "doc_id", _OVERSAMPLING_FACTOR * max_texts), "drawn"
    )
    size = F.octet_length("text")
    hashes = F.transform(F.split("text", r"\s+"), lambda word: F.xxhash64(word))
    signature = F.slice(F.sort_array(F.array_distinct(hashes)), 1, _SIGNATURE_WORDS)
    deduplicated_df = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_ids), "doc_id")
        .select("label", sanitize_utf8().alias("text"))
        .groupBy("label", F.xxhash64(signature).alias("signature"))
        .agg(F.min("text").alias("text"))
        .where(size <= max_bytes)
    )
    return (
        _limit_per_class(materialize(deduplicated_df, "sample"), "signature", max_texts)
        .withColumn(
            "so_far", F.sum(size).over(Window.partitionBy("label").orderBy("signature"))
        )
        .where(F.col("so_far") <= max_bytes)
    )


def _limit_per_class(df: DataFrame, key: str, limit: int) -> DataFrame:
    clean_df, toxic_df = (
        df.where(f"label = {label}").orderBy(F.xxhash64(key)) for label in (0, 1)
    )
    return clean_df.limit(limit).union(toxic_df.limit(limit))
