"""Multinomial logistic regression that predicts a paragraph's licence family from word n-grams.

Features are binary indicators for the unigrams and bigrams of known notices, so a notice is
detected regardless of how much other text its paragraph contains. Class 0 is ``unknown``, which
covers ordinary text and licences outside the known families.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from dnsrollup.llm.arrays import (
    HashSet,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    segment_sums,
)
from dnsrollup.llm.licenses.notices import (
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    OTHER_LICENSE_NAMES,
    LicenseFamily,
)
from dnsrollup.llm.words import LETTER_OR_DIGIT, TextBlock, Words, window_hashes

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.8

_STEPS, _STEP_SIZE, _RIDGE = 120, 1.0, 2e-5


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in CSR format: the indices of nonzero ``columns`` and row ``offsets``."""

    columns: np.ndarray
    offsets: np.ndarray

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        return segment_sums(dense.take(self.columns, axis=0), self.offsets, dense.dtype)

    def rows(self, mask: np.ndarray) -> SparseBinaryMatrix:
        counts = np.diff(self.offsets)
        return SparseBinaryMatrix(
            self.columns[np.repeat(mask, counts)], counts_to_offsets(counts[mask])
        )

    def transposed(self, n_columns: int) -> SparseBinaryMatrix:
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=n_columns)
        return SparseBinaryMatrix(
            offsets_to_parent_indices(self.offsets)[order], counts_to_offsets(counts)
        )


class LicenseModel:
    """Licence classifier trained on family templates, with background paragraphs as ``unknown``.

    A quarter of the augmented and background examples is held out for probability calibration.
    Background paragraphs that match a template are excluded from training.
    """

    def __init__(
        self, families: Mapping[str, LicenseFamily], background: Sequence[str]
    ) -> None:
        self.classes = [UNKNOWN, *families]
        notices = _generate_notice_examples(families)
        hashes, _ = _ngrams(_tokenize([text for text, _ in notices]))
        self._ngrams = HashSet(np.unique(hashes))

        templates = [
            (text, label)
            for label, family in enumerate(families.values(), 1)
            for text in family.names + family.passages
        ]
        self._template_class = np.array([label for _, label in templates])
        features = self.features(_tokenize([text for text, _ in templates]))
        self._template_shares = np.zeros((len(self._ngrams.hashes), len(templates)))
        self._template_shares[
            features.columns, offsets_to_parent_indices(features.offsets)
        ] = 1
        self._template_shares /= self._template_shares.sum(0)

        scores = self.features(_tokenize(background)) @ self._template_shares
        negatives = [
            text for text, row in zip(background, scores) if row.max() < MIN_SIMILARITY
        ]
        self._fit(notices, [*negatives, ""])

    def features(self, paragraphs: Words) -> SparseBinaryMatrix:
        hashes, paragraph_ids = _ngrams(paragraphs)
        positions, feature_ids = self._ngrams.find(hashes)
        pairs = np.sort(paragraph_ids[positions] << 32 | feature_ids)
        pairs = pairs[run_offsets(pairs)[:-1]]
        offsets = np.searchsorted(pairs >> 32, np.arange(len(paragraphs.offsets)))
        return SparseBinaryMatrix(pairs & 0xFFFFFFFF, offsets)

    def probabilities(self, features: SparseBinaryMatrix) -> np.ndarray:
        """Return probabilities with one row per paragraph and one column per ``classes`` entry."""
        return _softmax(features @ self._weights + self._bias)

    def similarities(
        self, features: SparseBinaryMatrix, labels: np.ndarray
    ) -> np.ndarray:
        """Return each paragraph's highest similarity to a template of its class.

        Similarity is containment: the fraction of the template's n-grams found in the paragraph.
        """
        class_mask = self._template_class == labels[:, None]
        return ((features @ self._template_shares) * class_mask).max(axis=1).round(6)

    def _fit(self, notices: list[tuple[str, int]], background: list[str]) -> None:
        rng = np.random.default_rng(0)
        augmented = [
            (f"{background[rng.integers(len(background))]} {text}", label)
            for text, label in notices * 2
        ]
        examples = notices + augmented + [(text, 0) for text in background]
        features = self.features(_tokenize([text for text, _ in examples]))
        labels = np.array([label for _, label in examples])
        held_out = (rng.random(len(labels)) < 0.25) & (
            np.arange(len(labels)) >= len(notices)
        )

        shape = len(self._ngrams.hashes), len(self.classes)
        weights, bias = _fit_logistic_regression(
            features.rows(~held_out), labels[~held_out], shape
        )
        scale, shift = _fit_calibration(
            features.rows(held_out) @ weights + bias, labels[held_out]
        )
        self._weights, self._bias = weights * scale, bias * scale + shift


def _generate_notice_examples(
    families: Mapping[str, LicenseFamily],
) -> list[tuple[str, int]]:
    """Build (text, label) examples from every licence name and passage, once per grant template."""
    unknown = LicenseFamily(OTHER_LICENSE_NAMES, HARD_NEGATIVES)
    return [
        (text, label)
        for label, family in enumerate([unknown, *families.values()])
        for template in GRANT_TEMPLATES
        for text in (*map(template.format, family.names), *family.passages)
    ]


def _tokenize(texts: Sequence[str]) -> Words:
    return (
        TextBlock.of(pa.array(texts, pa.large_string())).lower().words(LETTER_OR_DIGIT)
    )


def _ngrams(paragraphs: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all unigrams and bigrams, and the paragraph index of each."""
    unigrams, bigrams = (
        mix64(hashes) for _, hashes in window_hashes(paragraphs.hashes(), 2)
    )
    row_ids = offsets_to_parent_indices(paragraphs.offsets)
    bigram_starts = np.flatnonzero(row_ids[1:] == row_ids[:-1])
    return np.append(unigrams, bigrams[bigram_starts]), np.append(
        row_ids, row_ids[bigram_starts]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_logistic_regression(
    features: SparseBinaryMatrix, labels: np.ndarray, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases with AdaGrad, whose per-weight rates suit rare and common features."""
    features_t = features.transposed(shape[0])
    targets = np.eye(shape[1], dtype=np.float32)[labels]
    weights = np.zeros((shape[0] + 1, shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-6)
    for _ in range(_STEPS):
        errors = (_softmax(features @ weights + weights[-1]) - targets) / len(labels)
        grad = np.vstack([features_t @ errors + _RIDGE * weights[:-1], errors.sum(0)])
        squared_grad_sum += grad**2
        weights -= _STEP_SIZE * grad / np.sqrt(squared_grad_sum)
    return weights[:-1], weights[-1]


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and the ``unknown`` logit shift that minimize log loss."""
    unknown_one_hot = np.eye(logits.shape[1], dtype=np.float32)[0]

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        probabilities = _softmax(logits * params[0] + params[1])
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).sum()

    scales = np.geomspace(0.5, 2, 9).tolist()
    shifts = np.linspace(-3, 3, 13).tolist()
    return min(
        product(scales, (shift * unknown_one_hot for shift in shifts)), key=log_loss
    )
