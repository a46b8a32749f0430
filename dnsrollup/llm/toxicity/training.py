"""Training of the sentence-level SVM on a bounded sample of labelled texts.

Every sentence of a clean text is clean, while only some sentences of a toxic text are toxic. Its
top-scoring sentences serve as positive examples and are reselected after each fit. See Andrews,
Tsochantaridis and Hofmann, "Support vector machines for multiple-instance learning", NIPS 2002.
With one sentence per text, this reduces to a standard SVM. Positive examples are augmented by
inserting a character at random positions, so the decision boundary covers obfuscated spellings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dnsrollup.llm.arrays import (
    counts_to_offsets,
    offsets_to_parent_indices,
    ranges,
    sigmoid,
    segment_sums,
)
from dnsrollup.llm.toxicity.kernel import LandmarkKernel
from dnsrollup.llm.toxicity.landmarks import choose_landmarks
from dnsrollup.llm.toxicity.sentences import Sentences

_TRAINING_PASSES = 3
_CLEAN_SENTENCES_PER_PASS = 3000
_SENTENCE_BATCH_SIZE = 2000
_TOP_K_SENTENCES = 3
_NUM_OBFUSCATIONS = 3
_NEWTON_STEPS = 25
_CALIBRATION_RIDGE = 0.02

NUM_TEXT_FEATURES = _TOP_K_SENTENCES + 2


@dataclass(frozen=True)
class SentenceSVM:
    """SVM that scores a sentence as ``bias`` plus its words' kernel expansions over landmarks."""

    kernel: LandmarkKernel
    coefficients: np.ndarray
    bias: float

    def word_values(self, words: pa.Array) -> np.ndarray:
        return self.kernel.expansion(words, self.coefficients)


def fit_sentence_svm(
    sample: Sentences, is_toxic: np.ndarray, n_landmarks: int, cost: float
) -> tuple[SentenceSVM, np.ndarray]:
    """Fit the SVM on per-text labels and return the model and its margin for every sentence."""
    rng = np.random.default_rng(0)
    sentence_to_text = offsets_to_parent_indices(sample.sentence_offsets)
    word_values, kernel = choose_landmarks(sample, is_toxic, n_landmarks)
    feature_map = kernel.nystroem_map().astype(np.float32)
    margins = sample.add_up(word_values) - 1

    clean_ids = np.flatnonzero(~is_toxic[sentence_to_text])
    negatives = rng.permutation(clean_ids)[:_CLEAN_SENTENCES_PER_PASS]
    for _ in range(_TRAINING_PASSES):
        hard_negatives = clean_ids[
            np.argsort(-margins[clean_ids], kind="stable")[:_CLEAN_SENTENCES_PER_PASS]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        order, ranks = _rank_sentences_by_margin(margins, sample.sentence_offsets)
        is_selected = (ranks == 0) | ((ranks < _TOP_K_SENTENCES) & (margins[order] > 0))
        positives = order[is_selected & is_toxic[sentence_to_text]]

        original = _similarities(kernel, sample, positives)
        augmented = [
            original + _obfuscation_deltas(kernel, sample, positives, word_values, rng)
            for _ in range(_NUM_OBFUSCATIONS)
        ]
        rows = np.concatenate(
            [original, *augmented, _similarities(kernel, sample, negatives)]
        )
        labels = np.where(np.arange(len(rows)) < len(rows) - len(negatives), 1.0, -1.0)
        weights = solve_svm(rows @ feature_map, labels, cost)
        model = SentenceSVM(kernel, feature_map @ weights[:-1], weights[-1])
        word_values = model.word_values(sample.vocabulary)
        margins = sample.add_up(word_values) + model.bias
    return model, margins


def solve_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Minimise the squared hinge loss with Newton's method and return the weights, bias last."""
    signed_features = np.column_stack([features, np.ones(len(labels))])
    signed_features *= labels[:, None]
    ridge = np.append(np.ones(features.shape[1]), 1e-6) / (2 * cost)

    def loss(weights: np.ndarray) -> float:
        return (
            ridge @ weights**2
            + np.square((1 - signed_features @ weights).clip(min=0)).sum()
        )

    weights = np.zeros(len(ridge))
    for _ in range(_NEWTON_STEPS):
        hessian = np.diag(ridge)
        rhs = np.zeros(len(ridge))
        for batch in np.array_split(
            signed_features, len(signed_features) // _SENTENCE_BATCH_SIZE + 1
        ):
            support_vectors = batch[batch @ weights < 1]
            hessian += support_vectors.T @ support_vectors
            rhs += support_vectors.sum(0)
        step = np.linalg.solve(hessian, rhs) - weights
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(4)), key=loss
        )
        if loss(new_weights) > loss(weights) * (1 - 1e-6):
            break
        weights = new_weights
    return weights


def compute_text_features(
    margins: np.ndarray, sentence_offsets: np.ndarray
) -> np.ndarray:
    """Return per-text features: top sentence scores, toxic sentence density and an intercept.

    Scores are margins measured from -1, where a sentence is confidently clean. They saturate for
    margins above 1.
    """
    scores = np.tanh((margins + 1).clip(min=0) / 2)
    order, ranks = _rank_sentences_by_margin(margins, sentence_offsets)
    is_top = ranks < _TOP_K_SENTENCES
    top_scores = np.zeros((len(sentence_offsets) - 1, _TOP_K_SENTENCES))
    top_scores[offsets_to_parent_indices(sentence_offsets)[is_top], ranks[is_top]] = (
        scores[order[is_top]]
    )
    density = segment_sums(scores**4, sentence_offsets, float) / (
        np.diff(sentence_offsets) + 1
    )
    return np.column_stack([top_scores, density**0.25, np.ones(len(top_scores))])


def calibrate(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit weighted Platt scaling and return the coefficients that map features to log odds."""
    ridge = np.append(np.full(features.shape[1] - 1, _CALIBRATION_RIDGE), 1e-6)
    coefficients = np.zeros(len(ridge))
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probs - is_toxic)) + ridge * coefficients
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + np.diag(ridge)
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _similarities(
    kernel: LandmarkKernel, sample: Sentences, sentence_ids: np.ndarray
) -> np.ndarray:
    """Compute the kernel matrix between the given sentences and the landmarks."""
    rows = []
    for batch in np.array_split(
        sentence_ids, len(sentence_ids) // _SENTENCE_BATCH_SIZE + 1
    ):
        counts = np.diff(sample.word_offsets)[batch]
        word_ids = sample.words[ranges(sample.word_offsets[batch], counts)]
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        word_similarities = kernel.similarities(sample.vocabulary.take(unique_ids))
        rows.append(
            segment_sums(
                word_similarities[inverse], counts_to_offsets(counts), np.float32
            )
        )
    return np.concatenate(rows)


def _obfuscation_deltas(
    kernel: LandmarkKernel,
    sample: Sentences,
    sentence_ids: np.ndarray,
    word_values: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the similarity change from inserting a symbol into each sentence's most toxic word."""
    bounds = zip(
        sample.word_offsets[sentence_ids], sample.word_offsets[sentence_ids + 1]
    )
    top_word_ids = [
        max(sample.words[start:stop], key=word_values.__getitem__)
        for start, stop in bounds
    ]
    words = sample.vocabulary.take(np.array(top_word_ids, np.int64))
    insertions = [
        (word, rng.integers(1, max(len(word), 2))) for word in words.to_pylist()
    ]
    obfuscated = pa.array(
        [f"{word[:pos]}_{word[pos:]}" for word, pos in insertions], pa.string()
    )
    return kernel.similarities(obfuscated) - kernel.similarities(words)


def _rank_sentences_by_margin(
    margins: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sentence indices sorted by descending margin within each text, and 0-based ranks."""
    return np.lexsort((-margins, offsets_to_parent_indices(offsets))), ranges(
        0, np.diff(offsets)
    )
