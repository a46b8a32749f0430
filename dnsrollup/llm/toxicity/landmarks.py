"""Nystroem landmark selection: toxic indicator words and the clean words most similar to them.

An insult has many inflections, each of which may be too rare to be statistically significant.
Counts are therefore also pooled by prefix, so a stem can be an indicator just like a whole word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dnsrollup.llm.arrays import offsets_to_parent_indices
from dnsrollup.llm.toxicity.kernel import LandmarkKernel
from dnsrollup.llm.toxicity.sentences import Sentences

# Stem lengths in tie-break order: on equal gain, the first wins. None means the whole word.
STEM_LETTERS = (None, 8, 7, 6, 5, 4, 3)
_FORMS_PER_STEM = 6


@dataclass
class _StemIndex:
    """Index of the stems of one length. ``text`` and ``stem`` pair toxic texts with their stems."""

    of_word: np.ndarray
    text: np.ndarray
    stem: np.ndarray
    purity: np.ndarray
    strength: np.ndarray

    @classmethod
    def count(
        cls,
        stems: pa.Array,
        text_ids: np.ndarray,
        word_ids: np.ndarray,
        is_toxic: np.ndarray,
    ) -> _StemIndex:
        encoded = stems.dictionary_encode()
        word_to_stem = encoded.indices.to_numpy()
        n_stems = len(encoded.dictionary)
        text_ids, stem_ids = _distinct_pairs(text_ids, word_to_stem[word_ids], n_stems)
        clean_counts = np.bincount(stem_ids[~is_toxic[text_ids]], minlength=n_stems)
        text_ids, stem_ids = text_ids[is_toxic[text_ids]], stem_ids[is_toxic[text_ids]]
        toxic_counts = np.bincount(stem_ids, minlength=n_stems)

        expected = (clean_counts + 1) * len(stem_ids) / max(clean_counts.sum(), 1)
        purity = (1 - expected / toxic_counts.clip(min=1)).clip(min=0) ** 4
        strength = _significance(toxic_counts, clean_counts).clip(0.01, 2) ** 4
        is_candidate = purity[stem_ids] > 0
        return cls(
            word_to_stem,
            text_ids[is_candidate],
            stem_ids[is_candidate],
            purity,
            strength,
        )

    def best(self, text_weights: np.ndarray) -> tuple[float, int]:
        """Return the highest coverage gain and the ID of the stem that achieves it."""
        gains = (
            np.bincount(self.stem, text_weights[self.text], len(self.purity))
            * self.purity
        )
        return gains.max(), gains.argmax()


def choose_landmarks(
    sample: Sentences, is_toxic: np.ndarray, n_landmarks: int
) -> tuple[np.ndarray, LandmarkKernel]:
    """Return per-word indicator strengths and a kernel over indicators and similar clean words.

    A strength below 1 may be due to chance, and only makes a sentence represent its text if the
    text has no higher-scoring sentence.
    """
    vocabulary = sample.vocabulary
    word_to_text = offsets_to_parent_indices(
        sample.word_offsets[sample.sentence_offsets]
    )
    text_ids, word_ids = _distinct_pairs(word_to_text, sample.words, len(vocabulary))
    strengths, selected = _greedy_set_cover(
        vocabulary, text_ids, word_ids, is_toxic, -(-n_landmarks // 2)
    )

    similarity = LandmarkKernel(vocabulary.take(selected)).expansion(
        vocabulary, strengths[selected]
    )
    clean_counts = np.bincount(word_ids[~is_toxic[text_ids]], minlength=len(vocabulary))
    hardness = np.where(strengths > 0, 0, similarity**2 * np.log1p(clean_counts))
    hard_negatives = np.argsort(-hardness, kind="stable")[: n_landmarks - len(selected)]
    landmarks = np.append(selected, hard_negatives[hardness[hard_negatives] > 0])
    return strengths, LandmarkKernel(vocabulary.take(landmarks))


def _greedy_set_cover(
    vocabulary: pa.Array,
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    is_toxic: np.ndarray,
    n_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily cover the toxic texts with indicators; return word strengths and selected word IDs.

    A text's weight is halved for each indicator that covers it, so near-duplicates cannot dominate
    the selection. A statistically significant stem is represented by its most frequent word forms.
    """
    stem_indexes = [
        _StemIndex.count(
            pc.utf8_slice_codeunits(vocabulary, 0, length), text_ids, word_ids, is_toxic
        )
        for length in STEM_LETTERS
    ]
    toxic_counts = np.bincount(word_ids[is_toxic[text_ids]], minlength=len(vocabulary))
    text_weights = np.ones(len(is_toxic))
    strengths = np.zeros(len(vocabulary))
    selected = []
    while len(selected) < n_words:
        candidates = ((*index.best(text_weights), index) for index in stem_indexes)
        gain, stem_id, index = max(candidates, key=lambda candidate: candidate[0])
        if not gain:
            break
        forms = np.flatnonzero(index.of_word == stem_id)
        strengths[forms] = index.strength[stem_id]
        text_weights[index.text[index.stem == stem_id]] /= 2
        for other_index in stem_indexes:
            other_index.purity[other_index.of_word[forms]] = 0
        forms = forms[np.argsort(-toxic_counts[forms], kind="stable")]
        top_forms = forms[: _FORMS_PER_STEM if index.strength[stem_id] >= 1 else 1]
        selected += top_forms[toxic_counts[top_forms] > 0].tolist()
    return strengths, np.array(selected[:n_words], np.int64)


def _distinct_pairs(
    text_ids: np.ndarray, item_ids: np.ndarray, n_items: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_ids * n_items + item_ids)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_items)


def _significance(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
    """Return each stem's log-likelihood ratio, normalised by the maximum expected by chance."""
    counts = np.stack([toxic_counts, clean_counts]) + 1e-9
    expected = counts.sum(0) * counts.sum(1, keepdims=True) / counts.sum()
    return (counts * np.log(counts / expected)).sum(0) / np.log(
        np.count_nonzero(toxic_counts) + 1
    )
