"""Sentence and word tokenisation that normalises common word obfuscations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dnsrollup.llm.arrays import counts_to_offsets, ranges, segment_sums
from dnsrollup.llm.words import NOT_SPACE, TextBlock, Words, block_slices, byte_class

SENTENCE_WORDS = 16

_ENDS_SENTENCE = np.frombuffer(byte_class(rb"[.!?]"), bool)
_LETTER = np.frombuffer(byte_class(rb"[a-z]"), bool)


@dataclass(frozen=True)
class Sentences:
    """Tokenised texts.

    ``words`` holds indices into ``vocabulary``. ``word_offsets`` groups words into sentences, and
    ``sentence_offsets`` groups sentences into texts.
    """

    vocabulary: pa.Array
    words: np.ndarray
    word_offsets: np.ndarray
    sentence_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split texts into sentences of normalised words.

        A sentence ends at ``.``, ``!``, ``?`` or a newline, or after ``SENTENCE_WORDS`` words.
        Words are lowercased and stripped of non-letters, so ``D.o.L.t`` becomes ``dolt``.
        """
        blocks = [
            cls._of_block(texts[block_slice]) for block_slice in block_slices(texts)
        ]
        if len(blocks) <= 1:
            return blocks[0] if blocks else cls._of_block(texts)
        chunks = (
            pa.DictionaryArray.from_arrays(block.words, block.vocabulary)
            for block in blocks
        )
        words = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            counts_to_offsets(
                np.concatenate([np.diff(block.word_offsets) for block in blocks])
            ),
            counts_to_offsets(
                np.concatenate([np.diff(block.sentence_offsets) for block in blocks])
            ),
        )

    @classmethod
    def _of_block(cls, texts: pa.Array) -> Sentences:
        words = _join_spaced_letters(TextBlock.of(texts).lower().words(NOT_SPACE))
        data = np.frombuffer(words.data, np.uint8)
        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[1:] = _ENDS_SENTENCE[data[words.ends - 1]] | (
            data[words.ends] == ord("\n")
        )
        is_boundary[words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_counts = -(-np.diff(boundaries) // SENTENCE_WORDS)
        starts = np.repeat(boundaries[:-1], chunk_counts) + SENTENCE_WORDS * ranges(
            0, chunk_counts
        )

        raw_words = words.spellings().dictionary_encode()
        lowercased = pc.utf8_lower(raw_words.dictionary.cast(pa.large_string()))
        normalised = pc.replace_substring_regex(
            lowercased, r"\PL+", ""
        ).dictionary_encode()
        return cls(
            normalised.dictionary,
            normalised.indices.to_numpy()[raw_words.indices.to_numpy()],
            np.append(starts, len(words)),
            np.searchsorted(starts, words.offsets),
        )

    def add_up(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary word, over each sentence."""
        return segment_sums(word_values[self.words], self.word_offsets, float)


def _join_spaced_letters(words: Words) -> Words:
    """Merge runs of three or more single letters, such as ``d o l t``, into one word."""
    data = np.frombuffer(words.data, np.uint8)
    is_single_letter = (words.ends - words.starts == 1) & _LETTER[data[words.starts]]
    extends_run = np.zeros(len(words) + 1, bool)
    extends_run[1:-1] = is_single_letter[1:] & is_single_letter[:-1]
    extends_run[words.offsets] = False
    edges = np.flatnonzero(
        ~(extends_run & (np.roll(extends_run, 1) | np.roll(extends_run, -1)))
    )
    starts = words.starts[edges[:-1]]
    ends = words.ends[edges[1:] - 1]
    return Words(words.data, starts, ends, np.searchsorted(edges, words.offsets))
