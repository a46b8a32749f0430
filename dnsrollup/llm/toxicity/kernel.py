"""The gap-weighted subsequence kernel between words and a fixed set of landmark words.

Two words are similar if they share subsequences of three symbols, where word boundaries count as
symbols. A subsequence may skip up to two symbols, with a penalty for each gap, so a word with
inserted characters stays close to the original. See Lodhi et al., "Text classification using
string kernels", JMLR 2, 2002. Weights also decay with the start position, so a word's stem
contributes more than its suffix. The kernel is normalised and raised to a power, which keeps it
positive definite and makes the contribution of unrelated words negligible. The kernel between
two sentences is the sum over their word pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dnsrollup.llm.arrays import ranges, run_offsets, segment_sums
from dnsrollup.llm.words import NOT_SPACE, TextBlock

GAP_DECAY = 0.7
PLACES_PER_GAP = 3
DEGREE = 4

# Longer words are split into pieces of this size, so scripts without spaces are fully processed.
_PIECE_BYTES = 24
_PIECE_BATCH_SIZE = 512
# Offsets of a subsequence's second and third symbols, relative to its first.
_SHAPES = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
# Weights decay by this factor per step: one step per position from the word start, several per gap.
_STEP_DECAY = GAP_DECAY ** (1 / PLACES_PER_GAP)
_WEIGHTS = np.float32(_STEP_DECAY) ** np.arange(64, dtype=np.float32)


class LandmarkKernel:
    """Stores a matrix of normalised weights, indexed by subsequence and landmark."""

    def __init__(self, landmarks: pa.Array) -> None:
        self.landmarks = landmarks
        batches = list(_subsequences(landmarks))
        vocab = np.unique(
            np.concatenate([[0], *(codes.ravel() for _, codes, _ in batches)])
        )
        prefixes = np.unique(vocab >> 8)
        self._by_opening = np.zeros(1 << 16, np.int32)
        self._by_opening[prefixes] = np.arange(1, len(prefixes) + 1) << 8
        self._by_last = np.zeros((len(prefixes) + 1) << 8, np.int32)
        self._by_last[self._by_opening[vocab >> 8] | vocab & 0xFF] = np.arange(
            len(vocab)
        )
        self._weights = np.zeros((len(vocab), len(landmarks)), np.float32)
        for word_idx, codes, steps in batches:
            np.add.at(
                self._weights, (self._rows(codes), word_idx[:, None]), _WEIGHTS[steps]
            )
        self._weights /= np.linalg.norm(self._weights, axis=0).clip(min=1)

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        values = np.zeros((len(words), len(self.landmarks)), np.float32)
        for word_idx, kernel_values in self._by_piece(words):
            values[word_idx] += kernel_values
        return values

    def expansion(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ coefficients`` without materialising the full matrix."""
        values = np.zeros(len(words))
        for word_idx, kernel_values in self._by_piece(words):
            values[word_idx] += np.einsum(
                "wl,l->w", kernel_values, coefficients.astype(np.float32)
            )
        return values

    def nystroem_map(self) -> np.ndarray:
        """Return the projection from landmark similarities to Nystroem kernel features."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.landmarks).astype(float)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def _rows(self, codes: np.ndarray) -> np.ndarray:
        """Look up weight rows by two-symbol prefix, then last symbol. Unknown codes map to row 0."""
        return self._by_last[self._by_opening[codes >> 8] | codes & 0xFF]

    def _by_piece(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for word_idx, codes, steps in _subsequences(words):
            rows = self._rows(codes.T).astype(np.intp)
            products = np.zeros((len(word_idx), len(self.landmarks)), np.float32)
            for step in range(steps.max(), -1, -1):
                products *= _STEP_DECAY
                for row in rows[steps == step]:
                    products += self._weights.take(row, axis=0)
            products /= _norms(codes, steps)[:, None]
            powers = products.copy()
            for _ in range(DEGREE - 1):
                powers *= products
            offsets = run_offsets(word_idx)
            if len(offsets) <= len(word_idx):
                word_idx = word_idx[offsets[:-1]]
                powers = segment_sums(powers, offsets, np.float32)
            yield word_idx, powers


def _subsequences(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, subsequence codes and decay steps for batches of equal-length pieces.

    Consecutive repeated letters are collapsed, so ``doooolt`` becomes ``dolt``.
    """
    block = TextBlock.of(words)
    data = np.frombuffer(block.data, np.uint8)
    run_starts = np.flatnonzero((data != np.roll(data, 1)) | (data == ord("\n")))
    data = data[run_starts]
    spans = TextBlock(data.tobytes(), np.searchsorted(run_starts, block.offsets)).words(
        NOT_SPACE
    )

    n_pieces = -((spans.starts - spans.ends) // _PIECE_BYTES)
    starts = np.repeat(spans.starts, n_pieces) + _PIECE_BYTES * ranges(0, n_pieces)
    sizes = (np.repeat(spans.ends, n_pieces) - starts).clip(max=_PIECE_BYTES)
    word_idx = np.repeat(spans.text_of(np.arange(len(spans))), n_pieces)
    for size in np.unique(sizes).tolist():
        positions = [(i, i + b, i + c) for b, c in _SHAPES for i in range(size + 2 - c)]
        first, second, third = np.array(positions).T
        steps = (PLACES_PER_GAP * (third - first - 2) + first).astype(np.int32)
        pieces = np.flatnonzero(sizes == size)
        for batch in np.array_split(pieces, -(-len(pieces) // _PIECE_BATCH_SIZE)):
            symbols = np.full((len(batch), size + 2), ord(" "), np.int32)
            symbols[:, 1:-1] = data[starts[batch, None] + np.arange(size)]
            codes = (
                symbols[:, first] << 16 | symbols[:, second] << 8 | symbols[:, third]
            )
            yield word_idx[batch], codes, steps


def _norms(codes: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, after summing the weights of identical subsequences."""
    sorted_keys = np.sort(codes << 6 | steps, axis=1).ravel()
    row_idx = np.repeat(np.arange(len(codes), dtype=np.int32), codes.shape[1])
    run_starts = run_offsets(sorted_keys >> 6, row_idx)[:-1]
    weights = np.add.reduceat(_WEIGHTS[sorted_keys & 63], run_starts)
    return np.sqrt(np.bincount(row_idx[run_starts], weights * weights)).astype(
        np.float32
    )
