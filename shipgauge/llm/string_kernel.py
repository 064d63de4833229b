"""A gap-weighted subsequence kernel on words, and its Nystroem approximation.

Following Lodhi et al., "Text classification using string kernels" (2002), two words are similar if
they share character subsequences. Every skipped character decays a subsequence's weight, so an
inserted character lowers the similarity without eliminating the match.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd

SUBSEQUENCE_LETTERS = 3
MAX_GAP = 3
GAP_DECAY = 0.6

_WORDS_PER_BLOCK = 1024
_CODE_POINT_BITS = 21


class SubsequenceFeatures(NamedTuple):
    """Sparse unit vectors as (word index, subsequence code, weight) arrays, ordered by word."""

    words: np.ndarray
    codes: np.ndarray
    weights: np.ndarray


def extract_subsequence_features(words: Sequence[str]) -> Iterator[SubsequenceFeatures]:
    """Yield feature vectors in blocks of equal-length words. Word boundaries count as characters."""
    indices_by_length = defaultdict(list)
    for index, word in enumerate(words):
        indices_by_length[len(word) + 2].append(index)
    for length, indices in indices_by_length.items():
        positions = _subsequence_positions(length)
        decays = GAP_DECAY ** (
            positions[:, -1] - positions[:, 0] + 1 - SUBSEQUENCE_LETTERS
        )
        for start in range(0, len(indices), _WORDS_PER_BLOCK):
            block = indices[start : start + _WORDS_PER_BLOCK]
            code_points = np.array([f" {words[index]} " for index in block]).view(
                np.uint32
            )
            rows, codes, weights = _aggregate_subsequence_weights(
                code_points.reshape(-1, length), positions, decays
            )
            yield SubsequenceFeatures(np.array(block)[rows], codes, weights)


class WordScorer(NamedTuple):
    """A linear model over landmark kernel values, precomputed as one weight per subsequence."""

    codes: pd.Index
    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the decision function value for each word."""
        weights = np.append(self.weights, 0)
        result = np.full(len(words), self.bias)
        for block in extract_subsequence_features(words):
            word_starts = np.flatnonzero(np.diff(block.words, prepend=-1))
            terms = block.weights * weights[self.codes.get_indexer(block.codes)]
            result[block.words[word_starts]] += np.add.reduceat(terms, word_starts)
        return result


class Nystroem:
    """Maps words to low-dimensional vectors whose dot products approximate the kernel."""

    def __init__(self, landmarks: Sequence[str]):
        word_indices, codes, weights = map(
            np.concatenate, zip(*extract_subsequence_features(landmarks))
        )
        self._codes = pd.Index(np.unique(codes))
        self._landmarks = np.zeros((len(self._codes), len(landmarks)), np.float32)
        self._landmarks[self._codes.get_indexer(codes), word_indices] = weights
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(landmarks))
        above_tolerance = eigenvalues > 1e-4
        self._projection = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the exact kernel matrix between the words and the landmarks."""
        result = np.zeros((len(words), self._landmarks.shape[1]))
        for block in extract_subsequence_features(words):
            rows = self._codes.get_indexer(block.codes)
            weights = np.where(rows < 0, 0, block.weights).astype(np.float32)
            bounds = np.flatnonzero(
                np.diff(block.words, prepend=-1, append=-1)
            ).tolist()
            for word_slice in map(slice, bounds, bounds[1:]):
                result[block.words[word_slice.start]] = (
                    weights[word_slice] @ self._landmarks[rows[word_slice]]
                )
        return result

    def embed(self, words: Sequence[str]) -> np.ndarray:
        """Return one embedding vector per word."""
        return self.kernel(words) @ self._projection

    def scorer(self, weights: np.ndarray, bias: float) -> WordScorer:
        """Build a scorer for ``embed(words) @ weights + bias``.

        The cost of scoring is independent of the number of landmarks.
        """
        return WordScorer(
            self._codes, self._landmarks @ (self._projection @ weights), bias
        )


def _subsequence_positions(length: int) -> np.ndarray:
    """Return the positions of all subsequences that skip at most ``MAX_GAP`` characters."""
    tail_offsets = combinations(
        range(1, SUBSEQUENCE_LETTERS + MAX_GAP), SUBSEQUENCE_LETTERS - 1
    )
    patterns = np.array([(0, *offsets) for offsets in tail_offsets])
    positions = (np.arange(length)[:, None, None] + patterns).reshape(
        -1, SUBSEQUENCE_LETTERS
    )
    return positions[positions[:, -1] < length]


def _aggregate_subsequence_weights(
    code_points: np.ndarray, positions: np.ndarray, decays: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum the weights of each subsequence in each row of code points, then L2-normalize."""
    code_points = code_points.astype(np.int64)
    codes = np.zeros((len(code_points), len(positions)), np.int64)
    for char_positions in positions.T:
        codes <<= _CODE_POINT_BITS
        codes |= code_points.take(char_positions, axis=1)
    order = codes.argsort(axis=1)
    codes = np.take_along_axis(codes, order, axis=1)
    group_starts = np.flatnonzero(np.diff(codes, axis=1, prepend=-1))
    rows = group_starts // len(positions)
    weights = np.add.reduceat(decays[order.ravel()], group_starts)
    return (
        rows,
        codes.ravel()[group_starts],
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )
