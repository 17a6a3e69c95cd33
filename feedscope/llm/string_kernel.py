"""String subsequence kernel for measuring word similarity (Lodhi et al. 2002)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

from feedscope.llm.texts import (
    PackedStrings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Subsequences are three characters long, counting word boundary markers. Each may skip up to
# MAX_SKIPPED characters, and every skipped character multiplies its weight by DECAY.
MAX_SKIPPED, DECAY = 2, 0.7

# Exponent applied to the cosine similarity to downweight words that only share a syllable.
DEGREE = 3

_CHARACTER_BATCH_SIZE = 2**12
_WORD_START, _WORD_END = 1, 2


class SubsequenceKernel:
    """Normalised subsequence kernel between input words and a fixed set of `landmarks`."""

    def __init__(self, landmarks: list[str]) -> None:
        landmark_ids, subsequences, weights = _extract_subsequence_features(
            PackedStrings.of(landmarks)
        )
        order = np.argsort(subsequences)
        unique_subsequences, landmark_counts = np.unique(
            subsequences, return_counts=True
        )
        self._known = pd.Index(unique_subsequences)
        self._holders = np.append(landmark_counts, 0)
        self._firsts = lengths_to_offsets(landmark_counts)
        self._size = len(landmarks)
        self._landmarks = landmark_ids[order]
        self._weights = weights[order]

    def blocks(self, words: list[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of rows."""
        batch_ids = (
            lengths_to_offsets([len(word) for word in words])[:-1]
            // _CHARACTER_BATCH_SIZE
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(words)]
        ):
            word_ids, subsequences, weights = _extract_subsequence_features(
                PackedStrings.of(words[start:end])
            )
            feature_ids = self._known.get_indexer(subsequences)
            match_counts = self._holders[feature_ids]
            matches = concat_ranges(self._firsts[feature_ids], match_counts)
            flat_indices = (
                np.repeat(word_ids * self._size, match_counts)
                + self._landmarks[matches]
            )
            products = np.repeat(weights, match_counts) * self._weights[matches]
            cosines = np.bincount(flat_indices, products, (end - start) * self._size)
            yield math.prod([cosines] * DEGREE).reshape(end - start, self._size)

    def matrix(self, words: list[str]) -> np.ndarray:
        """Return the full kernel matrix as float32."""
        return np.vstack([block.astype(np.float32) for block in self.blocks(words)])


def _extract_subsequence_features(
    words: PackedStrings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse, L2-normalised word features as (word index, subsequence, weight) arrays."""
    num_words = len(words.bounds) - 1
    markers = np.tile([_WORD_START, _WORD_END], num_words)
    codes = np.insert(
        words.codes.astype(np.int64), np.repeat(words.bounds, 2)[1:-1], markers
    )
    char_to_word = offsets_to_segment_ids(words.bounds + 2 * np.arange(num_words + 1))
    features = []
    for skipped in range(MAX_SKIPPED + 1):
        last = 2 + skipped
        starts = np.flatnonzero(char_to_word[:-last] == char_to_word[last:])
        for middle in range(1, last):
            packed_codes = (
                codes[starts] << 42
                | codes[starts + middle] << 21
                | codes[starts + last]
            )
            features.append(
                (
                    char_to_word[starts],
                    packed_codes,
                    np.full(len(starts), DECAY**skipped),
                )
            )
    word_ids, packed_codes, weights = map(np.concatenate, zip(*features))

    feature_ids, subsequences = pd.factorize(packed_codes)
    pair_ids, pairs = pd.factorize(word_ids << 32 | feature_ids)
    word_ids = pairs >> 32
    weights = np.bincount(pair_ids, weights)
    norms = np.sqrt(np.bincount(word_ids, weights**2))
    return word_ids, subsequences[pairs & (2**32 - 1)], weights / norms[word_ids]
