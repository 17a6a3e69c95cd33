"""Exact term-overlap and n-gram matching, unaffected by unrelated surrounding words.

The indexes are plain tuples of arrays, so that they can be broadcast to any worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from feedscope.llm.texts import lengths_to_offsets, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def index_terms(
    passages: np.ndarray, term_weights: np.ndarray, min_coverage: float
) -> tuple:
    """Build the inverted index used by `find_covered_passages`.

    A window matches if it contains at least the fraction `min_coverage` of a passage's weight.
    A passage's lowest-weight terms, which are the most common, are left out of the posting lists.
    They are assumed present during candidate generation and checked only during verification.
    """
    weights = term_weights[passages] / term_weights[passages].sum(axis=1, keepdims=True)
    order = np.argsort(weights, axis=1)
    passages, weights = (
        np.take_along_axis(array, order, axis=1) for array in (passages, weights)
    )
    is_pruned = (weights.cumsum(axis=1) < min_coverage / 2) | (passages == 0)
    rows, cols = np.nonzero(~is_pruned)
    indexed_terms = passages[rows, cols]
    order = np.argsort(indexed_terms, kind="stable")
    counts = np.bincount(indexed_terms, minlength=len(term_weights))
    postings = (
        lengths_to_offsets(counts),
        counts,
        rows[order],
        weights[rows, cols][order],
    )
    return (
        passages,
        weights,
        (weights * is_pruned).sum(axis=1),
        min_coverage - 1e-9,
        postings,
    )


def find_covered_passages(
    windows: np.ndarray, index: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window and passage indices of every pair that meets the coverage threshold."""
    (
        passages,
        weights,
        pruned_weights,
        min_coverage,
        (offsets, counts, postings, posting_weights),
    ) = index
    windows = np.sort(windows, axis=1)
    windows[:, 1:] *= windows[:, 1:] != windows[:, :-1]
    rows, cols = np.nonzero(counts[windows])
    terms = windows[rows, cols]
    hits = concat_ranges(offsets[terms], counts[terms])
    pair_ids = np.repeat(rows * len(passages), counts[terms]) + postings[hits]
    upper_bounds = (
        np.bincount(pair_ids, posting_weights[hits])[pair_ids]
        + pruned_weights[postings[hits]]
    )
    window_ids, passage_ids = divmod(
        np.unique(pair_ids[upper_bounds >= min_coverage]), len(passages)
    )

    candidate_terms = passages[passage_ids]
    is_present = np.zeros(candidate_terms.shape, bool)
    for window_terms in windows[window_ids].T:
        is_present |= candidate_terms == window_terms[:, None]
    is_covered = (weights[passage_ids] * is_present).sum(axis=1) >= min_coverage
    return window_ids[is_covered], passage_ids[is_covered]


def index_ngrams(ngrams: list[tuple[tuple[int, ...], int]]) -> list[tuple]:
    """Index (n-gram, label) pairs for `find_ngram_matches`, with one lookup table per length."""
    tables = []
    for length in sorted({len(ngram) for ngram, _ in ngrams}):
        rows = np.array(
            [(*ngram, label) for ngram, label in ngrams if len(ngram) == length],
            np.int32,
        )
        hashes = _hash_ngrams(rows.ravel(), np.arange(len(rows)) * (length + 1), length)
        order = np.argsort(hashes, kind="stable")
        tables.append((hashes[order], rows[order, :-1], rows[order, -1]))
    return tables


def find_ngram_matches(
    terms: np.ndarray, bounds: np.ndarray, tables: list[tuple]
) -> Iterator[tuple]:
    """Yield (position, label, length) for every indexed n-gram found within a text's `bounds`.

    Hash matches are verified term by term to rule out collisions.
    """
    cumulative_oov = lengths_to_offsets(terms == 0)
    for hashes, ngrams, labels in tables:
        length = ngrams.shape[1]
        starts = np.flatnonzero(cumulative_oov[length:] == cumulative_oov[:-length])
        starts = starts[
            starts + length <= bounds[np.searchsorted(bounds, starts, "right")]
        ]
        probe_hashes = _hash_ngrams(terms, starts, length)
        left = np.searchsorted(hashes, probe_hashes)
        is_candidate = hashes.take(left, mode="clip") == probe_hashes
        right = np.searchsorted(hashes, probe_hashes[is_candidate], "right")
        for start, lo, hi in zip(
            starts[is_candidate].tolist(), left[is_candidate], right
        ):
            is_match = (ngrams[lo:hi] == terms[start : start + length]).all(axis=1)
            yield from (
                (start, label, length) for label in labels[lo:hi][is_match].tolist()
            )


def _hash_ngrams(terms: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = hashes * _HASH_MULTIPLIER + terms[starts + offset].astype(np.uint64)
    return hashes
