"""Detect known words obfuscated by whitespace, punctuation or fixed-width padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from feedscope.llm.texts import PackedStrings, concat_ranges


class ObfuscatedWordMatcher:
    """A trie of `words` with vectorised matching from many start positions at once."""

    def __init__(self, words: list[str]) -> None:
        prefixes = sorted(
            {"", *(word[: n + 1] for word in words for n in range(len(word)))}
        )
        states = {prefix: n for n, prefix in enumerate(prefixes, 1)}
        alphabet = np.unique(PackedStrings.of(words).codes)
        self._columns = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        self._columns[alphabet] = np.arange(len(alphabet)) + 1
        self._next = np.zeros((len(states) + 1, len(alphabet) + 1), np.int32)
        for prefix in prefixes[1:]:
            self._next[states[prefix[:-1]], self._columns[ord(prefix[-1])]] = states[
                prefix
            ]
        self._word = np.full(len(states) + 1, -1)
        self._word[[states[word] for word in words]] = np.arange(len(words))
        self._shortest = max(min(map(len, words), default=2), 2)

    def joined(
        self, tokens: PackedStrings, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, str]]:
        """Yield (offset, word id, matched text) for each word split across adjacent `tokens`.

        Matches never cross an offset in `bounds`.
        """
        is_boundary = np.zeros(len(tokens.codes) + 1, bool)
        is_boundary[tokens.bounds] = True
        starts = tokens.bounds[:-1]
        for rows, length, word_ids in self._walk(
            tokens.codes, starts, np.ones_like(starts)
        ):
            match_starts = starts[rows]
            match_ends = starts[rows] + length
            in_bounds = (
                match_ends <= bounds[np.searchsorted(bounds, match_starts, "right")]
            )
            is_match = in_bounds & is_boundary.take(match_ends, mode="clip")
            end_tokens = np.searchsorted(tokens.bounds, match_ends[is_match])
            for start, end, word_id in zip(
                rows[is_match], end_tokens, word_ids[is_match]
            ):
                if end - start > 1:
                    offsets = tokens.bounds[start : end + 1]
                    parts = PackedStrings(
                        tokens.codes[offsets[0] : offsets[-1]], offsets - offsets[0]
                    )
                    yield offsets[0], word_id, " ".join(parts.to_list())

    def padded(self, tokens: PackedStrings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (token indices, word ids) for known words with fixed-width padding between letters.

        The same amount of padding may follow the last letter.
        """
        sizes = np.diff(tokens.bounds)
        stride_counts = np.maximum((sizes - 1) // (self._shortest - 1) - 1, 0)
        token_ids = np.repeat(np.arange(len(sizes)), stride_counts)
        strides = concat_ranges(np.full(len(sizes), 2), stride_counts)
        for rows, length, word_ids in self._walk(
            tokens.codes, tokens.bounds[token_ids], strides
        ):
            size = sizes[token_ids[rows]]
            stride = strides[rows]
            is_match = (size == (length - 1) * stride + 1) | (size == length * stride)
            yield token_ids[rows[is_match]], word_ids[is_match]

    def _walk(
        self, codes: np.ndarray, starts: np.ndarray, strides: np.ndarray
    ) -> Iterator[tuple]:
        """Traverse the trie, yielding (matching rows of `starts`, length, word ids) per depth."""
        rows = np.arange(len(starts))
        states = np.ones(len(starts), np.int32)
        length = 0
        while len(rows):
            letters = codes.take(starts[rows] + length * strides[rows], mode="clip")
            states = self._next[states, self._columns.take(letters, mode="clip")]
            active = np.flatnonzero(states)
            rows = rows[active]
            states = states[active]
            length = length + 1
            matched = np.flatnonzero(self._word[states] >= 0)
            yield rows[matched], length, self._word[states[matched]]
