"""Count the tokens in every prefix of a batch of strings using dynamic programming.

Dropping the last token of a BPE encoding gives the encoding of the remaining text, and a token
sequence is a valid encoding if and only if every adjacent pair re-encodes to itself. Hence

    count[i + len(t)] = count[i] + 1

for every token t that starts at byte i and can follow the last token of the prefix ending there.
Each prefix is reached by exactly one such transition.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

from feedscope.llm.texts import (
    PackedStrings,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

# Vocabularies map visible Latin-1 bytes to themselves and the rest to code points from U+0100.
_REMAPPED_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_SYMBOLS = [
    chr(256 + _REMAPPED_BYTES.index(byte) if byte in _REMAPPED_BYTES else byte)
    for byte in range(256)
]
_END = len(_BYTE_SYMBOLS)

# The recurrence advances one token per pass, so longer pieces are seeded with their own encoding.
_LONG_PIECE_BYTES = 48

_BITS = 21
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _VectorizedCache:
    """Apply a function of two integers element-wise, caching results in a fixed-size hash table.

    Both arguments and the result have at most _BITS bits, so one 64-bit entry holds all three.
    """

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self._function = function
        self._entries = np.full(2**_BITS, -1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << _BITS | right
        slots = (keys.view(np.uint64) * _HASH_FACTOR >> 64 - _BITS).view(np.int64)
        entries = self._entries.take(slots)
        if len(misses := np.flatnonzero(entries >> _BITS != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = [
                self._function(*divmod(key, 2**_BITS)) for key in new_keys.tolist()
            ]
            entries[misses] = self._entries[slots[misses]] = (
                new_keys << _BITS | results
            )[inverse]
        return entries & 2**_BITS - 1


class BpePrefixCounter:
    """Prefix token counter for byte-level BPE. Token prefixes are trie nodes, with "" as node 0."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        prefixes = sorted(
            {token[:end] for token in vocabulary for end in range(len(token) + 1)}
        )
        if len(prefixes) > 2**_BITS:
            raise ValueError("the tokenizer's vocabulary is too large")
        self._numbers = prefix_to_id = {
            prefix: node_id for node_id, prefix in enumerate(prefixes)
        }
        self._tokenize = tokenize = tokenizer.model.tokenize

        def get_child_node(node_id: int, byte: int) -> int:
            return (
                0
                if byte == _END
                else prefix_to_id.get(prefixes[node_id] + _BYTE_SYMBOLS[byte], 0)
            )

        def is_valid_transition(previous_id: int, node_id: int) -> bool:
            token = prefixes[node_id]
            if token not in vocabulary:
                return False
            encoded = tokenize(prefixes[previous_id] + token)
            return len(encoded) == 1 + (previous_id > 0) and encoded[-1].value == token

        self._extended = _VectorizedCache(get_child_node)
        self._may_follow = _VectorizedCache(is_valid_transition)

    def steps(self, pieces: PackedStrings) -> np.ndarray:
        """Return the token count delta of each character within its piece."""
        char_offsets = lengths_to_offsets(
            1 + np.searchsorted([0x7F, 0x7FF, 0xFFFF], pieces.codes)
        )
        piece_offsets = char_offsets[pieces.bounds]
        utf8 = np.frombuffer(pieces.joined().encode(), np.uint8)
        data = np.insert(utf8.astype(np.int16), piece_offsets[1:], _END)
        counts = self._counts(data, piece_offsets + np.arange(len(piece_offsets)))
        shift = offsets_to_segment_ids(pieces.bounds)
        steps = counts[char_offsets[1:] + shift] - counts[char_offsets[:-1] + shift]
        if np.abs(steps).max(initial=0) > np.iinfo(np.int8).max:
            raise OverflowError(
                "one character changed a count by more than a table can hold"
            )
        return steps.astype(np.int8)

    def _counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count before each byte, for pieces terminated by _END."""
        counts = np.full(len(data), -1, np.int32)
        last_tokens = np.zeros(len(data), np.int64)
        counts[offsets[:-1]] = 0
        for piece in np.flatnonzero(np.diff(offsets) > _LONG_PIECE_BYTES):
            symbols = (
                _BYTE_SYMBOLS[byte]
                for byte in data[offsets[piece] : offsets[piece + 1] - 1]
            )
            tokens = [token.value for token in self._tokenize("".join(symbols))]
            ends = offsets[piece] + np.cumsum([len(token) for token in tokens])
            counts[ends], last_tokens[ends] = np.arange(len(ends)) + 1, [
                self._numbers[t] for t in tokens
            ]

        starts = np.flatnonzero(counts >= 0)
        while len(starts):
            starts = self._add_a_token(starts, data, counts, last_tokens)
        return counts

    def _add_a_token(
        self,
        starts: np.ndarray,
        data: np.ndarray,
        counts: np.ndarray,
        last_tokens: np.ndarray,
    ) -> np.ndarray:
        """Fill in counts for prefixes one token beyond `starts` and return their end offsets."""
        ends = starts
        node_ids = np.zeros_like(starts)
        length = 0
        next_starts = []
        while len(ends):
            node_ids = self._extended(node_ids, data.take(ends))
            active = np.flatnonzero(node_ids > 0)
            ends = ends.take(active) + 1
            node_ids = node_ids.take(active)
            length = length + 1
            unvisited = np.flatnonzero(counts.take(ends) < 0)
            new_ends = ends.take(unvisited)
            tokens = node_ids.take(unvisited)
            valid = np.flatnonzero(
                self._may_follow(last_tokens.take(new_ends - length), tokens) > 0
            )
            new_ends = new_ends.take(valid)
            counts[new_ends], last_tokens[new_ends] = counts.take(
                new_ends - length
            ) + 1, tokens.take(valid)
            next_starts.append(new_ends)
        return np.concatenate(next_starts)
