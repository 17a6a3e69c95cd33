"""Exact token counts of every prefix of a text, for byte-level BPE tokenizers.

Truncating a text can change its last tokens, so prefix counts cannot be derived from the full
encoding. `token_recurrence` precomputes all of them instead, so truncation and token budget
queries need only a lookup table, not the text or the tokenizer.
The table is stored as `prefix_steps`: one signed byte per character, the token count delta.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from itertools import pairwise, permutations
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedscope.llm.texts import (
    PackedStrings,
    map_texts,
    cache_per_worker,
    unpack_binary,
)
from feedscope.llm.token_recurrence import BpePrefixCounter

MAX_TOKENIZER_BYTES = 64 * 2**20

# Byte-level tokenizers split text into runs of one character class and these contraction suffixes.
_LETTER, _NUMBER, _OTHER, _SPACE, _END = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def count_prefix_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    budget: int | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, `n_bytes`, `n_tokens` and the `prefix_steps` table for each row.

    If `budget` is set, also return `chars_in_budget`, the `longest_prefix` for that budget.

    `tokenizer_path` points to a byte-level BPE in the `tokenizers` JSON format and is only read
    on the driver. No BOS or EOS token is added, and a special token appearing in the text counts
    as a single token. Null and empty texts have zero tokens and an empty table.
    Duplicate rows and null ids are processed like any other row.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    build_tables = cache_per_worker(
        docs.sparkSession, _PrefixTables, definition, budget
    )
    fields_ddl = "n_bytes long, n_tokens long, prefix_steps binary"
    fields_ddl += "" if budget is None else ", chars_in_budget long"
    return map_texts(docs, build_tables, fields_ddl, keep)


def truncate_texts(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Truncate `text` to the `longest_prefix` within `budget`, keeping all rows and columns.

    Null texts stay null, and a budget below 1 empties all other texts. Does not shuffle.
    """
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    counts_df = count_prefix_tokens(nested_df, tokenizer_path, budget, keep=["row"])
    truncated_text = F.left("row.text", F.col("chars_in_budget").cast("int"))
    return counts_df.select(
        F.col("row").withField("text", truncated_text).alias("row")
    ).select("row.*")


def tokens_in_prefix(prefix_steps: Column | str, characters: Column) -> Column:
    """Count the tokens in the prefix of length `characters`; null if either argument is null."""

    def count_tokens(steps: np.ndarray, length: int) -> int:
        return steps[: max(length, 0)].sum()

    return _query_prefix_table(count_tokens, prefix_steps, characters)


def longest_prefix(prefix_steps: Column | str, budget: Column) -> Column:
    """Return the character length of the longest prefix within `budget` tokens.

    The result is null if either argument is null. Token counts are not monotonic, so the result
    may extend past the first prefix that exceeds the budget.
    """
    return _query_prefix_table(_longest_prefix, prefix_steps, budget)


def _longest_prefix(steps: np.ndarray, budget: int) -> int:
    return np.flatnonzero(np.cumsum(steps) <= budget).max(initial=-1) + 1


def _query_prefix_table(
    query_fn: Callable[[np.ndarray, int], int],
    prefix_steps: Column | str,
    query_arg: Column,
) -> Column:
    def query_batch(tables: pd.Series, values: pd.Series) -> pd.Series:
        not_null = tables.notna() & values.notna()
        pairs = zip(tables[not_null], values[not_null])
        results = [
            query_fn(np.frombuffer(table, np.int8), int(value))
            for table, value in pairs
        ]
        return pd.Series(results, tables.index[not_null], "Int64").reindex(tables.index)

    return F.pandas_udf(query_batch, "long")(prefix_steps, query_arg)


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """Read the tokenizer JSON and validate that it supports exact prefix counts."""
    path = Path(tokenizer_path)
    if path.suffix != ".json" or path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} is not a JSON tokenizer of at most {MAX_TOKENIZER_BYTES} bytes"
        )
    definition = path.read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            a["content"] in b["content"] for a, b in permutations(added_tokens, 2)
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


class _PrefixTables:
    """Build prefix tables by pre-tokenizing texts and concatenating the per-piece tables."""

    def __init__(self, definition: str, budget: int | None) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._budget = budget
        self._recurrence = BpePrefixCounter(self._tokenizer)

    def __call__(self, raw_texts: list[bytes]) -> dict[str, list]:
        texts = PackedStrings.of_texts(raw_texts)
        joined = texts.joined()
        special_spans = self._special_spans(joined)
        # A special token is treated as ordinary text until its last character.
        char_classes = texts.map_characters(self._kind, np.uint8)
        char_classes[
            [*(texts.bounds[1:] - 1), *(end - 1 for _, end in special_spans)]
        ] = _END

        steps = self._steps(joined, texts.codes, char_classes)
        for start, end in special_spans:
            steps[end - 1] = 1 - steps[start : end - 1].sum()
        tables = [steps[start : end - 1] for start, end in pairwise(texts.bounds)]
        result = {
            "n_bytes": [len(text) for text in raw_texts],
            "n_tokens": [table.sum() for table in tables],
            "prefix_steps": [table.tobytes() for table in tables],
        }
        if self._budget is not None:
            result["chars_in_budget"] = [
                _longest_prefix(table, self._budget) for table in tables
            ]
        return result

    def _steps(
        self, joined: str, codes: np.ndarray, char_classes: np.ndarray
    ) -> np.ndarray:
        is_start, trailing_spaces, long_contractions = _pretokenize(
            joined, codes, char_classes
        )
        offsets = np.flatnonzero(is_start)
        pieces, piece_ids = PackedStrings(codes, offsets).distinct()
        tables = PackedStrings(self._recurrence.steps(pieces), pieces.bounds).to_arrow()
        steps = unpack_binary(tables.take(piece_ids), np.int8)[0].copy()

        def correct_steps(positions: np.ndarray, new_steps: np.ndarray | int) -> None:
            steps[positions + 1] += steps[positions] - new_steps
            steps[positions] = new_steps

        # A prefix splits differently from the full text in two cases: a whitespace run stays in
        # one piece until a word follows it, and a partial contraction is two pieces.
        run_starts = offsets[np.searchsorted(offsets, trailing_spaces) - 1]
        runs = PackedStrings.of(
            [joined[start : end + 1] for start, end in zip(run_starts, trailing_spaces)]
        )
        correct_steps(
            trailing_spaces, self._recurrence.steps(runs)[runs.bounds[1:] - 1]
        )
        correct_steps(long_contractions + 1, 1)
        return steps

    def _kind(self, character: str) -> int:
        """Classify a character with the tokenizer, whose Unicode version may differ from Python's."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        examples = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
        return next(
            (examples[e] for e in examples if len(split(e + character)) == 1), _SPACE
        )

    def _special_spans(self, joined: str) -> list[tuple[int, int]]:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pattern = "|".join(re.escape(token.content) for token in added_tokens)
        return (
            [match.span() for match in re.finditer(pattern, joined)] if pattern else []
        )


def _pretokenize(
    joined: str, codes: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a boolean mask marking the start of each piece.

    Also return the positions of trailing whitespace characters split from a longer run, and the
    start offsets of two-letter contractions.
    """
    is_start = np.concatenate(
        [
            [True],
            (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == _END),
            [True],
        ]
    )
    before_word = np.flatnonzero(
        (char_classes[:-1] == _SPACE) & (char_classes[1:] < _SPACE)
    )
    trailing_spaces = before_word[~is_start[before_word]]
    is_start[trailing_spaces] = True
    is_start[before_word[codes[before_word] == ord(" ")] + 1] = False

    long_contractions = []
    for match in re.finditer(f"'(?:{'|'.join(_CONTRACTIONS)})", joined):
        start, end = match.span()
        if is_start[start] and _END not in char_classes[start:end]:
            is_start[start + 1], is_start[end] = False, True
            long_contractions += [start] * (end - start == 3)
    return is_start, trailing_spaces, np.array(long_contractions, np.int64)
