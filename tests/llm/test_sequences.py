"""Test that every document's tokens can be recovered from the packed sequences."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from feedscope.llm.packing import estimate_training_costs
from feedscope.llm.queries import resolve_tokenizer_path
from feedscope.llm.sequences import END_TOKEN, build_sequences
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_prose

COSTS = estimate_training_costs([32, 128, 512])


def test_tokens_round_trip_regardless_of_row_order(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    eos_id = tokenizer.token_to_id(END_TOKEN)
    max_capacity = max(COSTS)
    rows = [(n, random_prose(rng, rng.randrange(300))) for n in range(60)]
    rows += [*make_edge_case_rows(), *[rows[7]] * 40]
    sequences, sequences_from_reversed = (
        sorted(
            build_sequences(
                make_documents_df(spark, input_rows), resolve_tokenizer_path(), COSTS
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert sequences == sequences_from_reversed

    actual = Counter()
    for row in sequences:
        assert row.input_ids[row.sequence_tokens :] == [eos_id] * (
            row.capacity - row.sequence_tokens
        )
        assert sum(piece.n_tokens for piece in row.pieces) == row.sequence_tokens
        for offset, doc_id, token_start, n_tokens in row.pieces:
            actual[
                doc_id, token_start, tuple(row.input_ids[offset : offset + n_tokens])
            ] += 1
    encoded = [
        (doc_id, (*tokenizer.encode(text or "").ids, eos_id)) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, start, ids[start : start + max_capacity])
        for doc_id, ids in encoded
        for start in range(0, len(ids), max_capacity)
    )


def test_empty_input_returns_no_sequences(spark):
    assert build_sequences(
        make_documents_df(spark, []), resolve_tokenizer_path()
    ).isEmpty()


def test_rejects_unknown_end_token(spark):
    with pytest.raises(ValueError, match="no token"):
        build_sequences(
            make_documents_df(spark, []),
            resolve_tokenizer_path(),
            end_token="<the end>",
        )
