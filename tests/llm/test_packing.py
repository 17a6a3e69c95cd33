"""Tests for variable-capacity bin packing: bin selection and exactly-once token placement."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd

from feedscope.llm import queries
from feedscope.llm.packing import pack_best_fit, pack_documents, estimate_training_costs
from tests.checks import collect_sorted_rows

COSTS = {4: 6, 10: 11, 20: 30}


def make_lengths_df(spark, rows):
    lengths_df = spark.createDataFrame(rows, "doc_id long, n_tokens long")
    return lengths_df.selectExpr(
        "*", "1 AS pool", "2 AS total", "3 AS copies", "4 AS capacity"
    )


def assert_tightly_packed(packed: pd.DataFrame, costs: dict[int, float]) -> None:
    """Assert that each sequence has contiguous pieces and the cheapest capacity that fits them."""
    for _, pieces in packed.sort_values(["offset", "n_tokens"]).groupby("sequence_id"):
        total_tokens = pieces.n_tokens.sum()
        assert list(pieces.offset) == list(pieces.n_tokens.cumsum() - pieces.n_tokens)
        assert set(pieces.sequence_tokens) == {total_tokens}
        assert set(pieces.capacity) == {
            min((n for n in costs if n >= total_tokens), key=costs.get)
        }


def test_best_fit_assigns_expected_bins():
    # Only capacity 20 fits 14 tokens; other bins open at 10, the cheapest per token. The 2-token
    # piece fits best next to the 8-token piece, and the bin with only 3 tokens shrinks to 4.
    bins, capacities, offsets, _ = pack_best_fit([14, 8, 5, 3, 2], COSTS)
    assert list(zip(bins, capacities, offsets)) == [
        (0, 20, 0),
        (1, 10, 0),
        (0, 20, 14),
        (2, 4, 0),
        (1, 10, 8),
    ]


def test_packs_each_token_once_regardless_of_row_order(spark):
    rng = random.Random(1)
    rows = [(n, rng.randrange(30)) for n in range(300)]
    rows += [
        *[(7, 5)] * 150,
        (None, 3),
        (None, None),
        (400, -2),
        (401, 19),
        (402, 20),
        (403, 999),
    ]
    packed_df, reversed_packed_df = (
        pack_documents(make_lengths_df(spark, input_rows), COSTS, pieces_per_pool=100)
        for input_rows in (rows, rows[::-1])
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(reversed_packed_df)
    assert_tightly_packed(packed_df.toPandas(), COSTS)

    actual = [
        (r.doc_id, r.token_start + n)
        for r in packed_df.collect()
        for n in range(r.n_tokens)
    ]
    expected = [
        (doc_id, n)
        for doc_id, n_tokens in rows
        for n in range(max(n_tokens or 0, 0) + 1)
    ]
    assert Counter(actual) == Counter(expected)
    assert packed_df.where("token_start % 20 != 0").isEmpty()


def test_handles_zero_token_documents_and_empty_input(spark):
    packed_df = pack_documents(
        make_lengths_df(spark, [(1, 0)]), COSTS, separator_tokens=0
    )
    assert collect_sorted_rows(packed_df) == [(1, 0, 0, 0, 4, 0, 0)]
    assert pack_documents(make_lengths_df(spark, [])).isEmpty()


def test_query_packing_efficiency_exceeds_99_percent(spark, data_dirs):
    packed = queries.packed_sequences(spark, data_dirs["sf0.01"]).toPandas()
    assert_tightly_packed(packed, estimate_training_costs())
    assert (
        packed.doc_id.nunique()
        == queries.read_table(spark, data_dirs["sf0.01"]).count()
    )
    assert (
        packed.n_tokens.sum()
        > 0.99 * packed.groupby("sequence_id").capacity.max().sum()
    )
