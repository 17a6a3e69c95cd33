"""Test prefix token counts against encoding each prefix with the tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedscope.llm import queries
from feedscope.llm.tokens import (
    longest_prefix,
    count_prefix_tokens,
    tokens_in_prefix,
    truncate_texts,
)
from tests.checks import assert_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows

FRAGMENTS = [
    *(
        "'",
        "ll",
        "re",
        "s",
        "S",
        "the",
        "unbelievabl",
        "1",
        "²",
        "!",
        "=====",
        "a" * 29,
        "\0",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\u00a0",
        "\x85",
        "\x1c",
        "é",
        "\u0301",
        "漢字",
        "😀",
    ),
    *("<|endoftext|>", "<|", "\U00010d50"),
]


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_tokenizer(spark, count):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)]
    counts_df = count_prefix_tokens(
        make_documents_df(spark, enumerate(texts)), queries.resolve_tokenizer_path()
    )
    for text, row in zip(texts, sorted(counts_df.collect()), strict=True):
        prefix_counts = np.cumsum(np.frombuffer(row.prefix_steps, np.int8)).tolist()
        assert prefix_counts == [
            count(text[: end + 1]) for end in range(len(text))
        ], repr(text)


def test_stored_prefix_counts_support_lookups_without_text(spark, tmp_path, count):
    text = "They'll say:  unbelievable, 漢字!"
    counts_df = count_prefix_tokens(
        make_documents_df(spark, [(1, text)]),
        queries.resolve_tokenizer_path(),
        budget=6,
    )
    counts_df.write.parquet(str(tmp_path / "tables"))
    lookup_values = [-1, *range(len(text) + 2)]
    lookup_df = spark.read.parquet(str(tmp_path / "tables"))
    lookup_df = lookup_df.withColumn("n", F.explode(F.lit([*lookup_values, None])))
    lookup_cols = [
        func("prefix_steps", F.col("n")) for func in (tokens_in_prefix, longest_prefix)
    ]

    def max_prefix_len(budget: int) -> int:
        return max(
            (end for end in range(len(text) + 1) if count(text[:end]) <= budget),
            default=0,
        )

    assert count(text[: max_prefix_len(6) - 1]) > 6
    expected = [
        (n, count(text[: max(n, 0)]), max_prefix_len(n), max_prefix_len(6))
        for n in lookup_values
    ]
    expected.append((None, None, None, max_prefix_len(6)))
    assert_rows(lookup_df.select("n", *lookup_cols, "chars_in_budget"), expected)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_edge_case_rows_get_full_byte_and_token_counts(spark, count, rows):
    counts_df = count_prefix_tokens(
        make_documents_df(spark, rows), queries.resolve_tokenizer_path()
    )
    expected = [
        (doc_id, len((text or "").encode()), count(text)) for doc_id, text in rows
    ]
    assert_rows(counts_df.drop("prefix_steps"), expected)


@pytest.mark.parametrize("budget", [0, 6])
def test_truncation_keeps_longest_prefix_in_budget_and_preserves_schema(
    spark, count, budget
):
    def truncate(text: str | None) -> str | None:
        return text and max(
            (text[:n] for n in range(200) if count(text[:n]) <= budget), key=len
        )

    rows = [*make_edge_case_rows(), (1, "😀 They'll say:  unbelievable, 漢字!")]
    docs_df = make_documents_df(spark, rows)
    truncated_df = truncate_texts(docs_df, queries.resolve_tokenizer_path(), budget)
    assert truncated_df.dtypes == docs_df.dtypes
    assert_rows(
        truncated_df.select("doc_id", "text"),
        [(doc_id, truncate(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_unsupported_tokenizers(spark, name):
    with pytest.raises(ValueError, match="tokenizer"):
        count_prefix_tokens(
            make_documents_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], name),
        )


def test_query_counts_match_tokenizer(spark, data_dirs, count):
    docs = queries.read_table(spark, data_dirs["sf0.001"]).collect()
    expected_counts = [
        (doc.doc_id, len(doc.text.encode()), count(doc.text)) for doc in docs
    ]
    counts_df = queries.token_counts(spark, data_dirs["sf0.001"]).drop(
        "chars_in_budget"
    )
    assert_rows(counts_df, [(*row, row[2] > 1024) for row in expected_counts])
