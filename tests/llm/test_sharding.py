"""Test minimax sharding against the exact optimum over all contiguous partitions."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from feedscope.llm import queries, sharding
from tests.llm.corpus import make_documents_df, make_edge_case_rows, get_query_plan


def optimal_max_shard_size(sizes: np.ndarray, n_shards: int) -> int:
    prefix_sums = np.append(0, np.cumsum(sizes))
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.maximum(best, prefix_sums[:, None] - prefix_sums).min(axis=1)
    return best[-1]


def assert_minimax(
    assignments: pd.DataFrame, texts: dict[int, str], n_shards: int
) -> pd.Series:
    """Check sizes, slots, group integrity and order, and optimality; return the shard sizes."""
    assignments = assignments.sort_values(["shard", "slot"])
    encoded_texts = assignments.doc_id.map(texts).map(str.encode)
    assert list(assignments["size"]) == [len(text) + 16 for text in encoded_texts]
    assert list(assignments.text_crc32) == list(map(zlib.crc32, encoded_texts))
    assert list(assignments.slot) == list(assignments.groupby("shard").cumcount())

    groups = assignments.groupby(encoded_texts, sort=False)
    assert (groups.shard.nunique() == 1).all()
    assert groups.doc_id.transform("min").is_monotonic_increasing and len(
        assignments
    ) == len(texts)
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(min(n_shards, len(groups))))
    assert shard_sizes.max() == optimal_max_shard_size(
        groups["size"].sum().to_numpy(), n_shards
    )
    return shard_sizes


def test_query_is_optimal_without_python_udfs(spark, data_dirs, plans):
    assignments_df = queries.minimax_shards(spark, data_dirs["sf0.01"])
    texts = dict(
        queries.read_table(spark, data_dirs["sf0.01"])
        .select("doc_id", "text")
        .collect()
    )
    assert_minimax(assignments_df.toPandas(), texts, 40)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian",
        "".join([*plans, get_query_plan(assignments_df)]),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("shards", "cells"), [(1, 4), (3, 4), (7, 64)])
def test_coarse_histogram_is_refined_to_exact_optimum(
    spark, monkeypatch, shards, cells
):
    monkeypatch.setattr(sharding, "OUTLINE_CELLS", cells)
    rng = random.Random(shards)
    texts = {n: "é" * rng.randrange(600) + rng.choice("ab") for n in range(900)}
    assignments_df = sharding.assign_shards(
        make_documents_df(spark, texts.items()), shards
    )
    assert_minimax(assignments_df.toPandas(), texts, shards)


def test_skewed_group_leaves_other_shards_balanced(spark):
    texts = {n: "a copy" if n % 3 == 0 else f"{n:06}" for n in range(900)}
    assignments_df = sharding.assign_shards(make_documents_df(spark, texts.items()), 11)
    assert (
        list(assert_minimax(assignments_df.toPandas(), texts, 11))
        == [300 * 22] + [60 * 22] * 10
    )


@pytest.mark.parametrize("groups", [3, 6])
def test_no_shard_is_empty_while_another_has_multiple_groups(spark, groups):
    texts = {n: str(n) for n in range(groups)}
    assert_minimax(
        sharding.assign_shards(make_documents_df(spark, texts.items()), 5).toPandas(),
        texts,
        5,
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_get_unique_slots(spark, rows):
    assignments = sharding.assign_shards(make_documents_df(spark, rows), 4).collect()
    assert (
        len({(row.shard, row.slot) for row in assignments})
        == len(assignments)
        == len(rows)
    )
    assert len({row.shard for row in assignments if row.size == 16}) <= 1


def test_written_shards_contain_every_document(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    sharding.write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    expected_df = docs_df.drop("shard", "slot")
    assert (
        len(list(tmp_path.glob("shards/shard=*"))) == 3
        and written_df.count() == docs_df.count()
    )
    assert expected_df.exceptAll(written_df.drop("shard", "slot")).isEmpty()
