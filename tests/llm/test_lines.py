"""Test line deduplication against its reference SQL, and leveled compaction of the hash index."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from feedscope.llm import queries
from feedscope.llm.line_runs import LineHashIndex
from feedscope.llm.lines import dedup_batch, dedup_lines
from feedscope.llm.queries_sql import LINE_DEDUP
from tests.checks import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    run_documents_sql,
    make_edge_case_rows,
    get_query_plan,
)


def test_query_matches_reference_sql_without_python_udfs(spark, data_dirs, plans):
    deduped_df = queries.line_dedup(spark, data_dirs["sf0.01"])
    documents = queries.read_table(spark, data_dirs["sf0.01"]).toArrow()
    assert_rows(deduped_df, run_documents_sql(LINE_DEDUP, documents))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", "".join([*plans, get_query_plan(deduped_df)])
    )


def test_duplicate_line_matching_rules(spark):
    first_text = (
        "Shared Line\nShared Line\nÉCOLE NORMALE\nnine char\n😀😀😀😀😀\nten chars."
    )
    cases = {
        1: (first_text, first_text),
        2: (" \tsHARED lINE\r\nown words here\n\nten chars.", "own words here\n"),
        3: (
            "école normale\nÉcole normale\nnine char\n😀😀😀😀😀",
            "école normale\nnine char\n😀😀😀😀😀",
        ),
        4: ("\u00a0Shared Line\nShared  Line", "\u00a0Shared Line\nShared  Line"),
        5: ("Shared Line\nshared line", ""),
    }
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in cases.items()]
    )
    deduped_df = dedup_lines(docs_df, batches=2).select("doc_id", "text")
    assert_rows(deduped_df, [(doc_id, text) for doc_id, (_, text) in cases.items()])


def test_edge_case_rows_preserve_columns_and_null_ids_rank_last(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    deduped_df = dedup_lines(docs_df, batches=1)
    assert deduped_df.columns == [*docs_df.columns, "n_dropped"]

    expected = []
    for doc_id, text in make_edge_case_rows():
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if line != "It has two lines." or doc_id == 9003
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    preserved_df = deduped_df.where("owner = 'extra' AND row = 'extra'")
    assert_rows(preserved_df.select("doc_id", "text", "n_lines", "n_dropped"), expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_batches_are_deduplicated_against_runs_with_leveled_compaction(
    spark, tmp_path, plans
):
    def add_batch(batch_id: int) -> tuple[str, list[int]]:
        index = LineHashIndex(spark, str(tmp_path), fanout=2, buckets=3)
        text = "\n".join(f"the line of batch {n}" for n in range(batch_id + 1))
        deduped_text = (
            dedup_batch(
                make_documents_df(spark, [(100 - batch_id, text)], 1), index, batch_id
            )
            .first()
            .text
        )
        return deduped_text, [run.level for run in index.runs]

    levels = [[0], [0, 0], [1, 0], [1, 0, 0], [2, 0]]
    assert [add_batch(n) for n in range(5)] == [
        (f"the line of batch {n}", levels[n]) for n in range(5)
    ]
    assert add_batch(1) == ("the line of batch 1", [2, 0])

    (two_join_plan,) = [plan for plan in plans if plan.count("SortMergeJoin") == 2]
    assert (
        two_join_plan.count("Exchange") == 1
        and two_join_plan.count("Bucketed: true") == 2
    )
    for file in tmp_path.glob("level*/*.parquet"):
        hashes = pq.read_table(file)["hash_high"].to_pylist()
        assert hashes == sorted(hashes)
    assert not spark.catalog.listTables(pattern="line_run_*")


def test_failed_batch_leaves_index_unchanged(spark, tmp_path):
    lines_df = spark.range(3).selectExpr(
        "id AS hash_high", "id AS hash_low", "id AS owner"
    )
    index = LineHashIndex(spark, str(tmp_path), buckets=2)
    with pytest.raises(Exception, match="lost"):
        index.add(7, lines_df.where("raise_error('lost') IS NULL"))
    reopened = LineHashIndex(spark, str(tmp_path), buckets=2)
    assert reopened.runs == [] and reopened.add(7, lines_df).count() == 3
    with pytest.raises(ValueError, match="batch 6"):
        reopened.add(6, lines_df)
