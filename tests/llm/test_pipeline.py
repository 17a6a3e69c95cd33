"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedscope.llm.queries import read_table
from feedscope.llm.tables import store
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_prose


def write_input_tables(spark, data_dir, rows, items) -> str:
    docs_df = make_documents_df(spark, rows).withColumns(
        {"lang": F.lit("north"), "n_chars": F.length("text")}
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    items_df = spark.createDataFrame(enumerate(items), "item_id long, text string")
    items_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.fixture
def stage_results(monkeypatch) -> list:
    results = []

    def store_and_capture(df, name):
        results.append(store(df, name))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "store", store_and_capture)
    return results


def test_each_stage_removes_injected_case_and_keeps_clean_documents(
    spark, tmp_path, stage_results
):
    rng = random.Random(1)
    clean = {n: random_prose(rng, 100) for n in range(30)}
    long_text = random_prose(rng, 3000)
    item = random_prose(rng, 40)
    footer = "\nAll rights reserved."
    injected = {
        100: "ελληνικά 漢字",
        101: clean[1][::-1] + footer,
        102: clean[2][::-1] + footer,
        103: long_text,
        104: long_text + " more",
        105: f"{random_prose(rng, 60)} {item}",
    }
    data_dir = write_input_tables(
        spark, tmp_path, [*(clean | injected).items(), *make_edge_case_rows()], [item]
    )
    packed_df = corpus_pipeline.run(spark, data_dir)

    source_df = read_table(spark, data_dir)
    assert all(df.dtypes == source_df.dtypes for df in stage_results[:-1])
    stage_docs = [
        {row.doc_id: row for row in df.collect()} for df in (source_df, *stage_results)
    ]
    dropped_ids = [
        before.keys() - after.keys()
        for before, after in zip(stage_docs, stage_docs[1:])
    ]
    assert dropped_ids == [{100, -(2**63), -3, -2, -1}, set(), {104}, {105}, set()]
    assert stage_docs[2][101].text == injected[101]
    assert (stage_docs[2][102].text, stage_docs[2][102].n_chars) == (
        clean[2][::-1],
        len(clean[2]),
    )
    assert all(stage_docs[4][doc_id].text == text for doc_id, text in clean.items())
    assert packed_df.filter("doc_id = 9003").count() == 1


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [])
    ).isEmpty()
