"""Test quality statistics against reference SQL and the label model against known accuracies."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedscope.llm import queries
from feedscope.llm.quality import RULES, fit_label_model, score_quality
from feedscope.llm.queries_sql import QUALITY_COUNTS
from tests.checks import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    run_documents_sql,
    make_edge_case_rows,
    random_prose,
)

REPETITIVE_DOCS = list(
    enumerate(["a a a a", "a b c x a b\nc", "a b", "a\u00a0b", "<x>\n \n<x>\n \n<x> "])
)


def test_query_matches_reference_sql_and_unseen_labels(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    scored_df = queries.quality_verdicts(spark, data_dir)
    expected = run_documents_sql(
        QUALITY_COUNTS, queries.read_table(spark, data_dir).toArrow()
    )
    assert_rows(scored_df.select(*expected.column_names), expected)

    labels_df = queries.read_table(spark, data_dir, "labels")
    labelled = (
        scored_df.where("NOT base_failed")
        .drop("quality")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert labelled.groupby("quality").kept.mean().tolist() == pytest.approx(
        [0, 1], abs=0.03
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + REPETITIVE_DOCS, [(1, None)], []],
    ids=["odd", "null", "empty"],
)
def test_edge_case_counts_match_reference_sql(spark, rows):
    docs_df = make_documents_df(spark, rows, partitions=1)
    expected = run_documents_sql(QUALITY_COUNTS, docs_df.toArrow())
    scored_df = score_quality(docs_df)
    assert_rows(scored_df.select(*expected.column_names), expected)
    assert scored_df.where(
        "base_failed AND kept OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.85, 0.7, 0.6, 0.55])
    labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    accuracy_draws, coverage_draws = rng.random((2, len(labels), len(accuracies)))
    votes = np.where(accuracy_draws < accuracies, labels, -labels) * (
        coverage_draws < 0.8
    )
    votes_df = spark.createDataFrame(
        pa.table({"votes": votes.tolist(), "good": labels[:, 0] > 0})
    )

    model = fit_label_model(votes_df, RULES[: len(accuracies)])
    assert model.share_good == pytest.approx(0.7, abs=0.01)
    for estimates in (model.accuracy_on_good, model.accuracy_on_bad):
        np.testing.assert_allclose(estimates, accuracies, rtol=0.04)
    n_correct = votes_df.where(
        (model.posterior(F.col("votes")) >= 0.5) == F.col("good")
    ).count()
    baseline_accuracy = np.mean((votes >= 0).all(axis=1) == (labels[:, 0] > 0))
    assert n_correct / len(labels) > 0.94 > 0.6 > baseline_accuracy


def test_keeps_documents_failing_only_an_unreliable_rule(spark):
    rng = random.Random(2)
    clean = [
        random_prose(rng, 80).replace(". ", ".\n" if n % 3 else "\n")
        for n in range(150)
    ]
    low_quality = [
        "### ".join(random_prose(rng, 80).upper().split()) for _ in range(20)
    ]
    scored_rows = sorted(
        score_quality(
            make_documents_df(spark, enumerate(clean + low_quality))
        ).collect()
    )
    assert [row.kept for row in scored_rows] == [True] * len(clean) + [False] * len(
        low_quality
    )
    assert sum(-1 in row.votes for row in scored_rows if row.kept) == 50
