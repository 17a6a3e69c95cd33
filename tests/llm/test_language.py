"""Test Viterbi decoding against brute force and language spans on synthetic and held-out texts."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from feedscope.llm import queries
from feedscope.llm.language import fit_language_model, identify_languages, viterbi
from feedscope.llm.texts import lengths_to_offsets
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    random_prose,
    random_unspaced_text,
    words,
)


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string").selectExpr(
        "*", "1 AS count"
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(random_prose(rng, 200, lang), lang) for lang in [*SYLLABLES, "north"] * 10]
    return fit_language_model(
        make_labelled_df(spark, [*rows, (None, "north"), ("xyz", None)])
    )


def predict_languages(spark, model, *texts, **kwargs):
    docs_df = make_documents_df(spark, enumerate(texts), partitions=1)
    return sorted(identify_languages(docs_df, model, **kwargs).collect())


@pytest.mark.parametrize("penalty", [0, 1.5, 100])
def test_viterbi_matches_brute_force(penalty):
    rng = np.random.default_rng(2)
    offsets = lengths_to_offsets([3, 0, 7, 1, 7, 5, 0])
    scores = rng.normal(size=(3, 20))
    priors = rng.normal(size=3)
    ids = rng.integers(20, size=offsets[-1])
    path = viterbi(scores, ids, offsets, priors, penalty)

    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        switches = np.count_nonzero(np.diff(paths), axis=1)
        totals = (
            priors[paths[:, 0]]
            + scores[paths, ids[start:end]].sum(1)
            - penalty * switches
        )
        assert path[start:end].tolist() == paths[totals.argmax()].tolist()


def test_splits_mixed_text_at_language_boundaries(spark, model):
    rng = random.Random(3)
    span_specs = [("south", 12), ("north", 40), ("east", 5), ("south", 12)]
    segments = [(" ".join(words(rng, count, lang)), lang) for lang, count in span_specs]
    text = "😀 " + " -- ".join(segment for segment, _ in segments)
    _, row = predict_languages(spark, model, "A text before it. " * 50, text)
    assert [(text[start:end], lang) for start, end, lang in row.spans] == segments
    assert row.lang_pred == "north" and 0.4 < row.score < 0.7


def test_switch_penalty_suppresses_loanword_span_but_not_script_change(spark, model):
    context = random_prose(random.Random(4), 20)
    with_loanword = f"{context} ciónqueñe {context}"
    mixed_script = f"{context} калора {context}"
    assert [
        len(row.spans)
        for row in predict_languages(spark, model, with_loanword, mixed_script)
    ] == [1, 3]
    assert (
        len(predict_languages(spark, model, with_loanword, switch_penalty=1)[0].spans)
        == 3
    )


def test_detects_language_boundaries_without_spaces(spark):
    rng = random.Random(5)
    generators = {
        "han": lambda: random_unspaced_text(rng, 40, size=100),
        "other_han": lambda: random_unspaced_text(rng, 30, "山", 100),
        "thai": lambda: random_unspaced_text(rng, 20, "ก", 40),
        "north": lambda: " ".join(words(rng, 5)),
    }
    rows = [
        (generate(), lang) for lang, generate in generators.items() for _ in range(40)
    ]
    segments = [
        (generators[lang](), lang)
        for lang in ("han", "north", "thai", "other_han", "han")
    ]
    text = "".join(segment for segment, _ in segments)
    (row,) = predict_languages(
        spark, fit_language_model(make_labelled_df(spark, rows)), text
    )
    assert [(text[start:end], lang) for start, end, lang in row.spans] == segments


def test_unknown_script_gets_known_label_but_is_rejected(spark, model):
    (row,) = predict_languages(spark, model, "漢字 ελληνικά")
    assert row[1:] == ("north", 0, [(0, 11, "und")], False)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_only_texts_without_letters_are_undetermined(spark, model, rows):
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    ids_without_letters = {
        doc_id for doc_id, text in rows if not any(map(str.isalpha, text or ""))
    }
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        row.doc_id for row in predictions if row.lang_pred == "und"
    } == ids_without_letters


def test_empty_model_predicts_undetermined(spark):
    (row,) = predict_languages(
        spark, fit_language_model(make_labelled_df(spark, [])), "some words"
    )
    assert (row.lang_pred, row.score, row.accepted) == ("und", 0, False)


def test_query_is_accurate_on_held_out_documents(spark, data_dirs):
    labels_df = queries.read_table(spark, data_dirs["sf0.01"]).select("doc_id", "lang")
    predictions_df = (
        queries.language_spans(spark, data_dirs["sf0.01"])
        .drop("spans")
        .where("held_out")
    )
    held_out = predictions_df.join(labels_df, "doc_id").toPandas()
    assert len(held_out) > 150 and held_out.accepted.all()
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
