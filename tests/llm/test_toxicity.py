"""Tests for the string kernel (against brute force) and toxicity scoring on held-out texts.

The insults and their surrounding sentences are synthetic test data.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from feedscope.llm import queries, toxicity
from feedscope.llm.sentences import split_sentences
from feedscope.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, SubsequenceKernel
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_prose

INSULTS = ("nitwit", "blockhead", "dimbulb", "buffoon")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").selectExpr(
        "*", "'x' AS text"
    )


def make_text_containing(rng: random.Random, word: str) -> str:
    return f"{random_prose(rng, 25)[:-1]} {word} {random_prose(rng, 25)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    texts = [
        make_text_containing(rng, INSULTS[n % 4] if n % 5 == 0 else "")
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (-3, None),
        (None, 1),
        (9002, 0),
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    return toxicity.fit_toxicity_model(
        docs_df, make_labels_df(spark, labels + labels[:9])
    )


def score_texts(spark, model, texts) -> list[float]:
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, enumerate(texts)), model
    )
    return [row.score for row in sorted(scored_df.collect())]


def test_kernel_matches_brute_force_gapped_subsequence_counts():
    def extract_features(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if (skipped := k - i - 2) <= MAX_SKIPPED:
                weights[padded[i] + padded[j] + padded[k]] += DECAY**skipped
        return weights

    def dot(a: str, b: str) -> float:
        return sum(
            weight * extract_features(b)[key]
            for key, weight in extract_features(a).items()
        )

    words = ["a", "aaaaaa", "banana", "bandana", "nitwit", "nixtwit", "größe", "𝒜漢字"]
    cosines = [
        [dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5 for b in words[1:]] for a in words
    ]
    actual = SubsequenceKernel(words[1:]).matrix(words * 300)
    np.testing.assert_allclose(actual, np.power(cosines * 300, DEGREE), atol=1e-6)


def test_split_sentences_rejoins_words_split_by_spaces_and_punctuation():
    result = split_sentences(
        [b"A n-i.t_w1it, you. Go n o w!\ngo go", b"", b"x\ny\nz", b"ab " * 40]
    )
    spans = zip(result.bounds, result.bounds[1:])
    sentences = [
        {result.vocabulary[n] for n in result.ids[start:end]} for start, end in spans
    ]
    assert sentences[:3] == [{"a", "nitwit", "you"}, {"go", "now"}, {"go"}]
    assert result.text.tolist() == [0, 0, 0, 2, 2, 2, 3, 3]


def test_classifies_unseen_texts_including_obfuscated_insults(spark, model):
    rng = random.Random(3)
    obfuscated = [
        "N.I.T.W.I.T",
        "b u f f o o n",
        "block-head",
        "dim*bulb",
        "nitwiit",
        "bloqckhead",
    ]
    toxic = [
        make_text_containing(rng, word)
        for word in (*INSULTS, *obfuscated, "dimbxulb", "bufffoon")
    ]
    clean = [
        make_text_containing(rng, word)
        for word in ("", "block", "with", "buffer", "bulb") * 4
    ]
    scores = score_texts(
        spark, model, [*toxic, *clean, "!! ".join(random_prose(rng, 300).split())]
    )
    assert min(scores[: len(toxic)]) > 0.5 > max(scores[len(toxic) :])


def test_detects_split_concatenated_and_padded_insults(spark, model):
    # These obfuscations are synthetic.
    split = ["nit wit", "bu ff oon", "d  i  m  b  u  l  b", "nit\nwit"]
    concatenated = [
        "you,nitwit,go,away,now",
        "you,bloqckhead,go,away,now",
        "dimbulb,go,away,right,now",
    ]
    padded = ["nxixtxwxixt", "bqzuqzfqzfqzoqzoqzn", "dxixmxbxuxlxbx"]
    rng = random.Random(5)
    toxic = [
        make_text_containing(rng, word) for word in (*split, *concatenated, *padded)
    ]
    clean = [
        make_text_containing(rng, word)
        for word in ("unit with", "you,block,go,away", "bxuxfxfxexr")
    ]
    scores = score_texts(spark, model, [*toxic, *clean])
    assert [score > 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_fragments_are_not_joined_across_documents(model):
    margins = toxicity._MarginScorer(*model.machine)(
        [b"then an ni", b"tw it then an", b"", b"ni tw it"]
    )
    assert margins["toxic_sentences"].tolist() == [0, 0, 0, 1]


def test_phrase_seen_in_clean_documents_is_not_joined_into_insult(spark):
    rng = random.Random(6)
    texts = [
        make_text_containing(rng, ["nitwit", "nit wit", "", ""][n % 4])
        for n in range(200)
    ]
    labels_df = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    fitted_model = toxicity.fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)), labels_df
    )
    clean_score, split_score = score_texts(
        spark,
        fitted_model,
        [make_text_containing(rng, phrase) for phrase in ("nit wit", "ni twit")],
    )
    assert clean_score < 0.5 < split_score


def test_detects_insult_at_end_of_long_text(spark, model):
    text = random_prose(random.Random(4), 20_000) + " You blockhead."
    (scored_row,) = toxicity.score_toxicity(
        make_documents_df(spark, [(1, text)]), model
    ).collect()
    assert scored_row.toxic_sentences == 1


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_edge_case_rows_are_scored_as_clean(spark, model, rows):
    scored_rows = toxicity.score_toxicity(
        make_documents_df(spark, rows), model
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score < 0.5 for row in scored_rows
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 3), ([(1, 0)], 1 / 4), ([(2, 1), (3, 0)], 1 / 2)]
)
def test_scores_are_constant_without_training_words_from_both_classes(
    spark, labels, score
):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, None), (3, "123")])
    untrained_model = toxicity.fit_toxicity_model(
        docs_df, make_labels_df(spark, labels)
    )
    assert score_texts(spark, untrained_model, ["other words", None]) == pytest.approx(
        [score] * 2
    )


def test_query_meets_recall_and_false_positive_targets_on_held_out_labels(
    spark, data_dirs
):
    labels_df = queries.read_table(spark, data_dirs["sf0.01"], "labels")
    scores_df = queries.toxicity_scores(spark, data_dirs["sf0.01"])
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert held_out.query("toxic == 1").predicted.mean() >= 0.7
    assert held_out.query("toxic == 0").predicted.mean() <= 0.03
