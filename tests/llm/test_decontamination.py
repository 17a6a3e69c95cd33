"""Test the latent space against an exact SVD and leak detection on synthetic benchmark items."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from feedscope.llm import decontamination, latent, overlap, queries
from feedscope.llm.decontamination import (
    compute_lcs_lengths,
    find_leaks,
    flag_contaminated,
)
from tests.checks import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_prose,
    random_unspaced_text,
    words,
)


def make_items_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string, answer string")


def replace_every_nth_word(
    rng: random.Random, item: list[str], interval: int
) -> list[str]:
    return [
        words(rng, 1)[0] if n % interval == 1 else word for n, word in enumerate(item)
    ]


def test_lcs_lengths_match_dynamic_programming_reference():
    rng = random.Random(1)
    for _ in range(200):
        left, right = (rng.choices(range(4), k=rng.randrange(70)) for _ in range(2))
        subsequence, substring = np.zeros((2, len(left) + 1, len(right) + 1), int)
        for i, j in np.ndindex(len(left), len(right)):
            is_match = left[i] == right[j]
            substring[i + 1, j + 1] = is_match * (substring[i, j] + 1)
            best_if_skipped = max(subsequence[i, j + 1], subsequence[i + 1, j])
            subsequence[i + 1, j + 1] = max(
                subsequence[i, j] + is_match, best_if_skipped
            )
        assert compute_lcs_lengths(left, right) == (
            subsequence[-1, -1],
            substring.max(),
        )


def test_latent_space_matches_exact_svd(spark):
    rng = random.Random(2)
    topics = [[f"t{topic}w{n}" for n in range(18)] for topic in range(5)]
    texts = [" ".join(rng.sample(rng.choice(topics), 16)) for _ in range(300)]
    tokenized = latent.tokenize_words([text.encode() for text in texts])
    passages = latent.to_passage_matrix(tokenized.ids + 1)
    corpus = latent.TokenizedCorpus(
        make_documents_df(spark, enumerate(texts[150:])), tokenized.vocabulary
    )
    idf, vectors = latent.fit_latent_space(corpus, passages[:150], rank=5)

    matrix = np.zeros((len(texts), corpus.terms))
    np.put_along_axis(matrix, passages, 1, axis=1)
    np.testing.assert_allclose(idf[1:], np.log(301 / (matrix.sum(axis=0)[1:] + 0.5)))
    exact_basis = np.linalg.svd((matrix * idf)[:, 1:])[2][:5]
    fitted_basis = np.linalg.qr(vectors[1:] / idf[1:, None])[0]
    assert np.linalg.svdvals(exact_basis @ fitted_basis).min() > 0.999


@pytest.mark.parametrize(
    ("items", "block_bytes"), [(1, 2**20), (80, 2**20), (20, 4000)]
)
def test_detects_injected_leaks_without_false_positives(
    spark, monkeypatch, items, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    benchmark = [words(rng, rng.randrange(20, 60)) for _ in range(items)]
    texts = [random_prose(rng, 300) for _ in range(200)]
    expected = []
    for item_id, item in enumerate(benchmark):
        padded = [
            part
            for n, word in enumerate(item)
            for part in [word, "um"][: 1 + (n % 4 == 0)]
        ]
        uppercased = [word.upper() + "," for word in item]
        leaks = [uppercased, replace_every_nth_word(rng, item, 4), padded, item[3:19]]
        expected += [(len(texts) + n, item_id) for n in range(len(leaks))]
        for passage in [*leaks, item[:6]]:
            prefix = words(rng, rng.randrange(40))
            suffix = words(rng, 30)
            texts.append(" ".join(prefix + passage + suffix))

    items_df = make_items_df(
        spark, [(n, " ".join(item), None) for n, item in enumerate(benchmark)]
    )
    leaks = find_leaks(make_documents_df(spark, enumerate(texts)), items_df)
    assert_rows(leaks.select("doc_id", "item_id"), expected)


def test_detects_leaks_among_distractor_words_in_full_block(spark):
    rng = random.Random(9)
    vocabulary = [f"w{n}" for n in range(6000)]
    # The words surrounding each leak occur in many other items and dominate the latent space.
    benchmark = [
        rng.sample(vocabulary[: 300 if n < 1500 else 6000], 40) for n in range(3700)
    ]
    rows = [(n, " ".join(item), None) for n, item in enumerate(benchmark)]
    assert (
        0.95
        < sum(64 + len(text) for _, text, _ in rows) / decontamination.BLOCK_BYTES
        <= 1
    )
    texts = []
    for n, item in enumerate(benchmark[-300:]):
        leak = [item, item[5:18], replace_every_nth_word(rng, item, 3)][n % 3]
        prefix, suffix = (
            rng.sample(vocabulary[:300], count) for count in (30 + n % 16, 40)
        )
        texts.append(" ".join(prefix + leak + suffix))
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)), make_items_df(spark, rows)
    )
    assert_rows(
        leaks_df.select("doc_id", "item_id"), [(n, 3400 + n) for n in range(300)]
    )


def test_contiguous_match_spans_item_sections_but_not_documents(spark):
    item = [f"q{n}" for n in range(400)]
    filler = ["so"] * 25
    texts = [
        filler + item[194:207],
        item[194:206],
        filler + item[50:57],
        item[57:63] + filler,
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)), partitions=1)
    leaks_df = find_leaks(docs_df, make_items_df(spark, [(1, " ".join(item), None)]))
    assert_rows(leaks_df.select("doc_id", "longest_run"), [(0, 13)])


def test_covered_passages_match_brute_force():
    rng = np.random.default_rng(10)
    passages = latent.to_passage_matrix(rng.integers(1, 90, (60, 16)))
    windows = rng.integers(0, 90, (200, 32))
    weights = np.append(0, rng.random(89) ** 3)
    expected = [
        (window_idx, passage_idx)
        for window_idx, window in enumerate(windows)
        for passage_idx, passage in enumerate(passages)
        if np.average(np.isin(passage, window), weights=weights[passage]) >= 0.4
    ]
    actual = overlap.find_covered_passages(
        windows, overlap.index_terms(passages, weights, 0.4)
    )
    assert expected and list(zip(*actual)) == expected


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    rng = random.Random(4)
    question = [f"q{n}" for n in range(40)]
    answer = "forty two exactly"
    paraphrase = " ".join(
        word if n % 9 < 5 else "so" for n, word in enumerate(question[:-2])
    )
    texts = [
        f"{paraphrase} {answer}",
        f"{paraphrase} who knows",
        f"{random_prose(rng, 50)} {answer}",
    ]
    items_df = make_items_df(spark, [(7, " ".join(question), answer)])
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate([*texts, random_prose(rng, 9000)])), items_df
    )
    assert_rows(leaks_df.drop("cosine"), [(0, 7, 22 / 40, 5, True)])


def test_detects_leaked_answers_and_short_items(spark):
    rng = random.Random(11)

    def make_phrase(prefix: str, count: int, start: int = 0) -> str:
        return " ".join(f"{prefix}{n}" for n in range(start, start + count))

    items = [
        (1, make_phrase("a", 7), make_phrase("b", 30)),
        (2, make_phrase("c", 40), make_phrase("d", 40)),
        (3, make_phrase("e", 5), make_phrase("f", 4)),
        (4, make_phrase("g", 6), None),
        (5, make_phrase("h", 4), make_phrase("i", 2)),
        (6, None, make_phrase("j", 20)),
    ]
    leaks = [
        (1, f"{make_phrase('a', 7)}? {make_phrase('b', 30)}"),
        (2, make_phrase("d", 13, 20)),
        (2, f"{make_phrase('c', 6, 34)} {make_phrase('d', 7)}"),
        (3, f"{make_phrase('e', 5)}? Answer: {make_phrase('f', 4)}"),
        (4, make_phrase("g", 6).upper()),
        (5, f"{make_phrase('h', 4)}? Answer: {make_phrase('i', 2)}"),
        (6, make_phrase("j", 20)),
    ]
    clean = [
        make_phrase("a", 7),
        make_phrase("f", 4),
        make_phrase("g", 5),
        "g0 g1 g2 so g3 g4 g5",
        make_phrase("h", 4),
    ]
    passages = [*(passage for _, passage in leaks), *clean]
    texts = [
        f"{random_prose(rng, 45)} {passage} {random_prose(rng, 40)}"
        for passage in passages
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)), make_items_df(spark, items)
    )
    assert_rows(
        leaks_df.select("doc_id", "item_id"),
        [(n, item_id) for n, (item_id, _) in enumerate(leaks)],
    )


def test_detects_reordered_sections_but_not_reversed_words(spark):
    rng = random.Random(8)
    item = [f"q{n}" for n in range(60)]
    passages = [replace_every_nth_word(rng, item[30:] + item[:30], 7), item[::-1]]
    texts = [
        " ".join(words(rng, 200) + passage + words(rng, 200)) for passage in passages
    ]
    items_df = make_items_df(spark, [(7, " ".join(item), "not given")])
    leaks_df = find_leaks(make_documents_df(spark, enumerate(texts)), items_df)
    assert_rows(leaks_df.drop("cosine"), [(0, 7, 51 / 60, 6, False)])


def test_handles_edge_case_documents_and_items(spark):
    rows = make_edge_case_rows()
    suffix = dict(rows)[9001][-200:]
    items = [
        (1, None, None),
        (2, "", ""),
        (3, "two lines", None),
        *[(None, suffix, None)] * 2,
    ]
    flags = flag_contaminated(
        make_documents_df(spark, rows), make_items_df(spark, items)
    ).collect()
    assert Counter(row.doc_id for row in flags) == Counter(doc_id for doc_id, _ in rows)
    actual = Counter(
        (row.doc_id, row.n_items, row.item_id) for row in flags if row.contaminated
    )
    assert actual == {
        (9001, 1, None): 1,
        (9003, 1, 3): 2,
        (9004, 1, 3): 2,
        (None, 1, 3): 2,
    }


def test_detects_paraphrased_excerpt_of_long_item(spark):
    rng = random.Random(6)
    item = words(rng, 8000)
    texts = [item, replace_every_nth_word(rng, item[5000:5600], 4), words(rng, 8000)]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(docs_df, make_items_df(spark, [(1, " ".join(item), None)]))
    assert_rows(leaks_df.select("doc_id", "item_id"), [(0, 1), (1, 1)])


def test_detects_leaks_in_text_without_spaces(spark):
    rng = random.Random(7)
    item = random_unspaced_text(rng, 50)
    passages = [
        item,
        "".join("々" if n % 5 == 1 else char for n, char in enumerate(item)),
        item[:6],
    ]
    texts = [
        random_unspaced_text(rng, 333) + passage + random_unspaced_text(rng, 200)
        for passage in passages
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_items_df(spark, [(1, item, None)]),
    )
    assert_rows(leaks_df.select("doc_id", "item_id"), [(0, 1), (1, 1)])


def test_empty_corpus_or_benchmark_flags_nothing(spark):
    text = random_prose(random.Random(5), 30)
    assert flag_contaminated(
        make_documents_df(spark, []), make_items_df(spark, [(1, text, None)])
    ).isEmpty()
    flags_df = flag_contaminated(
        make_documents_df(spark, [(1, text)]), make_items_df(spark, [])
    )
    assert_rows(flags_df, [(1, False, 0, None, None)])


def test_query_flags_documents_with_benchmark_ngram_overlap(spark, data_dirs):
    def get_shingles(text: str) -> set[tuple]:
        tokens = text.lower().replace(",", "").replace(".", "").split()
        return {tuple(tokens[start : start + 13]) for start in range(len(tokens) - 12)}

    data_dir = data_dirs["sf0.01"]
    items = queries.read_table(spark, data_dir, "benchmark").collect()
    item_shingles = set().union(*(get_shingles(item.text) for item in items))
    docs = queries.read_table(spark, data_dir).collect()
    expected = [
        (doc.doc_id, not item_shingles.isdisjoint(get_shingles(doc.text)))
        for doc in docs
    ]
    assert any(flag for _, flag in expected)
    assert_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
