"""Test SimHash fingerprints, pivot filtering and connected components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from feedscope.llm import components, queries, simhash
from tests.checks import assert_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_prose


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(
    fingerprints: list[int], max_distance: int
) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


def make_clustered_fingerprints(rng: random.Random) -> list[int]:
    """Generate random pairs, a dense cluster with duplicates, and a long chain of 3-4 bit flips."""

    def flip_bits(value: int, n_flips: int, n_bits: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(n_bits), n_flips))

    base_values = [rng.getrandbits(64) for _ in range(200)]
    chain = [2**64 - 1]
    for _ in range(150):
        chain.append(flip_bits(chain[-1], rng.choice([3] * 30 + [4])))
    cluster = [
        flip_bits(base_values[0], rng.randrange(7), n_bits=30) for _ in range(300)
    ]
    neighbors = [flip_bits(value, n % 6) for n, value in enumerate(base_values)]
    return rng.sample(
        fingerprints := base_values + chain + cluster + neighbors, len(fingerprints)
    )


def make_fingerprints_df(spark, fingerprints: list[int]):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return spark.createDataFrame(enumerate(signed), "doc_id long, fingerprint long")


def test_query_matches_brute_force(spark, data_dirs):
    docs = sorted(queries.read_table(spark, data_dirs["sf0.01"]).collect())
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    expected = [
        (doc.doc_id, f"{value:016x}", docs[root_idx].doc_id)
        for doc, value, root_idx in zip(
            docs, fingerprints, reference_connected_components(fingerprints, 3)
        )
    ]
    assert_rows(queries.simhash_groups(spark, data_dirs["sf0.01"]), expected)


@pytest.mark.parametrize("max_distance", [0, 3, 5])
def test_groups_match_reference_connected_components(spark, max_distance):
    fingerprints = make_clustered_fingerprints(random.Random(max_distance))
    groups_df = simhash.group_fingerprints(
        make_fingerprints_df(spark, fingerprints), max_distance
    )
    assert_rows(
        groups_df.drop("fingerprint"),
        enumerate(reference_connected_components(fingerprints, max_distance)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_input_plan_finds_same_groups(spark, monkeypatch):
    bands = simhash._cheapest_bands(10**9, 3)
    monkeypatch.setattr(simhash, "_cheapest_bands", lambda *_: bands)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 4)
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 1)
    fingerprints = make_clustered_fingerprints(random.Random(1))
    groups_df = simhash.group_fingerprints(make_fingerprints_df(spark, fingerprints))
    assert bands > 4
    assert_rows(
        groups_df.drop("fingerprint"),
        enumerate(reference_connected_components(fingerprints, 3)),
    )


def test_pivot_filter_prunes_unrelated_pairs_before_verification():
    fingerprints = np.random.default_rng(2).integers(-(2**63), 2**63, 1000)
    fingerprints[1] = fingerprints[0] ^ 0b10101
    assert simhash._find_candidate_pairs(
        np.zeros(1000, int), fingerprints, 3
    ).shape == (2, 1)


def test_edge_case_rows_get_expected_fingerprints_and_groups(spark):
    groups = simhash.group_near_duplicates(
        make_documents_df(spark, make_edge_case_rows())
    ).collect()
    expected = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in make_edge_case_rows()
    ]
    assert_rows([(row.doc_id, row.fingerprint % 2**64) for row in groups], expected)
    assert all(
        row.component_id == (row.doc_id if row.fingerprint else -(2**63))
        for row in groups
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text, other_text = (random_prose(random.Random(seed), 3000) for seed in (3, 4))
    rows = [
        (5, text + " more"),
        (3, text.upper()),
        (4, text),
        (7, other_text),
        (7, other_text),
        (None, "x"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id"), [(3,), (7,), (None,)])


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(make_documents_df(spark, [])).isEmpty()
