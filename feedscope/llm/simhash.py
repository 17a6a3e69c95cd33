"""Near-duplicate detection with SimHash fingerprints (Charikar 2002) and pivot distance tables.

Each table row holds a fingerprint's Hamming distances to 64 fixed pivots. By the triangle
inequality, the difference between two rows in any coordinate is a lower bound on the distance
between their fingerprints. This prunes nearly all pairs, and the rest are verified exactly.

The table also determines partitioning. The pivots of a pair differ in two bits unique to that
pair, so the delta between the distances to them depends only on those bits, and fingerprints
within d bits have equal deltas for all but at most d pairs. With the pairs split into d + k bands,
two such fingerprints share a cell, keyed by the deltas of some k bands, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedscope.llm.components import (
    LINK_FIELDS,
    to_star_edges,
    connected_components,
    rebatch_by_key,
)
from feedscope.llm.tables import keep_doc_ids, salted_join, exclude_doc_ids
from feedscope.llm.texts import map_texts
from feedscope.operators.joins import broadcast_if_small
from feedscope.workspace import materialize

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 3, 3, 42

# A cell larger than two blocks is split into tiles of two blocks each for searching.
BLOCK_ROWS = 1024

_PIVOT_PAIRS = 32
_BASE_PIVOTS = np.array(
    [xxh64_intdigest(b"pivot", seed) for seed in range(_PIVOT_PAIRS)], np.uint64
)
_PIVOT_FLIP_MASKS = np.array(
    [0b11 << 2 * pair for pair in range(_PIVOT_PAIRS)], np.uint64
)
PIVOTS = np.concatenate([_BASE_PIVOTS, _BASE_PIVOTS ^ _PIVOT_FLIP_MASKS])

# The probability that unrelated fingerprints have the same delta, and the cost of shuffling one
# row, measured in pair comparisons. Used only to choose the number of bands.
_EQUAL_GAP, _PAIRS_PER_ROW = 3 / 8, 64
_ROW_BATCH_SIZE = 2**15


def compute_simhash_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and 64-bit `fingerprint`.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of over half the shingles, including duplicates. A text shorter than a shingle is one
    shingle, and a text without words has fingerprint 0.
    """

    def fingerprint_batch(texts: list[bytes]) -> dict[str, list[int]]:
        return {
            "fingerprint": [_compute_fingerprint(text, shingle_words) for text in texts]
        }

    return map_texts(docs, fingerprint_batch, "fingerprint long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, its component's minimum id.

    Texts are connected if their fingerprints differ in at most `max_distance` bits, so texts
    without words form one group. Duplicate rows are preserved. Null ids are matched like any
    other, and `component_id` is null only if all ids in the group are null.
    """
    return group_fingerprints(
        compute_simhash_fingerprints(docs, shingle_words), max_distance
    )


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add `component_id` to `doc_id` and `fingerprint`, searching each distinct fingerprint once."""
    fingerprints_df = materialize(fingerprints_df.select("doc_id", "fingerprint"))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    members_df = distinct_df.join(roots_df, "fingerprint", "left")
    members_df = materialize(
        members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = salted_join(members_df, component_ids_df, "root", "fingerprint").select(
        "fingerprint", "component_id"
    )
    grouped_df = salted_join(fingerprints_df, lookup_df, "fingerprint", "doc_id")
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns.

    Rows that share an id count as one document and are deduplicated to a single row.
    """
    groups_df = group_near_duplicates(docs, shingle_words, max_distance)
    is_canonical = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ids_df = groups_df.groupBy("doc_id").agg(
        is_canonical.alias("stays"), F.count("*").alias("copies")
    )
    affected_ids_df = materialize(
        ids_df.filter(~F.col("stays") | (F.col("copies") > 1))
    )
    deduplicated_df = keep_doc_ids(
        docs, affected_ids_df.filter("stays")
    ).dropDuplicates(["doc_id"])
    return exclude_doc_ids(docs, affected_ids_df).union(deduplicated_df)


def find_near_duplicate_edges(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct fingerprints that span each near-duplicate component."""
    if not 0 <= max_distance < _PIVOT_PAIRS:
        raise ValueError(f"max_distance must be from 0 to {_PIVOT_PAIRS - 1}")
    n_bands = _cheapest_bands(distinct_df.count(), max_distance)
    tiles_df = _split_into_tiles(_assign_cells(distinct_df, n_bands, max_distance))
    partitioned_df = tiles_df.repartition("tile").sortWithinPartitions("tile")
    return partitioned_df.mapInArrow(
        partial(_search_tiles, max_distance=max_distance), LINK_FIELDS
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _cheapest_bands(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost band count. More bands give more, smaller cells but the same matches."""

    def estimate_cost(n_bands: int) -> float:
        cell_size = n_fingerprints * _EQUAL_GAP ** (
            _PIVOT_PAIRS * (1 - max_distance / n_bands)
        )
        return comb(n_bands, max_distance) * (_PAIRS_PER_ROW + cell_size / 2)

    return min(range(max_distance + 1, _PIVOT_PAIRS + 1), key=estimate_cost)


def _assign_cells(distinct_df: DataFrame, n_bands: int, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per `cell` it belongs to."""
    distances = [
        f"bit_count(fingerprint ^ {pivot}L)" for pivot in PIVOTS.view(np.int64)
    ]
    deltas = [
        f"{first} - {second}"
        for first, second in zip(distances, distances[_PIVOT_PAIRS:])
    ]
    band_keys = {
        f"band{n}": F.expr(f"xxhash64({n}, {', '.join(deltas[n::n_bands])})")
        for n in range(n_bands)
    }
    cells = F.array(
        *(
            F.xxhash64(*band_cols)
            for band_cols in combinations(band_keys, n_bands - max_distance)
        )
    )
    return distinct_df.withColumns(band_keys).select(
        "fingerprint", F.explode(cells).alias("cell")
    )


def _split_into_tiles(cells_df: DataFrame) -> DataFrame:
    """Split skewed cells into bounded-size tiles, so that every pair in a cell shares a `tile`."""
    sizes_df = cells_df.groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")
    )
    joined_df = cells_df.join(
        broadcast_if_small(sizes_df.filter(F.col("blocks") > 2)), "cell", "left"
    )
    n_blocks = F.coalesce("blocks", F.lit(2))
    block_id = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    other_blocks = F.array_remove(F.sequence(F.lit(0), n_blocks - 1), block_id)
    paired_df = joined_df.withColumn("other", F.explode(other_blocks))
    tile = F.xxhash64("cell", F.least(block_id, "other"), F.greatest(block_id, "other"))
    return paired_df.select(tile.alias("tile"), "fingerprint")


def _search_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for tiles, fingerprints in rebatch_by_key(batches, _ROW_BATCH_SIZE):
        left, right = _find_candidate_pairs(tiles, fingerprints, max_distance)
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield to_star_edges(left[is_match], right[is_match])


def _find_candidate_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the pairs in each tile whose pivot distances all differ by at most `max_distance`.

    Rows are sorted by distance to the first pivot, so pairs that it prunes are never generated.
    """
    distances = np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).view(
        np.int8
    )
    sort_keys = np.unique(tiles, return_inverse=True)[1] * 128 + distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    distances = distances[order]
    fingerprints = fingerprints[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")

    rows = np.arange(len(fingerprints))
    lag = 1
    candidates = [np.empty((2, 0), np.int64)]
    while len(rows := rows[rows + lag < window_ends[rows]]):
        candidate_rows = rows[
            np.abs(distances[rows] - distances[rows + lag]).max(axis=1) <= max_distance
        ]
        candidates.append(
            np.stack([fingerprints[candidate_rows], fingerprints[candidate_rows + lag]])
        )
        lag += 1
    return np.hstack(candidates)
