"""Distributed connected components using edge contraction and large-star steps.

Each iteration contracts every partition's subgraph into stars, then redirects each edge to its
target's smallest neighbour (Kiveris et al. 2014), which halves path lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.tables import salted_join
from feedscope.workspace import materialize

LINK_FIELDS = "node long, root long"
LINKS_AT_ONCE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes are omitted.

    `edges` has the same two columns, with the larger endpoint of each edge in `node`.
    """
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        stars = materialize(sorted_edges.mapInArrow(_contract_edges, LINK_FIELDS))
        min_roots = stars.groupBy("node").agg(F.min("root").alias("root"))
        if _are_stars_disjoint(stars):
            return min_roots
        with_next_root = salted_join(
            stars, min_roots.toDF("root", "next"), "root", "node", "left"
        )
        edges = with_next_root.select("node", F.coalesce("next", "root").alias("root"))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce a graph to a minimal edge set linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[np.ndarray]:
    """Rebatch two sorted integer columns into arrays of about `rows` pairs.

    Pairs with the same key (the first column) are never split across arrays.
    """
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= rows and (
            split_index := np.searchsorted(buffer[0], buffer[0, -1])
        ):
            yield buffer[:, :split_index]
            buffer = buffer[:, split_index:]
    if buffer.size:
        yield buffer


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (to_star_edges(*edges) for edges in rebatch_by_key(batches, LINKS_AT_ONCE))


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as its own root."""
    assignments = stars.union(stars.select("root", "root"))
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("root") < F.max("root")).alias("torn")
    )
    return conflict_flags.filter("torn").count() == 0
