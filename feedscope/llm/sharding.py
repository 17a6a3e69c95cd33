"""Partition a corpus into contiguous shards, minimising the size of the largest shard.

The minimum capacity is found by binary search, checking each candidate by filling shards
greedily. The groups stay in Spark. The driver searches a summary of byte ranges, each covering
one or more groups, and has Spark refine the ranges that may contain a shard boundary until all
are resolved. The summary's size scales with the square of the shard count, not with the corpus.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.tables import salted_join
from feedscope.llm.texts import text_bytes
from feedscope.operators.ranking import OrderedGroups
from feedscope.workspace import materialize

ROW_OVERHEAD = 16

# Number of grid cells that each refinement pass splits the unresolved ranges into.
OUTLINE_CELLS = 8192


class _ByteRange(NamedTuple):
    start: int
    end: int
    groups: int
    first_row: int


def assign_shards(
    docs: DataFrame, shards: int, row_overhead: int = ROW_OVERHEAD
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` within the shard.

    A row's size is its text's UTF-8 length plus `row_overhead`. Identical texts form a group that
    is never split, and groups are ordered by minimum id. A group that exceeds the capacity gets its
    own shard, so the others stay balanced. Shards are empty only if there are fewer groups than
    shards. Duplicate rows get a slot each, and null ids sort first within a group.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be at least 1")
    offsets_df = materialize(_compute_row_offsets(docs, row_overhead))
    groups_df = offsets_df.groupBy("digest").agg(
        F.min("size_before").alias("start"),
        F.max(F.col("size_before") + F.col("size")).alias("end"),
        F.min("row_before").alias("first_row"),
    )
    starts, first_rows = zip(
        (0, 0), *_find_shard_boundaries(materialize(groups_df.drop("digest")), shards)
    )
    shard = _bucketize("size_before", starts[1:])
    slot = F.col("row_before") - F.lit(list(first_rows))[F.col("shard")]
    sharded_df = offsets_df.withColumn("shard", shard)
    return sharded_df.select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, folder: str, shards: int) -> None:
    """Write the documents to a new `folder` as Parquet, partitioned by `shard`, sorted by `slot`.

    Existing columns with those names are replaced. Rows with the same id and text share their
    lowest slot.
    """
    assignments = assign_shards(docs, shards).groupBy(
        F.struct("doc_id", "text_crc32").alias("key")
    )
    assignments = assignments.agg(F.min(F.struct("shard", "slot")).alias("place"))
    join_key = F.struct("doc_id", F.crc32(text_bytes()).alias("text_crc32"))
    keyed_df = docs.drop("shard", "slot").select(
        join_key.alias("key"), F.struct("*").alias("row")
    )
    sharded_df = keyed_df.join(assignments, "key").select("row.*", "place.*")
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _compute_row_offsets(docs: DataFrame, row_overhead: int) -> DataFrame:
    """Return each row's cumulative byte and row offsets, without its text."""
    text = text_bytes()
    sizes_df = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + row_overhead).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.lit(1).alias("row"),
    )
    sizes_df = materialize(sizes_df)
    min_ids_df = sizes_df.groupBy("digest").agg(F.min("doc_id").alias("leader"))
    joined_df = salted_join(sizes_df, min_ids_df, "digest", "doc_id")
    return OrderedGroups(
        joined_df, [], ["leader", "digest", "doc_id"]
    ).with_running_totals("size", "row")


def _find_shard_boundaries(groups_df: DataFrame, shards: int) -> list[tuple[int, int]]:
    """Return the starting byte and row offsets of every shard except the first."""
    total_bytes, n_groups = groups_df.agg(F.max("end"), F.count("*")).first()
    if not n_groups:
        return []
    estimator = _BoundaryEstimator([_ByteRange(0, total_bytes, n_groups, 0)], shards)
    while unresolved := estimator.in_doubt():
        resolved = set(estimator.stretches).difference(unresolved)
        estimator = _BoundaryEstimator(
            sorted([*resolved, *_refine_ranges(groups_df, unresolved)]), shards
        )

    ends = set(
        estimator.fill(estimator.smallest_capacity(hopeful=False), hopeful=False)
    )
    boundaries = [
        (r.start, r.first_row) for r in estimator.stretches if r.start in ends
    ]
    if unused_shards := shards - 1 - len(boundaries):
        # Greedy filling can leave shards unused, and adding a boundary never enlarges a shard.
        candidates_df = groups_df.filter(~F.col("start").isin(0, *ends)).select(
            "start", "first_row"
        )
        boundaries += map(
            tuple, candidates_df.orderBy(F.desc("start")).take(unused_shards)
        )
    return sorted(boundaries)


class _BoundaryEstimator:
    """Bound the greedy shard boundaries using byte ranges whose inner group offsets are unknown.

    Optimistic filling (`hopeful=True`) may split anywhere inside a multi-group range, while
    pessimistic filling never splits one. The true boundaries lie between the two.
    """

    def __init__(self, ranges: list[_ByteRange], shards: int) -> None:
        self.stretches, self._shards = ranges, shards
        self._starts = [r.start for r in ranges]
        self._total = ranges[-1].end

    def fill(self, capacity: int, hopeful: bool) -> list[int]:
        """Fill the shards greedily up to `capacity` and return their end offsets in bytes."""
        ends, position = [], 0
        for _ in range(self._shards):
            limit = min(position + capacity, self._total)
            first, last = (
                self.stretches[self._place(offset)] for offset in (position, limit)
            )
            greedy_end = (
                limit
                if limit == self._total or (hopeful and last.groups > 1)
                else last.start
            )
            min_end = first.end if hopeful or first.groups == 1 else position
            position = max(greedy_end, min_end)
            ends.append(position)
        return ends

    def smallest_capacity(self, hopeful: bool) -> int:
        """Return the minimum capacity at which all groups fit in the shards."""

        def is_feasible(capacity: int) -> bool:
            return self.fill(capacity, hopeful)[-1] == self._total

        return bisect_left(range(self._total), True, key=is_feasible)

    def in_doubt(self) -> list[_ByteRange]:
        """Return the multi-group ranges that may contain a boundary at the optimal capacity."""
        lower_bounds = self.fill(self.smallest_capacity(hopeful=True), hopeful=False)
        upper_bounds = self.fill(self.smallest_capacity(hopeful=False), hopeful=True)
        overlapping: set[_ByteRange] = set()
        for low, high in zip(lower_bounds, upper_bounds):
            if low < high:
                overlapping.update(
                    self.stretches[self._place(low) : self._place(high - 1) + 1]
                )
        return sorted(r for r in overlapping if r.groups > 1)

    def _place(self, offset: int) -> int:
        return bisect_right(self._starts, offset) - 1


def _refine_ranges(groups_df: DataFrame, ranges: list[_ByteRange]) -> list[_ByteRange]:
    """Split ranges along a finer grid. A group that spans a grid line becomes its own range."""
    widths = [r.end - r.start for r in ranges]
    width = max(1, min(sum(widths) // OUTLINE_CELLS, max(widths) // 2))
    filtered_df = _filter_to_ranges(groups_df, ranges, max(widths))
    by_cell = filtered_df.groupBy(
        "low", F.expr(f"start div {width}"), F.expr(f"end div {width}")
    )
    refined_df = by_cell.agg(
        F.min("start"), F.max("end"), F.count("*"), F.min("first_row")
    )
    return [_ByteRange(*row[3:]) for row in refined_df.collect()]


def _filter_to_ranges(
    groups_df: DataFrame, ranges: list[_ByteRange], max_width: int
) -> DataFrame:
    """Return the groups within `ranges`, each with its range's start offset as `low`."""
    ranges_json = json.dumps([{"low": r.start, "high": r.end} for r in ranges])
    parsed = F.from_json(F.lit(ranges_json), "array<struct<low: long, high: long>>")
    ranges_df = groups_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(parsed)
    )
    cells = F.expr(
        f"explode(sequence(low div {max_width}, (high - 1) div {max_width}))"
    )
    binned_df = groups_df.withColumn("cell", F.expr(f"start div {max_width}"))
    candidates_df = binned_df.join(
        F.broadcast(ranges_df.withColumn("cell", cells)), "cell"
    )
    return candidates_df.filter("start >= low AND start < high")


def _bucketize(column: str, edges: Sequence[int]) -> Column:
    """Count the ascending `edges` that are at most the column's value, using binary search."""

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({column} < {edges[mid]}, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

    return F.expr(build_search_expr(0, len(edges)))
