"""Exact ranks, running totals and top-N rows within groups of any size.

A window over a whole group runs in a single task. These operators split the rows into roughly
equal partitions, process each independently, and combine only the partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.operators.joins import SALT_BUCKETS, join_lookup
from feedscope.workspace import materialize


class OrderedGroups:
    """Rows range-partitioned and sorted on `by` and `order`, materialized for stable partitions.

    Rows that tie on `order` share a partition, so pre-aggregate heavy ties or add a tiebreaker
    column to avoid skew. `order` values must be deterministic across task retries, so
    materialize any that come from floating-point sums first.
    """

    def __init__(
        self, rows: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> None:
        self._by = by
        self._order = order
        self._columns = rows.columns
        sorted_rows = rows.repartitionByRange(*by, *order).sortWithinPartitions(
            *by, *order
        )
        position_cols = {
            "_slice": F.struct(*by, F.spark_partition_id().alias("_number")),
            "_serial": F.monotonically_increasing_id(),
        }
        self._sliced = materialize(sorted_rows.withColumns(position_cols))

    def rows(self) -> DataFrame:
        """Return the materialized rows, so that later passes avoid recomputing them."""
        return self._sliced.select(*self._columns)

    def with_rank(self) -> DataFrame:
        """Add the 1-based row number `i` within each group, and the group size `n`."""
        partition_stats = self._sliced.groupBy("_slice").agg(
            F.count("*").alias("_rows"), F.min("_serial").alias("_first_serial")
        )
        rank = F.col("_rows_before") + F.col("_serial") - F.col("_first_serial") + 1
        joined = join_lookup(
            self._sliced, self._with_offsets(partition_stats, ["_rows"]), ["_slice"]
        )
        return joined.select(
            *self._columns, rank.alias("i"), F.col("_rows_total").alias("n")
        )

    def with_running_totals(self, *weights: str) -> DataFrame:
        """Add `<weight>_before`, the sum over the group's preceding rows, and `<weight>_total`."""
        partition_stats = self._sliced.groupBy("_slice").agg(
            *(F.sum(name).alias(name) for name in weights)
        )
        running_totals = {
            f"{name}_before": F.col(f"{name}_before")
            + _sum_preceding(name, ["_slice"], self._order)
            for name in weights
        }
        # The join and the window have the same key, so they share one shuffle.
        joined = self._sliced.join(
            self._with_offsets(partition_stats, weights), "_slice"
        )
        return joined.withColumns(running_totals).drop("_slice", "_serial")

    def _with_offsets(
        self, partition_stats: DataFrame, weights: Sequence[str]
    ) -> DataFrame:
        """Replace partial sums with the group's total and its sum over preceding partitions."""
        group_cols = [f"_slice.{name}" for name in self._by]
        offsets = {}
        for name in weights:
            offsets[f"{name}_before"] = _sum_preceding(
                name, group_cols, ["_slice._number"]
            )
            offsets[f"{name}_total"] = F.sum(name).over(Window.partitionBy(*group_cols))
        return partition_stats.withColumns(offsets).drop(*weights)


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with their rank in `place`. `order` must have no ties."""
    candidates = rows.withColumn("_part", F.spark_partition_id() % SALT_BUCKETS)
    for partition_cols in ([*by, "_part"], by):
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        candidates = candidates.withColumn("place", rank).filter(F.col("place") <= n)
    return candidates.drop("_part")


def _sum_preceding(
    weight: str, partition_cols: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(weight).over(window))
