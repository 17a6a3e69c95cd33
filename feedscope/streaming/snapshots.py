"""Incrementally maintained tables that stay exact regardless of how late events arrive.

Without a watermark, Spark could never evict its streaming state. Running aggregates are therefore
stored in files, as one snapshot per day or experiment. Each batch merges its entries into the
affected snapshots and rebuilds those table partitions; other partitions are not read or written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.operators.reshape import union_by_name
from feedscope.sources.tables import Table
from feedscope.streaming.runner import cached, with_batch_id


class IncrementalTable:
    """A table at `location` that `rebuild` derives from entries with the schema of `template`.

    `fold` merges partial aggregates. Snapshots and output are partitioned by `key`. Each key
    alternates between two snapshots, so a batch never overwrites the state it needs for a retry.
    """

    def __init__(
        self,
        location: str,
        key: str,
        template: DataFrame,
        fold: Callable[[DataFrame], DataFrame],
        rebuild: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._key = key
        self._fold = fold
        self._rebuild = rebuild
        versioned_df = with_batch_id(template, 0).withColumn("turn", F.lit(0))
        self._snapshots = Table.like(
            versioned_df, f"{location}_snapshots", key, "turn", bulky=True
        )
        self.table = Table.like(rebuild(template), location, key).create()

    def record(self, entries: DataFrame, batch_id: int) -> None:
        """Merge a batch's entries into the snapshots and rebuild the affected partitions."""
        with cached(entries) as new_df:
            # Safe to collect: at most one row per calendar day or experiment.
            keys = [key for (key,) in new_df.select(self._key).distinct().collect()]
            if not keys:
                return
            previous_df = self._snapshots.read_partitions(keys).filter(
                F.col("batch_id") < batch_id
            )
            write_partition = self._free_turn(previous_df)
            merged_df = self._fold(
                union_by_name(
                    previous_df.filter(F.col("turn") != write_partition), new_df
                )
            )
            self._snapshots.replace(
                with_batch_id(merged_df, batch_id).withColumn("turn", write_partition)
            )
        current_df = self._snapshots.read_partitions(keys).filter(
            F.col("turn") == write_partition
        )
        self.table.replace(self._rebuild(current_df))

    def _free_turn(self, previous_df: DataFrame) -> Column:
        """Return, for each key, the `turn` partition that doesn't hold its latest snapshot."""
        key = F.col(self._key).cast("string")
        latest_rows = (
            previous_df.groupBy(key).agg(F.max_by("turn", "batch_id")).collect()
        )
        return key.isin(
            [value for value, partition in latest_rows if partition == 0]
        ).cast("int")
