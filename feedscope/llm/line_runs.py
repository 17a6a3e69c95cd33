"""An LSM-style index of previously seen lines, stored as sorted runs of hashes in a shared folder.

A run is a Parquet folder, bucketed and sorted by hash, so a batch can be merge-joined against it
without shuffling or sorting the run again. Runs are immutable: each is written to its own folder
and then committed to a manifest, so an interrupted job leaves the index unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedscope.session import get_shuffle_partitions, temporary_settings
from feedscope.sources.tables import Table

HASH_COLUMNS = ["hash_high", "hash_low"]

_RUN_FIELDS = "hash_high long, hash_low long, owner long"
_MANIFEST_FIELDS = (
    "name string, level long, first_batch long, last_batch long, buckets long"
)


class IndexRun(NamedTuple):
    """Manifest entry for the hashes first seen in batches `first_batch` through `last_batch`."""

    name: str
    level: int
    first_batch: int
    last_batch: int
    buckets: int


class LineHashIndex:
    """An index mapping each line hash to its `owner`, the first document containing the line.

    Once `fanout` runs share a level, they are compacted into one run at the next level, so the
    number of runs grows logarithmically with the number of batches. Folders no longer referenced
    by `runs` may be deleted. The bucket count is fixed by the first batch, and defaults to the
    session's shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanout: int = 4,
        buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = folder
        self._fanout = fanout
        schema = StructType.fromDDL(_MANIFEST_FIELDS)
        self._manifest = Table(spark, f"{folder}/manifest", schema, ()).create()
        self.runs: list[IndexRun] = []
        manifest_runs = (IndexRun(*row) for row in self._manifest.read().collect())
        for run in sorted(manifest_runs, key=lambda run: (run.last_batch, run.level)):
            self._adopt(run)
        self._buckets = (
            self.runs[0].buckets
            if self.runs
            else buckets or get_shuffle_partitions(spark)
        )

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Add a batch of hashes with their `owner`, and return the run containing the new hashes.

        Batch ids must increase. Adding an existing id again is a no-op, so retries are
        idempotent. Within a batch, the smallest owner is treated as the first occurrence.
        """
        for run in self.runs:
            if run.first_batch <= batch_id <= run.last_batch:
                return self._read(run)
        if self.runs and batch_id < self.runs[-1].last_batch:
            raise ValueError(
                f"batch {batch_id} comes after batch {self.runs[-1].last_batch}"
            )
        self._compact()
        unseen_df = lines.groupBy(*HASH_COLUMNS).agg(F.min("owner").alias("owner"))
        for run in self.runs:
            unseen_df = unseen_df.join(
                self._read(run).hint("merge"), HASH_COLUMNS, "left_anti"
            )
        return self._read(self._write(unseen_df, 0, batch_id, batch_id))

    def _compact(self) -> None:
        while len(latest_runs := self.runs[-self._fanout :]) == self._fanout:
            first, last = latest_runs[0], latest_runs[-1]
            if first.level != last.level:
                return
            merged_df = reduce(DataFrame.union, map(self._read, latest_runs))
            bucketed_df = merged_df.repartition(self._buckets, *HASH_COLUMNS)
            self._write(
                bucketed_df, first.level + 1, first.first_batch, last.last_batch
            )

    def _write(
        self, hashes: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> IndexRun:
        name = f"level{level}-{first_batch}-{last_batch}-{uuid.uuid4().hex}"
        run = IndexRun(name, level, first_batch, last_batch, self._buckets)
        settings = {
            "spark.sql.shuffle.partitions": str(run.buckets),
            "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        }
        with temporary_settings(self._spark, settings), self._catalog_entry() as table:
            writer = hashes.write.bucketBy(run.buckets, *HASH_COLUMNS).sortBy(
                *HASH_COLUMNS
            )
            writer.saveAsTable(table, format="parquet", path=f"{self._folder}/{name}")
        schema = self._manifest.schema
        columns = [
            F.lit(value).cast(f.dataType).alias(f.name) for f, value in zip(schema, run)
        ]
        entry_df = self._spark.range(1, numPartitions=1).select(*columns)
        entry_df.write.parquet(self._manifest.location, mode="append")
        self._adopt(run)
        return run

    def _adopt(self, run: IndexRun) -> None:
        self.runs = [
            older for older in self.runs if older.last_batch < run.first_batch
        ] + [run]

    def _read(self, run: IndexRun) -> DataFrame:
        keys = ", ".join(HASH_COLUMNS)
        location = f"{self._folder}/{run.name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._catalog_entry() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_FIELDS}) USING parquet CLUSTERED BY ({keys}) "
                f"SORTED BY ({keys}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        A table is needed because Spark keeps bucketing metadata only in its catalog.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
