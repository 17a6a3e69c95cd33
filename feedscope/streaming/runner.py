"""Helpers for running streams. Each job stores its checkpoint and tables in one directory.

Restarting a job with the same directory resumes from its checkpoint. With a trigger interval
`every`, such as "1 minute", the job runs until stopped. Without one it processes the available
data and terminates, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedscope.session import temporary_settings
from feedscope.sources.tables import create_empty_df

# A streaming query clones the session on start, so these defaults apply only to that query.
# The caller's settings take precedence.
_STREAM_DEFAULTS = {
    # A batch may be small in bytes and still write to many daily partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32kb",
    # Keep state on executor disks instead of the heap; it is persisted with the checkpoint.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID; failed batches replay on restart."""
    spark = stream_df.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    defaults = {
        key: value
        for key, value in _STREAM_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    with temporary_settings(spark, defaults):
        return writer.start(checkpointLocation=f"{folder}/progress")


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Create an empty batch with the stream's schema, for deriving downstream table schemas."""
    return create_empty_df(stream_df.sparkSession, stream_df.schema)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch_id` column."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across actions, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
