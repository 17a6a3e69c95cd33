"""Streaming job that tracks each user's first-seen time per acquisition source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.clock import event_date
from feedscope.functions.events import FEED, MESSAGES
from feedscope.operators.reshape import union_logs
from feedscope.sources.logs import Logs
from feedscope.sources.tables import Table
from feedscope.streaming.runner import (
    StreamJob,
    create_empty_batch,
    for_each_batch,
    with_batch_id,
)

_USER_SOURCE_KEYS = ("user_id", "source")


def start_first_seen(logs: Logs, folder: str, every: str | None = None) -> StreamJob:
    """Start a stream that maintains the `first_seen` table, keyed by user and source.

    Spark's state store holds the earliest event per key. Each batch writes only new or updated
    keys under its `batch_id`, without reading the table. Use `deduplicate_first_seen` on read.
    """
    updates_df = _get_first_seen_updates(union_logs(*logs))
    template = with_batch_id(create_empty_batch(updates_df), 0)
    table = Table.like(
        template, f"{folder}/first_seen", "batch_id", bulky=True
    ).create()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.replace(with_batch_id(batch, batch_id))

    query = for_each_batch(updates_df, write_batch, folder, every, mode="update")
    return StreamJob(query, lambda: deduplicate_first_seen(table.read()))


def deduplicate_first_seen(df: DataFrame) -> DataFrame:
    """Return the record with the latest `batch_id` for each user and source."""
    columns = ("first_time", "first_date", "first_product")
    return df.groupBy(*_USER_SOURCE_KEYS).agg(
        *(F.max_by(name, "batch_id").alias(name) for name in columns)
    )


def _get_first_seen_updates(events: DataFrame) -> DataFrame:
    """Return the (user, source) pairs whose earliest event is in the current batch."""
    # Pack the timestamp and product into one sort key; feed events sort first on ties.
    sort_key = F.unix_micros("time") * 2 + (F.col("product") == MESSAGES).cast("int")
    first_seen_df = events.select(
        *_USER_SOURCE_KEYS,
        sort_key.alias("sighting"),
        _batch_timestamp().alias("stamp"),
    )
    first_seen_df = first_seen_df.groupBy(*_USER_SOURCE_KEYS).agg(
        F.min("sighting").alias("sighting"),
        F.min_by("stamp", "sighting").alias("stamp"),
    )
    first_time = F.timestamp_micros(F.shiftright("sighting", 1))
    return first_seen_df.filter(F.col("stamp") == _batch_timestamp()).select(
        *_USER_SOURCE_KEYS,
        first_time.alias("first_time"),
        event_date(first_time).alias("first_date"),
        F.when(F.col("sighting") % 2 == 0, FEED)
        .otherwise(MESSAGES)
        .alias("first_product"),
    )


def _batch_timestamp() -> Column:
    """Return the micro-batch timestamp, which is constant within a batch and across retries."""
    return F.current_timestamp()
