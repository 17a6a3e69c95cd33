"""Streaming jobs that maintain the daily summary and the daily feed KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.clock import event_date
from feedscope.functions.events import (
    FEED,
    MESSAGES,
    REACTION_SPLITS,
    counts,
    sum_counters,
)
from feedscope.operators.kpis import (
    feed_counts,
    aggregate_daily_feed,
    kpis_from_tallies,
)
from feedscope.operators.reshape import union_logs
from feedscope.operators.summary import (
    DIMENSIONS,
    USER_DAY_KEYS,
    message_counters,
    sum_by_dimension,
)
from feedscope.sources.logs import Logs
from feedscope.streaming.runner import StreamJob, create_empty_batch, for_each_batch
from feedscope.streaming.snapshots import IncrementalTable

_ENTRY_KEYS = ("product", "user_id", "receiver_id", *DIMENSIONS)


def start_daily_summary(logs: Logs, folder: str, every: str | None = None) -> StreamJob:
    """Start a stream that maintains the `summary` table by gender, age and OS."""
    events = union_logs(
        logs.feed.select("time", "user_id", "action", *DIMENSIONS),
        logs.messages.select("time", "user_id", "receiver_id"),
    )
    template = _build_summary_entries(create_empty_batch(events))
    summary = IncrementalTable(
        f"{folder}/summary", "event_date", template, _aggregate_entries, _build_summary
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        summary.record(_build_summary_entries(batch), batch_id)

    return StreamJob(
        for_each_batch(events, process_batch, folder, every), summary.table.read
    )


def start_feed_kpis(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Start a stream that maintains the daily feed KPIs in the `feed_kpis` table."""
    events = feed.select("time", "user_id", "post_id", "action")
    template = aggregate_daily_feed(create_empty_batch(events))
    merge_counts = feed_counts().merge
    kpis = IncrementalTable(
        f"{folder}/feed_kpis", "date", template, merge_counts, kpis_from_tallies
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        kpis.record(aggregate_daily_feed(batch), batch_id)

    return StreamJob(
        for_each_batch(events, process_batch, folder, every), kpis.table.read
    )


def _build_summary_entries(events: DataFrame) -> DataFrame:
    """Compute additive daily counts per feed user and dimensions, and per sender and recipient."""
    grouped = events.groupBy(event_date().alias("event_date"), *_ENTRY_KEYS)
    return grouped.agg(*counts({**REACTION_SPLITS, "messages": ("product", MESSAGES)}))


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("event_date", *_ENTRY_KEYS).agg(
        *sum_counters(*REACTION_SPLITS, "messages")
    )


def _build_summary(entries: DataFrame) -> DataFrame:
    feed_df, messages_df = (
        entries.filter(F.col("product") == name) for name in (FEED, MESSAGES)
    )
    user_feed_df = feed_df.select(*USER_DAY_KEYS, *DIMENSIONS, *REACTION_SPLITS)
    return sum_by_dimension(user_feed_df, message_counters(messages_df))
