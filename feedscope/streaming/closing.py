"""Finalize 15-minute slots using a custom event-time watermark.

A slot closes once an event arrives that is `lateness` past its end. Its result is then emitted
once; late rows for that slot are dropped, counted and logged. Rows within a batch may be out of
order. A row timestamped more than `max_lead` ahead of processing time does not advance the
watermark: it stays in state until its slot closes normally.

Spark's built-in watermark lags by one batch, so a long backfill would load the entire history
into the state store. Here the slots that a batch closes use a regular batch aggregation, and
only the partial aggregates of open slots are carried over to the next batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedscope.functions.clock import SLOT_SECONDS
from feedscope.operators.reshape import union_by_name
from feedscope.session import run_concurrently
from feedscope.sources.tables import Table
from feedscope.streaming.runner import (
    StreamJob,
    create_empty_batch,
    for_each_batch,
    with_batch_id,
)

logger = logging.getLogger(__name__)

LATENESS, MAX_LEAD = "10 minutes", "5 minutes"

# In epoch seconds, earlier than any timestamp.
_INITIAL_WATERMARK = -(2**62)


class DroppedRowsError(RuntimeError):
    """Raised when late rows were dropped in a run that requires complete results."""


@dataclass(frozen=True)
class SlotJob(StreamJob):
    """A slot streaming job. `batches` reads the per-batch counts of late and future-dated rows."""

    batches: Callable[[], DataFrame]

    def dropped_rows(self) -> int:
        """Return the number of late rows dropped across all runs in this job's directory."""
        return self.batches().agg(F.sum("dropped_rows")).first()[0] or 0

    def complete_result(self) -> DataFrame:
        """Return `result()`, raising `DroppedRowsError` if any row was dropped."""
        result_df = self.result()
        if dropped_count := self.dropped_rows():
            raise DroppedRowsError(
                f"{dropped_count} rows arrived after their slots had closed"
            )
        return result_df


class SlotStateStore:
    """Partial aggregates for a stream's open slots, persisted in `folder`.

    `build_entries` maps events to rows with a slot `ts`, and `fold` aggregates those rows. The
    `open` table alternates between two partitions, and the `batches` table is a write-ahead log
    of each batch's watermark. Together they make batch retries deterministic.
    """

    def __init__(
        self,
        events: DataFrame,
        build_entries: Callable[[DataFrame], DataFrame],
        fold: Callable[[DataFrame], DataFrame],
        folder: str,
        lateness: str,
        max_lead: str | None,
    ) -> None:
        self._events = events
        self._entries = build_entries
        self._fold = fold
        self._folder = folder
        self._lateness = lateness
        self._max_lead = max_lead
        self.sample = fold(build_entries(create_empty_batch(events)))
        state_template = with_batch_id(self.sample, 0).withColumn("turn", F.lit(0))
        self._open = Table.like(state_template, f"{folder}/open", "turn", bulky=True)
        log_template = with_batch_id(
            self._note(create_empty_batch(events), _INITIAL_WATERMARK), 0
        )
        self._batches = Table.like(
            log_template, f"{folder}/batches", "batch_id"
        ).create()

    def start(
        self,
        on_close: Callable[[DataFrame, int], None],
        read_output: Callable[[], DataFrame],
        every: str | None,
    ) -> SlotJob:
        """Start the stream, passing each batch's closed-slot aggregates and ID to `on_close`."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            previous_watermark, watermark = self._decide(batch, batch_id)
            on_time_df = batch.filter(F.unix_seconds("time") >= previous_watermark)
            state_df = self._open.read_partitions([(batch_id - 1) % 2])
            state_df = state_df.filter(F.col("batch_id") == batch_id - 1)
            combined_df = union_by_name(state_df, self._entries(on_time_df))
            is_closed = F.unix_seconds("ts") < watermark
            next_state_df = with_batch_id(
                self._fold(combined_df.filter(~is_closed)), batch_id
            )
            next_state_df = next_state_df.withColumn("turn", F.lit(batch_id % 2))
            steps = {
                "close": lambda: on_close(
                    self._fold(combined_df.filter(is_closed)), batch_id
                ),
                "carry": lambda: self._open.replace(next_state_df),
            }
            run_concurrently(batch.sparkSession, steps)

        query = for_each_batch(self._events, process_batch, self._folder, every)
        return SlotJob(query, read_output, self._batches.read)

    def _decide(self, batch: DataFrame, batch_id: int) -> tuple[int, int]:
        """Log the batch if new; return the watermarks before and after it, in epoch seconds."""

        def read_log_entry(log_batch_id: int) -> Row | None:
            return self._batches.read_partitions([log_batch_id]).first()

        previous_entry = read_log_entry(batch_id - 1)
        previous_watermark = (
            previous_entry.closed_before if previous_entry else _INITIAL_WATERMARK
        )
        if not self._batches.stored_among([batch_id]):
            self._batches.replace(
                with_batch_id(self._note(batch, previous_watermark), batch_id)
            )
        log_entry = read_log_entry(batch_id)
        if log_entry.dropped_rows or log_entry.held_rows:
            message = "batch %d dropped %d late rows and holds back %d rows dated in the future"
            logger.warning(
                message, batch_id, log_entry.dropped_rows, log_entry.held_rows
            )
        return previous_watermark, log_entry.closed_before

    def _note(self, batch: DataFrame, previous_watermark: int) -> DataFrame:
        event_seconds = F.unix_seconds("time")
        is_future = F.lit(False)
        if self._max_lead is not None:
            is_future = event_seconds > F.unix_seconds(
                F.current_timestamp()
            ) + _interval_to_seconds(self._max_lead)
        cutoff = F.max(F.when(~is_future, event_seconds)) - _interval_to_seconds(
            self._lateness
        )
        slot_boundary = F.floor(cutoff / SLOT_SECONDS) * SLOT_SECONDS
        return batch.agg(
            F.greatest(slot_boundary, F.lit(previous_watermark)).alias("closed_before"),
            F.count_if(event_seconds < previous_watermark).alias("dropped_rows"),
            F.count_if(is_future).alias("held_rows"),
        )


def _interval_to_seconds(interval: str) -> Column:
    return F.unix_seconds(
        F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL '{interval}'")
    )
