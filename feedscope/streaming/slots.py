"""Streaming 15-minute metrics and alerts. See `closing` for when a slot is finalized."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.clock import slot_start
from feedscope.functions.events import (
    FEED,
    MESSAGES,
    REACTION_SPLITS,
    build_split_predicates,
    sum_counters,
)
from feedscope.operators.bands import (
    BandConfig,
    filter_breaches,
    classify_points,
    with_alert_message,
)
from feedscope.operators.reshape import union_logs, explode_records, union_by_name
from feedscope.operators.sketches import estimate_cardinality, build_sketch
from feedscope.operators.slots import MESSAGE_SPLITS, label_slots, metric_series
from feedscope.sources.logs import Logs
from feedscope.sources.tables import Table
from feedscope.streaming.closing import LATENESS, MAX_LEAD, SlotStateStore, SlotJob
from feedscope.streaming.runner import cached, with_batch_id

_RECEIVED = "received"
_ADDITIVE_COLUMNS = (*REACTION_SPLITS, "messages", *MESSAGE_SPLITS)
_SKETCH_COLUMNS = ("readers", "senders", "recipients")


def start_slot_metrics(
    logs: Logs,
    folder: str,
    lateness: str = LATENESS,
    max_lead: str | None = MAX_LEAD,
    every: str | None = None,
) -> SlotJob:
    """Write the ten exact metrics of each closed slot with rows in both logs to the `slots` table.

    The state of an open slot is one small row per user, distributed across all tasks.
    """
    state_store = SlotStateStore(
        _events(logs),
        _build_user_entries,
        _aggregate_by_user,
        folder,
        lateness,
        max_lead,
    )
    return _write_closed_slots(
        state_store, _compute_exact_metrics, f"{folder}/slots", every
    )


def start_slot_users(
    logs: Logs,
    folder: str,
    lateness: str = LATENESS,
    max_lead: str | None = MAX_LEAD,
    every: str | None = None,
) -> SlotJob:
    """Write each closed slot's approximate distinct user counts to the `slot_users` table.

    The state of an open slot is three fixed-size HyperLogLog sketches.
    """
    state_store = SlotStateStore(
        _events(logs),
        _build_sketch_entries,
        _merge_slot_sketches,
        folder,
        lateness,
        max_lead,
    )
    return _write_closed_slots(
        state_store, _estimate_user_counts, f"{folder}/slot_users", every
    )


def start_alerts(
    logs: Logs,
    folder: str,
    lateness: str = LATENESS,
    max_lead: str | None = MAX_LEAD,
    band: BandConfig = BandConfig(),
    drops_only: bool = False,
    every: str | None = None,
) -> SlotJob:
    """Write each closed slot's metrics to `slots` and any band breaches to `alerts`.

    Both tables are partitioned by batch ID, so retries are idempotent. The lookback slots needed
    to evaluate later batches are stored in `recent`, which alternates between two partitions so
    that a batch never overwrites the state it needs for a retry.
    """

    def detect_alerts(slots_df: DataFrame) -> DataFrame:
        alerts_df = with_alert_message(
            filter_breaches(classify_points(metric_series(slots_df), band), drops_only)
        )
        return alerts_df.join(slots_df.select("ts", "batch_id"), "ts").select(
            *alerts_df.columns, "batch_id"
        )

    state_store = SlotStateStore(
        _events(logs),
        _build_user_entries,
        _aggregate_by_user,
        folder,
        lateness,
        max_lead,
    )
    template = with_batch_id(_compute_exact_metrics(state_store.sample), 0)
    history = Table.like(template, f"{folder}/slots", "batch_id")
    alerts = Table.like(
        detect_alerts(template), f"{folder}/alerts", "batch_id"
    ).create()
    recent = Table.like(
        template.withColumn("turn", F.lit(0)), f"{folder}/recent", "turn"
    ).create()

    def process_closed_slots(closed_df: DataFrame, batch_id: int) -> None:
        write_partition = F.lit(batch_id % 2)
        with cached(
            with_batch_id(_compute_exact_metrics(closed_df), batch_id)
        ) as new_slots_df:
            slots_df = union_by_name(
                recent.read().filter(F.col("turn") != write_partition).drop("turn"),
                new_slots_df,
            )
            # Most batches do not close any slots.
            if new_slots_df.count():
                history.replace(new_slots_df)
                alerts.replace(
                    detect_alerts(slots_df).filter(F.col("batch_id") == batch_id)
                )
            recent.replace(
                slots_df.orderBy(F.desc("ts"))
                .limit(band.memory)
                .withColumn("turn", write_partition)
            )

    return state_store.start(
        process_closed_slots, lambda: alerts.read().drop("batch_id"), every
    )


def _write_closed_slots(
    state_store: SlotStateStore,
    finalize: Callable[[DataFrame], DataFrame],
    location: str,
    every: str | None,
) -> SlotJob:
    """Write closed slots partitioned by batch ID, so retries are idempotent."""
    table = Table.like(
        with_batch_id(finalize(state_store.sample), 0), location, "batch_id"
    ).create()

    def write_batch(closed_df: DataFrame, batch_id: int) -> None:
        table.replace(with_batch_id(finalize(closed_df), batch_id))

    return state_store.start(write_batch, lambda: table.read().drop("batch_id"), every)


def _events(logs: Logs) -> DataFrame:
    return union_logs(
        logs.feed.select("time", "user_id", "action"),
        logs.messages.select("time", "user_id", "receiver_id", "os", "source"),
    )


def _build_user_entries(events: DataFrame) -> DataFrame:
    """Explode each event into rows of 0/1 counters for its actor and its recipient, if any."""
    role = F.col("role")
    participants = explode_records(
        [
            {"person": F.col("user_id"), "role": F.col("product")},
            {"person": F.col("receiver_id"), "role": _RECEIVED},
        ]
    )
    is_sender = role == MESSAGES
    predicates = {
        "feed_rows": role == FEED,
        _RECEIVED: role == _RECEIVED,
        **build_split_predicates(REACTION_SPLITS),
        "messages": is_sender,
        **{
            name: is_sender & cond
            for name, cond in build_split_predicates(MESSAGE_SPLITS).items()
        },
    }
    counters = (
        F.when(cond, 1).otherwise(0).alias(name) for name, cond in predicates.items()
    )
    participants_df = events.select("*", participants).filter(
        F.col("person").isNotNull()
    )
    return participants_df.select(slot_start().alias("ts"), "person", *counters)


def _aggregate_by_user(entries: DataFrame) -> DataFrame:
    return entries.groupBy("ts", "person").agg(
        *sum_counters("feed_rows", _RECEIVED, *_ADDITIVE_COLUMNS)
    )


def _compute_exact_metrics(people: DataFrame) -> DataFrame:
    counters = {
        "users_feed": "feed_rows",
        "users_messages": "messages",
        "receivers": _RECEIVED,
    }
    user_counts = (
        F.count_if(F.col(counter) > 0).alias(name) for name, counter in counters.items()
    )
    slots_df = people.groupBy("ts").agg(*user_counts, *sum_counters(*_ADDITIVE_COLUMNS))
    return label_slots(
        slots_df.filter((F.col("users_feed") > 0) & (F.col("messages") > 0))
    )


def _build_sketch_entries(events: DataFrame) -> DataFrame:
    actors = (
        F.when(F.col("product") == product, F.col("user_id"))
        for product in (FEED, MESSAGES)
    )
    users_df = events.withColumns(
        dict(zip(_SKETCH_COLUMNS, (*actors, F.col("receiver_id"))))
    )
    sketches = (build_sketch(name).alias(name) for name in _SKETCH_COLUMNS)
    by_slot = users_df.groupBy(slot_start().alias("ts"))
    return by_slot.agg(F.count("*").alias("event_count"), *sketches)


def _merge_slot_sketches(entries: DataFrame) -> DataFrame:
    sketches = (F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS)
    return entries.groupBy("ts").agg(*sum_counters("event_count"), *sketches)


def _estimate_user_counts(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "ts",
        "event_count",
        estimate_cardinality(F.col("readers")).alias("users_feed"),
        estimate_cardinality(F.col("senders")).alias("users_messages"),
        estimate_cardinality(F.hll_union("readers", "senders")).alias("users"),
        estimate_cardinality(F.col("recipients")).alias("receivers"),
    )
