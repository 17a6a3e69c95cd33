"""Metric time series in 15-minute slots, used for alerting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.clock import (
    HOUR_SECONDS,
    SLOT_SECONDS,
    event_date,
    open_slot,
    slot_start,
)
from feedscope.functions.events import REACTION_SPLITS, build_split_predicates, counts
from feedscope.functions.labels import clock_label
from feedscope.functions.ratios import finite_or_null
from feedscope.operators.bands import BandConfig, classify_points
from feedscope.operators.counting import ExactCounts
from feedscope.operators.filters import filter_closed_slots
from feedscope.operators.reshape import (
    explode_records,
    repartition_across_cores,
    to_long,
)
from feedscope.workspace import materialize

MESSAGE_SPLITS = {
    "messages_organic": ("source", "organic"),
    "messages_ads": ("source", "ads"),
    "messages_ios": ("os", "iOS"),
    "messages_android": ("os", "Android"),
}
FEED_METRICS = ("users_feed", *REACTION_SPLITS)
MESSAGE_METRICS = ("users_messages", "messages", "receivers", *MESSAGE_SPLITS)
SLOT_METRICS = (*FEED_METRICS, *MESSAGE_METRICS)

# Gap-filled series are processed in blocks of this many slots (about ten days).
BLOCK_SLOTS = 1024


def feed_slot_metrics(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct feed users, views and likes per slot `ts`."""
    return feed.groupBy(*by, slot_start().alias("ts")).agg(
        F.countDistinct("user_id").alias("users_feed"), *counts(REACTION_SPLITS)
    )


def message_slot_metrics(messages: DataFrame) -> DataFrame:
    """Count messages, distinct senders and distinct recipients per slot `ts`."""
    slot_counts = ExactCounts(
        by=["ts"],
        users={"users_messages": F.lit(True)},
        rows={"messages": F.lit(True), **build_split_predicates(MESSAGE_SPLITS)},
        targets={"receivers": "receiver_id"},
    )
    return slot_counts.of(messages.withColumn("ts", slot_start())).select(
        "ts", *MESSAGE_METRICS
    )


def slot_metrics(
    feed: DataFrame,
    messages: DataFrame,
    now: datetime,
    start_date: date | None = None,
    fill_gaps: bool = False,
) -> DataFrame:
    """Compute the ten monitored metrics for each slot that is closed as of `now`.

    A slot must have rows in both logs, so an outage appears as a gap rather than a drop. With
    `fill_gaps`, every slot from the first active one is included and missing metrics are zero.
    """
    feed_slots = feed_slot_metrics(filter_closed_slots(feed, now, start_date))
    message_slots = message_slot_metrics(filter_closed_slots(messages, now, start_date))
    if not fill_gaps:
        return label_slots(feed_slots.join(message_slots, "ts"))
    active_slots = materialize(feed_slots.join(message_slots, "ts", "full"))
    return label_slots(
        _build_slot_spine(active_slots, now).join(active_slots, "ts", "left").fillna(0)
    )


def label_slots(slots: DataFrame) -> DataFrame:
    """Select each slot's start timestamp, date and time of day, followed by the ten metrics."""
    label_cols = event_date("ts").alias("date"), clock_label("ts").alias("hm")
    return slots.select("ts", *label_cols, *SLOT_METRICS)


def metric_series(slots: DataFrame) -> DataFrame:
    """Unpivot the output of `slot_metrics` into one time series per `metric`."""
    series = to_long(slots, ["ts"], SLOT_METRICS).select("metric", "ts", "value")
    return repartition_across_cores(series, "metric")


def detect_gap_filled_anomalies(
    slots: DataFrame, band: BandConfig = BandConfig()
) -> DataFrame:
    """Run `classify_points` on every metric in the gap-filled output of `slot_metrics`.

    A single outlier date can extend the series by centuries, so it is partitioned into time
    blocks. Each block also includes the preceding slots needed to classify its first points.
    """
    slot_number = _slot_number("ts")
    slot_block, last_block = (
        F.floor((slot_number + offset) / BLOCK_SLOTS) for offset in (0, band.memory)
    )
    blocks = slots.withColumn("block", F.explode(F.sequence(slot_block, last_block)))
    records = (
        {"metric": name, "value": F.col(name).cast("double")} for name in SLOT_METRICS
    )
    series = repartition_across_cores(blocks, "block").select(
        "block", "ts", explode_records(records)
    )
    return (
        classify_points(series, band, ["block", "metric"])
        .filter(F.col("block") == slot_block)
        .drop("block")
    )


def segment_series(feed: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Build one time series per feed `metric` and combination of `segment_cols` values."""
    return to_long(
        feed_slot_metrics(feed, segment_cols), [*segment_cols, "ts"], FEED_METRICS
    )


def post_view_series(feed: DataFrame) -> DataFrame:
    """Count views per `post_id` and slot, omitting slots with no views."""
    views = feed.filter(
        build_split_predicates(REACTION_SPLITS)["views"] & F.col("post_id").isNotNull()
    )
    return views.groupBy("post_id", slot_start().alias("ts")).agg(
        _as_value(F.count("*"))
    )


def hourly_value_series(measurements: DataFrame) -> DataFrame:
    """Compute the hourly mean of finite values per `event_type`, or null if there are none."""
    return (
        measurements.dropna(subset=["ts", "event_type"])
        .groupBy("event_type", slot_start("ts", HOUR_SECONDS).alias("ts"))
        .agg(_as_value(F.avg(finite_or_null(F.col("value")))))
    )


def _as_value(agg_expr: Column) -> Column:
    return agg_expr.cast("double").alias("value")


def _slot_number(start_ts: Column | str) -> Column:
    return F.floor(F.unix_seconds(start_ts) / SLOT_SECONDS)


def _build_slot_spine(active_slots: DataFrame, now: datetime) -> DataFrame:
    """Generate every closed slot from the first active one, distributing blocks across cores."""
    first_slot = _slot_number(F.min("ts"))
    last_slot = _slot_number(open_slot(now)) - 1
    block_starts = active_slots.agg(
        F.sequence(first_slot, last_slot, F.lit(BLOCK_SLOTS)).alias("starts")
    )
    blocks = repartition_across_cores(
        block_starts.select(F.explode("starts").alias("start"))
    )
    slot_numbers = F.sequence(
        "start", F.least(F.col("start") + BLOCK_SLOTS - 1, last_slot)
    )
    slots = blocks.select(F.explode(slot_numbers).alias("number"))
    return slots.select(F.timestamp_seconds(F.col("number") * SLOT_SECONDS).alias("ts"))
