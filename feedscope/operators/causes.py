"""Root cause analysis for alerts: find the audience segment that contributed most to the change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.clock import slot_start
from feedscope.functions.events import (
    FEED,
    MESSAGES,
    REACTION_SPLITS,
    counts,
    sum_counters,
)
from feedscope.functions.ratios import ratio
from feedscope.operators.bands import DROP, BandConfig, filter_breaches, classify_points
from feedscope.operators.joins import join_lookup
from feedscope.operators.ranking import top_n_per_group
from feedscope.operators.reshape import union_logs, explode_records, to_long
from feedscope.workspace import materialize

# Monitored metrics that are additive across segments. Distinct user counts are not additive.
ADDITIVE_METRICS = {**REACTION_SPLITS, "messages": ("product", MESSAGES)}


def alert_causes(
    feed: DataFrame,
    messages: DataFrame,
    segment_cols: Sequence[str] = ("os", "source"),
    band: BandConfig = BandConfig(),
) -> DataFrame:
    """For each alert on views, likes or messages, find the segment that changed most in its direction.

    `change` and `segment_change` are differences from the previous slot. A `share` near 1 suggests
    a fault in that segment; one near the segment's usual traffic share suggests a global cause.
    """
    segment_counts = materialize(
        union_logs(feed, messages)
        .groupBy(slot_start().alias("slot"), *segment_cols)
        .agg(*counts({**ADDITIVE_METRICS, "feed_rows": ("product", FEED)}))
    )
    signed_slots = explode_records(
        [{"slot": F.col("ts"), "sign": 1}, {"slot": F.col("previous_ts"), "sign": -1}]
    )
    alert_cols = ["metric", "ts", "side", "change"]
    alert_slots = _find_total_breaches(segment_counts, band).select(
        *alert_cols, signed_slots
    )
    long_df = to_long(segment_counts, ["slot", *segment_cols], ADDITIVE_METRICS)
    segment_changes = (
        join_lookup(long_df, alert_slots, ["metric", "slot"])
        .groupBy(*alert_cols, *segment_cols)
        .agg(F.sum(F.col("sign") * F.col("value")).alias("segment_change"))
    )
    direction = F.when(F.col("side") == DROP, -1).otherwise(1)
    top_segments = top_n_per_group(
        segment_changes,
        alert_cols,
        [F.desc(direction * F.col("segment_change")), *segment_cols],
        1,
    )
    return top_segments.drop("place").withColumn(
        "share", ratio("segment_change", "change")
    )


def _find_total_breaches(segment_counts: DataFrame, band: BandConfig) -> DataFrame:
    """Find breaches in the totals of slots with rows in both logs; add `previous_ts` and `change`."""
    slot_totals = (
        segment_counts.groupBy(F.col("slot").alias("ts"))
        .agg(*sum_counters(*ADDITIVE_METRICS, "feed_rows"))
        .filter((F.col("feed_rows") > 0) & (F.col("messages") > 0))
    )
    window = Window.partitionBy("metric").orderBy("ts")
    lag_cols = {
        "previous_ts": F.lag("ts").over(window),
        "change": F.col("value") - F.lag("value").over(window),
    }
    return filter_breaches(
        classify_points(
            to_long(slot_totals, ["ts"], ADDITIVE_METRICS), band
        ).withColumns(lag_cols)
    )
