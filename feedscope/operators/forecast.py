"""Forecast one day's time slots from each metric's daily seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.clock import (
    SLOT_SECONDS,
    SLOTS_PER_DAY,
    event_date,
    midnight_literal,
    second_of_day,
)
from feedscope.functions.events import sum_counters
from feedscope.functions.ratios import ratio
from feedscope.operators.filters import filter_date_range
from feedscope.operators.reshape import explode_records, union_by_name, to_long
from feedscope.operators.slots import (
    FEED_METRICS,
    MESSAGE_METRICS,
    SLOT_METRICS,
    feed_slot_metrics,
    message_slot_metrics,
)

LEVEL_DAYS = 7
BACKTEST_DAYS = 7
# Candidate kernel radii: the number of slots on each side used to smooth a slot's share.
SMOOTHING_RADII = (0, 1, 4)
# Weight of the most recent week. Integer weights keep the sums exact regardless of row order.
_NEWEST_WEIGHT = 1024

SLACK, _RELATIVE_SLACK = 4.9, 0.25


def forecast_slots(
    feed: DataFrame, messages: DataFrame, day: date, slack: float = SLACK
) -> DataFrame:
    """Return the `forecast` and `actual` value of every monitored metric for each slot of `day`.

    The baseline is the previous week's mean at each time of day. It is blended with the metric's
    seasonal profile: its sums per time of day over all earlier days, with weights that halve
    each week. Smoothing the profile helps low-volume metrics and hurts spiky ones, so each
    metric uses the smoothing radius with the lowest backtest error over the week before `day`.

    The blend is capped so that, for any actual values, a metric's total absolute error exceeds
    the baseline's by at most 25% plus `slack`.
    """
    feed_slots = feed_slot_metrics(filter_date_range(feed, None, day))
    message_slots = message_slot_metrics(filter_date_range(messages, None, day))
    series = union_by_name(
        to_long(feed_slots, ["ts"], FEED_METRICS),
        to_long(message_slots, ["ts"], MESSAGE_METRICS),
    )
    candidates = _build_candidate_forecasts(_build_daily_profiles(series, day))

    abs_error = F.when(F.col("target") > 0, F.abs(F.col("forecast") - F.col("actual")))
    backtest_error = F.sum(abs_error.cast("decimal(28,6)")).over(
        Window.partitionBy("metric", "radius")
    )
    candidate_rank = F.dense_rank().over(
        Window.partitionBy("metric").orderBy("error", "radius")
    )
    slot_start = F.timestamp_seconds(
        F.unix_seconds(midnight_literal(day)) + F.col("slot") * SLOT_SECONDS
    )
    best_forecasts = (
        candidates.withColumn("error", backtest_error)
        .filter(F.col("target") == 0)
        .withColumn("choice", candidate_rank)
        .filter(F.col("choice") == 1)
    )
    return best_forecasts.select(
        "metric", slot_start.alias("ts"), "actual", _blend_with_baseline(slack)
    )


def _blend_with_baseline(slack: float) -> Column:
    """Blend `forecast` with the baseline, giving it the largest weight the error budget allows."""

    def l1_distance(left: Column, right: Column) -> Column:
        abs_diff = F.abs(left - right).cast("decimal(28,6)")
        return F.sum(abs_diff).over(Window.partitionBy("metric")).cast("double")

    baseline = F.col("recent") / LEVEL_DAYS
    seasonal = F.col("forecast")
    # Actual values are integers, so this is a lower bound on the baseline's error.
    min_baseline_error = l1_distance(baseline, F.round(baseline))
    error_budget = slack + _RELATIVE_SLACK * min_baseline_error
    blend_weight = F.least(
        F.lit(1), ratio(error_budget, l1_distance(baseline, seasonal))
    )
    return (baseline + blend_weight * (seasonal - baseline)).alias("forecast")


def _build_daily_profiles(series: DataFrame, day: date) -> DataFrame:
    """Aggregate history and actuals per metric, slot of the day and `target` (days before `day`)."""
    target_offsets = F.explode(F.sequence(F.lit(0), F.lit(BACKTEST_DAYS)))
    age_days = F.datediff(F.lit(day), event_date("ts")) - F.col("target")
    weight = F.ceil(_NEWEST_WEIGHT / F.pow(2, F.floor((age_days - 1) / 7)))
    value = F.col("value").cast("long")
    observed = series.withColumn("target", target_offsets).select(
        "metric",
        "target",
        (second_of_day("ts") / SLOT_SECONDS).cast("long").alias("slot"),
        F.when(age_days > 0, weight * value).alias("rhythm"),
        F.when(age_days.between(1, LEVEL_DAYS), value).alias("recent"),
        F.when(age_days == 0, value).alias("actual"),
    )
    slot_spine = (
        series.sparkSession.range(SLOTS_PER_DAY, numPartitions=1)
        .select(
            F.col("id").alias("slot"),
            F.explode(F.lit(list(SLOT_METRICS))).alias("metric"),
        )
        .withColumn("target", target_offsets)
    )
    profiles = union_by_name(observed, slot_spine).groupBy("metric", "target", "slot")
    return profiles.agg(*sum_counters("rhythm", "recent", "actual"))


def _build_candidate_forecasts(profiles: DataFrame) -> DataFrame:
    """Build a forecast per smoothing `radius`, using a triangular kernel that wraps at midnight."""
    kernel = explode_records(
        {"radius": radius, "shift": shift, "weight": radius + 1 - abs(shift)}
        for radius in SMOOTHING_RADII
        for shift in range(-radius, radius + 1)
    )
    shifted_slot = F.pmod(F.col("slot") + F.col("shift"), F.lit(SLOTS_PER_DAY))
    is_unshifted = F.col("shift") == 0
    # Each metric's profiles have a fixed size, so one repartition serves all remaining steps.
    smoothed = (
        profiles.repartition("metric")
        .select("*", kernel)
        .groupBy("metric", "target", "radius", shifted_slot.alias("slot"))
        .agg(
            F.sum(F.col("rhythm") * F.col("weight")).alias("rhythm"),
            *(
                F.sum(F.when(is_unshifted, F.col(name))).alias(name)
                for name in ("recent", "actual")
            ),
        )
    )
    day_window = Window.partitionBy("metric", "target", "radius")
    slot_share = F.zeroifnull(ratio("rhythm", F.sum("rhythm").over(day_window)))
    return smoothed.withColumn(
        "forecast", slot_share * F.sum("recent").over(day_window) / LEVEL_DAYS
    )
