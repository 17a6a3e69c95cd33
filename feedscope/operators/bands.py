"""Anomaly detection with a rolling interquartile range (IQR) band.

A series is the (`ts`, `value`) rows that share the `by` columns. Windows are row-based, so gaps
in time are ignored. A series has at most one row per time slot regardless of traffic volume,
which keeps every window partition small; more data only means more series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedscope.functions.labels import (
    format_day_hour_label,
    format_number_label,
    format_percent_label,
)
from feedscope.functions.ratios import absolute_change
from feedscope.operators.reshape import explode_records, union_by_name

BY_METRIC = ("metric",)
DROP, SPIKE, OK = "drop", "spike", "ok"


@dataclass(frozen=True)
class BandConfig:
    """Band settings: fences lie `width` IQRs outside the quartiles of `history` preceding points."""

    width: float = 4
    history: int = 5

    def __post_init__(self) -> None:
        if self.width < 0 or self.history < 1:
            raise ValueError(
                "a band needs a width of at least 0 and a history of at least 1"
            )

    @property
    def memory(self) -> int:
        """The total lookback: the number of preceding points that a classification depends on."""
        return self.history + self.history // 2


def with_rolling_quartiles(
    series: DataFrame, history: int, by: Sequence[str] = BY_METRIC
) -> DataFrame:
    """Add `q25` and `q75` of the `history` preceding values; null unless all of them exist."""
    recent_df = series.withColumn("recent", _recent_values(history, by))
    q25, q75 = _quartiles(F.col("recent"), history)
    return recent_df.withColumns({"q25": q25, "q75": q75}).drop("recent")


def with_iqr_fences(
    series: DataFrame, band: BandConfig = BandConfig(), by: Sequence[str] = BY_METRIC
) -> DataFrame:
    """Add the rolling quartiles, their range `iqr`, and the unsmoothed fences `low` and `up`."""
    q25, q75 = F.col("q25"), F.col("q75")
    lower, upper = _fences(q25, q75, band.width)
    quartiles = with_rolling_quartiles(series, band.history, by)
    return quartiles.withColumns({"iqr": q75 - q25, "low": lower, "up": upper})


def smooth_band(
    fences: DataFrame, preceding: int, following: int, by: Sequence[str] = BY_METRIC
) -> DataFrame:
    """Smooth `low` and `up` with a moving average that ignores null fences."""
    window = _time_ordered_window(by).rowsBetween(-preceding, following)
    return fences.withColumns(
        {bound: F.avg(bound).over(window) for bound in ("low", "up")}
    )


def compute_anomaly_bands(
    series: DataFrame, band: BandConfig = BandConfig(), by: Sequence[str] = BY_METRIC
) -> DataFrame:
    """Compute the band for charting, smoothed with a centred moving average."""
    fences = with_iqr_fences(series, band, by)
    return smooth_band(fences, band.history // 2, (band.history - 1) // 2, by)


def classify_points(
    series: DataFrame, band: BandConfig = BandConfig(), by: Sequence[str] = BY_METRIC
) -> DataFrame:
    """Classify each point against a trailing band, so later points never change its `verdict`.

    `deviation` is the magnitude of the change from the previous point.
    """
    value = F.col("value")
    verdict = (
        F.when(value < F.col("low"), DROP)
        .when(value > F.col("up"), SPIKE)
        .otherwise(OK)
    )
    fences = with_iqr_fences(
        series.withColumn("previous", F.lag(value).over(_time_ordered_window(by))),
        band,
        by,
    )
    return smooth_band(fences, band.history // 2, 0, by).select(
        *by,
        "ts",
        "value",
        "low",
        "up",
        verdict.alias("verdict"),
        absolute_change(F.col("previous"), value).alias("deviation"),
    )


def get_latest_points(series: DataFrame, by: Sequence[str] = BY_METRIC) -> DataFrame:
    """Return the latest row of each series."""
    latest_row = F.max_by(F.struct(*series.columns), "ts").alias("last")
    return series.groupBy(*by).agg(latest_row).select("last.*")


def classify_latest_points(
    series: DataFrame, band: BandConfig = BandConfig(), by: Sequence[str] = BY_METRIC
) -> DataFrame:
    """Classify the latest point of each series."""
    return get_latest_points(classify_points(series, band, by), by)


def filter_breaches(classified_df: DataFrame, drops_only: bool = False) -> DataFrame:
    """Filter `classify_points` output to rows that trigger an alert; rename `verdict` to `side`."""
    sides = [DROP] if drops_only else [DROP, SPIKE]
    return classified_df.filter(F.col("verdict").isin(sides)).withColumnRenamed(
        "verdict", "side"
    )


def with_alert_message(alerts: DataFrame) -> DataFrame:
    """Add a `message` with the metric, its value and the deviation to `filter_breaches` output."""
    value_text = F.format_string(
        "%s in %s: %s", "side", "metric", format_number_label(F.col("value"), 2)
    )
    deviation_text = F.concat(
        format_percent_label(F.col("deviation")), F.lit(" off the slot before")
    )
    return alerts.withColumn("message", F.concat_ws(", ", value_text, deviation_text))


def build_chart_points(
    series: DataFrame, alerts: DataFrame, band: BandConfig = BandConfig()
) -> DataFrame:
    """Return the full series and band of each alerted metric, numbered and labelled in time order."""
    points = compute_anomaly_bands(series, band).select(
        "metric",
        "ts",
        F.row_number().over(_time_ordered_window(BY_METRIC)).alias("point_no"),
        format_day_hour_label("ts").alias("label"),
        "value",
        "low",
        "up",
    )
    return points.join(alerts.select("metric", "side"), "metric").orderBy(
        "metric", "ts"
    )


def group_incidents(
    classified_df: DataFrame, by: Sequence[str] = BY_METRIC
) -> DataFrame:
    """Group consecutive same-side breaches in `classify_points` output into one row per incident."""
    # Gaps and islands: within a consecutive run, a point's row numbers in the series and among its
    # side's alerts both increase by one, so their difference identifies the run.
    alerts = filter_breaches(
        classified_df.withColumn("place", F.row_number().over(_time_ordered_window(by)))
    )
    run_id = F.col("place") - F.row_number().over(_time_ordered_window([*by, "side"]))
    excess = F.greatest(F.col("low") - F.col("value"), F.col("value") - F.col("up"))
    return (
        alerts.withColumn("run", run_id)
        .groupBy(*by, "side", "run")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("slots"),
            F.max(excess).alias("max_excess"),
        )
        .select(*by, "first_ts", "last_ts", "side", "slots", "max_excess")
    )


def sweep_thresholds(
    series: DataFrame,
    metrics: Sequence[str],
    widths: Sequence[int] = (2, 3, 4, 5, 6),
    histories: Sequence[int] = (5, 9, 13),
) -> DataFrame:
    """Count the points evaluated and flagged per metric, band width `a` and history `n`.

    Fences are linear in the quartiles, so the windows run once per history, not once per band.
    Every metric in `metrics` is reported, even if it has no points.
    """
    for n in histories:
        series = series.withColumn(f"recent_{n}", _recent_values(n, BY_METRIC))
    rolling_cols, band_records = {}, []
    for n in histories:
        trailing_window = _time_ordered_window(BY_METRIC).rowsBetween(-(n // 2), 0)
        q25, q75 = _quartiles(F.col(f"recent_{n}"), n)
        rolling_cols[f"q25_{n}"] = F.sum(q25).over(trailing_window)
        rolling_cols[f"q75_{n}"] = F.sum(q75).over(trailing_window)
        rolling_cols[f"points_{n}"] = F.count(q25).over(trailing_window)
        band_records.append(
            {
                "n": n,
                **{name: F.col(f"{name}_{n}") for name in ("q25", "q75", "points")},
            }
        )

    metric_placeholders = series.sparkSession.range(1).select(
        F.explode(F.lit(list(metrics))).alias("metric")
    )
    lower, upper = (
        bound / F.col("points")
        for bound in _fences(F.col("q25"), F.col("q75"), F.col("a"))
    )
    has_band = F.col("points") > 0
    return (
        union_by_name(series.withColumns(rolling_cols), metric_placeholders)
        .select("metric", "value", explode_records(band_records))
        .withColumn("a", F.explode(F.lit(list(widths))))
        .groupBy("metric", "a", "n")
        .agg(
            F.count_if(has_band).alias("judged"),
            F.count_if(F.when(has_band, F.col("value") < lower)).alias("drops"),
            F.count_if(F.when(has_band, F.col("value") > upper)).alias("spikes"),
        )
    )


def _time_ordered_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("ts")


def _recent_values(history: int, by: Sequence[str]) -> Column:
    """Return the `history` preceding values as an array sorted ascending, nulls first."""
    window = _time_ordered_window(by)
    return F.sort_array(
        F.array(*(F.lag("value", k).over(window) for k in range(1, history + 1)))
    )


def _quartiles(sorted_values: Column, size: int) -> list[Column]:
    """Return the linearly interpolated quartiles of a sorted array; null if any value is null."""
    quartiles = []
    for position in (0.25 * (size - 1), 0.75 * (size - 1)):
        lower = sorted_values[math.floor(position)]
        upper = sorted_values[math.ceil(position)]
        interpolated = (
            lower + (upper - lower) * (position % 1) if position % 1 else lower
        )
        quartiles.append(F.when(sorted_values[0].isNotNull(), interpolated))
    return quartiles


def _fences(q25: Column, q75: Column, width: Column | float) -> tuple[Column, Column]:
    margin = (q75 - q25) * width
    return q25 - margin, q75 + margin
