"""Anomaly detection queries: the 15-minute scan, historical replay and checks on other series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedscope.operators import bands, causes, forecast, slots
from feedscope.operators.filters import filter_closed_slots
from feedscope.plans import alerting
from feedscope.queries import dataset
from feedscope.queries.dataset import NOW
from feedscope.sources.logs import read_measurements
from feedscope.workspace import new_scratch_path


def alert_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the ten metrics in the latest closed slot and write an alert for each breach."""
    return alerting.alert_scan(
        dataset.logs(spark, data_dir), new_scratch_path(spark, "alerts"), NOW
    )


def alert_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each breached metric's ordered series since yesterday, with bands and axis labels."""
    return alerting.alert_charts(dataset.logs(spark, data_dir), NOW)


def slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten monitored metrics for every closed slot with rows in both logs."""
    return slots.slot_metrics(*dataset.logs(spark, data_dir), NOW)


def feed_slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed metrics per closed slot, regardless of messenger activity."""
    return slots.feed_slot_metrics(
        filter_closed_slots(dataset.feed(spark, data_dir), NOW)
    )


def message_slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messenger metrics per closed slot, regardless of feed activity."""
    return slots.message_slot_metrics(
        filter_closed_slots(dataset.messages(spark, data_dir), NOW)
    )


def anomaly_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's history with rolling quartiles and anomaly bands for charting."""
    return bands.compute_anomaly_bands(_load_metric_series(spark, data_dir))


def alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the anomaly check over the history and return every alert it would have raised."""
    return bands.filter_breaches(
        bands.classify_points(_load_metric_series(spark, data_dir))
    )


def alert_replay_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the anomaly check with empty slots zero-filled, so that outages raise alerts."""
    filled_df = slots.slot_metrics(*dataset.logs(spark, data_dir), NOW, fill_gaps=True)
    return bands.filter_breaches(slots.detect_gap_filled_anomalies(filled_df))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into incidents, each with its maximum distance outside the band."""
    return bands.group_incidents(
        bands.classify_points(_load_metric_series(spark, data_dir))
    )


def alert_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the OS and channel that contributed most to each alert on views, likes or messages."""
    return causes.alert_causes(
        *(filter_closed_slots(log_df, NOW) for log_df in dataset.logs(spark, data_dir))
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each combination of band width and window size would have raised."""
    return bands.sweep_thresholds(
        _load_metric_series(spark, data_dir), slots.SLOT_METRICS
    )


def segment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts per OS and channel to detect anomalies masked by aggregation."""
    segment_columns = ["os", "source"]
    series_df = slots.segment_series(
        filter_closed_slots(dataset.feed(spark, data_dir), NOW), segment_columns
    )
    return bands.filter_breaches(
        bands.classify_points(series_df, by=[*segment_columns, "metric"])
    )


def post_view_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for spikes and drops in each post's views."""
    series_df = slots.post_view_series(
        filter_closed_slots(dataset.feed(spark, data_dir), NOW)
    )
    return bands.filter_breaches(bands.classify_points(series_df, by=["post_id"]))


def event_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly bands for hourly mean values in `events`, which may be fractional or null."""
    series_df = slots.hourly_value_series(
        read_measurements(spark, dataset.table_path(data_dir, "events"))
    )
    bands_df = bands.compute_anomaly_bands(series_df, by=["event_type"])
    return bands_df.drop("iqr").withColumnRenamed("ts", "hour_start")


def slot_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast yesterday's slots from the preceding days and return them with the actual values."""
    return forecast.forecast_slots(
        *dataset.logs(spark, data_dir), dataset.RUN_DATE - timedelta(1)
    )


def _load_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return slots.metric_series(slot_metrics(spark, data_dir))
