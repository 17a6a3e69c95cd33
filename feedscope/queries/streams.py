"""Queries that run the streaming jobs until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscope.queries import dataset
from feedscope.sources.logs import stream_feed
from feedscope.streaming import daily, slots
from feedscope.streaming.experiments import start_experiment_monitor
from feedscope.streaming.first_seen import start_first_seen
from feedscope.workspace import new_scratch_path

# All existing files are read in the first micro-batch, before any slot closes. No row can be late,
# so no watermark delay or future-timestamp check is needed, and only the latest slot stays open.
BACKFILL_OPTIONS = {"lateness": "0 seconds", "max_lead": None}


def stream_slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten monitored metrics, one row per closed slot."""
    logs = dataset.streams(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    return slots.start_slot_metrics(
        logs, output_dir, **BACKFILL_OPTIONS
    ).complete_result()


def stream_slot_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per closed slot using fixed-size state."""
    logs = dataset.streams(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    return slots.start_slot_users(
        logs, output_dir, **BACKFILL_OPTIONS
    ).complete_result()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect threshold breaches in each slot as it closes."""
    logs = dataset.streams(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    return (
        slots.start_alerts(logs, output_dir, **BACKFILL_OPTIONS)
        .complete_result()
        .drop("message")
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily summary by gender, age and OS from both streams."""
    logs = dataset.streams(spark, data_dir)
    return daily.start_daily_summary(logs, new_scratch_path(spark, "stream")).result()


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's first-seen time per channel from both streams."""
    logs = dataset.streams(spark, data_dir)
    return start_first_seen(logs, new_scratch_path(spark, "stream")).result()


def stream_feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily feed KPIs, then update them with rows that arrive days late.

    The stream stops after the feed log, then restarts from its checkpoint to read the late rows.
    """
    output_dir = new_scratch_path(spark, "stream")
    for table_glob in ("feed_actions", "{feed_actions,late_feed_actions}"):
        feed_df = stream_feed(spark, dataset.table_path(data_dir, table_glob))
        job = daily.start_feed_kpis(feed_df, output_dir)
        job.query.awaitTermination()
    return job.read()


def stream_experiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each experiment's arm sizes, mean CTRs and t-test from the feed."""
    feed_df = stream_feed(spark, dataset.table_path(data_dir, "feed_actions"))
    experiments_df = dataset.experiments(spark, data_dir)
    return start_experiment_monitor(
        feed_df, experiments_df, new_scratch_path(spark, "stream")
    ).result()
