"""Table loaders for a data directory, and the reference dates used by the predefined queries."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from feedscope.operators.experiments import compute_user_ctr
from feedscope.sources import logs as sources
from feedscope.sources.logs import Logs

NOW = datetime(2022, 7, 27, 18, 7, tzinfo=timezone.utc)
RUN_DATE = NOW.date()

# No arm was treated during the A/A week; the new rankings ran during the A/B week.
AA_WEEK = (date(2022, 7, 6), date(2022, 7, 12))
AB_WEEK = (date(2022, 7, 13), date(2022, 7, 19))


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log."""
    return sources.read_feed(spark, table_path(data_dir, "feed_actions"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log."""
    return sources.read_messages(spark, table_path(data_dir, "message_actions"))


def logs(spark: SparkSession, data_dir: str) -> Logs:
    """Read the feed and message logs."""
    return Logs(feed(spark, data_dir), messages(spark, data_dir))


def streams(spark: SparkSession, data_dir: str) -> Logs:
    """Read the feed and message logs as streaming DataFrames."""
    paths = table_path(data_dir, "feed_actions"), table_path(
        data_dir, "message_actions"
    )
    return sources.stream_logs(spark, *paths)


def experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the experiment definitions."""
    return sources.read_experiments(spark, table_path(data_dir, "experiments"))


def load_feed_and_experiments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the feed log and experiment definitions, the inputs to every experiment analysis."""
    return feed(spark, data_dir), experiments(spark, data_dir)


def units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user metrics for all experiments."""
    return compute_user_ctr(*load_feed_and_experiments(spark, data_dir))
