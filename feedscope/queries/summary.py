"""Queries for the daily summary, its underlying per-user aggregates and its load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscope.operators import summary
from feedscope.plans import summary as jobs
from feedscope.queries import dataset
from feedscope.sources.database import Database
from feedscope.sources.logs import read_feed
from feedscope.workspace import new_scratch_path


def daily_summary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load, which writes yesterday's metrics by gender, age and OS."""
    output_dir = new_scratch_path(spark, "summary")
    return jobs.load_day(dataset.logs(spark, data_dir), output_dir, dataset.RUN_DATE)


def daily_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a resumable backfill of the summary table over the full history."""
    output_dir = new_scratch_path(spark, "backfill")
    return jobs.backfill(
        dataset.logs(spark, data_dir), f"{output_dir}/summary", f"{output_dir}/progress"
    )


def daily_summary_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary, then merge in late-arriving feed rows."""
    output_dir = new_scratch_path(spark, "late-merge")
    logs = dataset.logs(spark, data_dir)
    jobs.summary_table(spark, f"{output_dir}/summary").replace(
        summary.daily_summary(*logs)
    )
    delivery_id = "late_feed_actions"
    late_df = read_feed(spark, dataset.table_path(data_dir, delivery_id))
    return jobs.merge_late_rows(
        logs, late_df, f"{output_dir}/summary", f"{output_dir}/deliveries", delivery_id
    )


def database_summary_publish(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the summary for all dates to a relational database and read it back.

    `database` defaults to one embedded in the Spark process, which requires a local session.
    """
    summary_df = summary.daily_summary(*dataset.logs(spark, data_dir))
    return jobs.publish(
        summary_df, database or Database.in_process(spark), "daily_summary"
    )


def daily_dimension_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary for all dates without writing it."""
    return summary.daily_summary(*dataset.logs(spark, data_dir))


def metrics_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily metrics by gender."""
    return summary.daily_summary(*dataset.logs(spark, data_dir), dimensions=["gender"])


def metrics_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily metrics by exact age."""
    return summary.daily_summary(*dataset.logs(spark, data_dir), dimensions=["age"])


def metrics_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily metrics by operating system."""
    return summary.daily_summary(*dataset.logs(spark, data_dir), dimensions=["os"])


def summary_with_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary, including messages feed users received on days they sent none."""
    return summary.daily_summary(*dataset.logs(spark, data_dir), keep_receivers=True)


def summary_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per day that the summary drops or counts more than once."""
    return summary.summary_message_audit(*dataset.logs(spark, data_dir))


def user_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and likes per day, user and attribute combination."""
    return summary.user_feed_daily(dataset.feed(spark, data_dir))


def messages_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct recipients per day and sender."""
    return summary.messages_sent(dataset.messages(spark, data_dir))


def messages_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct senders per day and recipient, including receive-only users."""
    return summary.messages_received(dataset.messages(spark, data_dir))


def user_message_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound and outbound messages and contacts per day and sender."""
    return summary.user_message_daily(dataset.messages(spark, data_dir))


def user_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine daily feed and messaging metrics per user, including single-product users."""
    return summary.user_activity_daily(*dataset.logs(spark, data_dir))


def dimension_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily feed users, views and likes for every grouping set of gender, age and OS."""
    return summary.dimension_cube(dataset.feed(spark, data_dir))
