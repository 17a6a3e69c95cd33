"""Queries for the morning report and the full history of its metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedscope.operators import audience, kpis, report, sketches
from feedscope.operators.digest import COMPARED_METRICS
from feedscope.operators.filters import filter_date_range
from feedscope.plans import reporting
from feedscope.queries import dataset
from feedscope.queries.dataset import RUN_DATE
from feedscope.workspace import new_scratch_path


def morning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the morning job on stored user-days for yesterday and today, and return all output."""
    logs = dataset.logs(spark, data_dir)
    output_dir = new_scratch_path(spark, "report")
    for run_date in (RUN_DATE - timedelta(1), RUN_DATE):
        reporting.morning_report(logs, output_dir, run_date)
    return reporting.read_morning_reports(spark, output_dir)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feed, messaging, audience and new-user metrics for the last seven days."""
    output_dir = new_scratch_path(spark, "report")
    return reporting.write_report(dataset.logs(spark, data_dir), output_dir, RUN_DATE)


def daily_report_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the digest of yesterday's headline metrics and their day-over-day changes."""
    report_df = report.daily_report(*dataset.logs(spark, data_dir), RUN_DATE, days=2)
    return reporting.write_digest(
        report_df, new_scratch_path(spark, "report"), RUN_DATE
    )


def daily_report_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time series for the morning report's three charts."""
    report_df = report.daily_report(*dataset.logs(spark, data_dir), RUN_DATE)
    return reporting.write_charts(
        report_df, new_scratch_path(spark, "report"), RUN_DATE
    )


def daily_report_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report history with missing dates filled in, so outages stay visible."""
    return report.report_history(*dataset.logs(spark, data_dir), fill_gaps=True)


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in each headline metric over the full history."""
    history_df = report.report_history(*dataset.logs(spark, data_dir))
    return report.day_over_day(history_df, COMPARED_METRICS)


def segment_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed metrics and day-over-day changes by OS, channel and gender."""
    return report.segment_daily_changes(dataset.feed(spark, data_dir))


def feed_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed KPIs: posts, views, likes, users and click-through rate."""
    return kpis.compute_feed_daily_kpis(dataset.feed(spark, data_dir))


def message_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily messaging KPIs: senders, messages and recipients."""
    return kpis.compute_message_daily_kpis(dataset.messages(spark, data_dir))


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed posts for each day."""
    return kpis.top_posts_daily(dataset.feed(spark, data_dir))


def active_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's active users with their attributes and the products they used."""
    return audience.get_active_user_days(*dataset.logs(spark, data_dir))


def audience_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users, in total and by OS, channel and gender."""
    return audience.count_daily_users(*dataset.logs(spark, data_dir))


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first active date per channel within the report's lookback window."""
    start_date = RUN_DATE - timedelta(audience.LOOKBACK_DAYS)
    end_date = RUN_DATE - timedelta(1)
    recent_logs = (
        filter_date_range(df, start_date, end_date)
        for df in dataset.logs(spark, data_dir)
    )
    return audience.first_seen(*recent_logs)


def new_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per day and channel, as the following morning's report would."""
    return audience.count_new_users(
        audience.get_new_and_reactivated_users(*dataset.logs(spark, data_dir))
    )


def rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each day."""
    return audience.count_rolling_active_users(*dataset.logs(spark, data_dir))


def new_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new-user retention by cohort date, channel and day offset."""
    return audience.compute_new_user_retention(*dataset.logs(spark, data_dir))


def audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active users, in total and by segment."""
    return sketches.audience_approx(*dataset.logs(spark, data_dir))


def rolling_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per day, then estimate DAU, WAU and MAU from the sketches alone."""
    output_dir = new_scratch_path(spark, "sketches")
    sketches_df = reporting.store_audience_sketches(
        dataset.logs(spark, data_dir), output_dir
    )
    return sketches.rolling_audience_approx(sketches_df)
