"""The wide-format daily report and its day-over-day changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.clock import event_date
from feedscope.functions.events import (
    FEED,
    MESSAGES,
    REACTION_SPLITS,
    build_split_predicates,
    counts,
    sum_counters,
)
from feedscope.functions.ratios import ratio, relative_change, trend
from feedscope.operators.audience import (
    AUDIENCE_SPLITS,
    LOOKBACK_DAYS,
    NEW_USER_SPLITS,
    audience_predicates,
    count_new_users,
    union_activity_logs,
    get_first_seen_dates,
    first_seen,
)
from feedscope.operators.counting import ExactCounts
from feedscope.operators.filters import filter_date_range
from feedscope.operators.kpis import feed_rates, message_rates
from feedscope.operators.reshape import build_date_spine, to_long
from feedscope.workspace import materialize

REPORT_DAYS = 7
REPORT_COUNTS = (
    *("users", *AUDIENCE_SPLITS),
    *("new_users", *NEW_USER_SPLITS),
    *("posts", "views", "likes", "reactions", "dau"),
    *("dau_messages", "messages", "receivers"),
)
REPORT_RATES = ("ctr", "likes_user", "messages_per_user", "receivers_per_user")
SEGMENT_COLUMNS = ("os", "source", "gender")


def daily_report(
    feed: DataFrame,
    messages: DataFrame,
    run_date: date,
    days: int = REPORT_DAYS,
    lookback: int = LOOKBACK_DAYS,
    fill_gaps: bool = False,
    active_days: DataFrame | None = None,
) -> DataFrame:
    """Return one row of metrics for each of the `days` days before `run_date`.

    A user counts as new for a source on their first day with it in the last `lookback` days. A day
    without feed rows, messages or new users is omitted unless `fill_gaps` is set.

    The lookback is by far the largest scan. If `active_days` holds the stored output of
    `get_active_user_days`, all user counts come from it and the logs are only scanned for the
    report's date range.
    """
    start_date = run_date - timedelta(days)
    end_date = run_date - timedelta(1)
    lookback_start = run_date - timedelta(lookback)
    recent_logs = [
        filter_date_range(log, start_date, end_date) for log in (feed, messages)
    ]
    if active_days is None:
        first_seen_dates = first_seen(
            *(
                filter_date_range(log, lookback_start, end_date)
                for log in (feed, messages)
            )
        )
        daily = _daily_counts(*recent_logs)
    else:
        first_seen_dates = get_first_seen_dates(
            active_days.filter(F.col("date").between(lookback_start, end_date))
        )
        user_counts = _daily_users(
            active_days.filter(F.col("date").between(start_date, end_date))
        )
        daily = user_counts.join(_daily_traffic(*recent_logs), "date")
    daily = _with_new_users(
        daily, first_seen_dates.filter(F.col("first_date") >= start_date), fill_gaps
    )
    if fill_gaps:
        report_date = F.date_sub(F.lit(run_date), F.col("id").cast("int") + 1)
        daily = (
            feed.sparkSession.range(days)
            .select(report_date.alias("date"))
            .join(daily, "date", "left")
        )
    return _with_rates(daily)


def report_history(
    feed: DataFrame, messages: DataFrame, fill_gaps: bool = False
) -> DataFrame:
    """Build the report over the full log history; users count as new on their first-seen date."""
    daily = _with_new_users(
        _daily_counts(feed, messages), first_seen(feed, messages), fill_gaps
    )
    if fill_gaps:
        daily = materialize(daily)
        daily = build_date_spine(daily).join(daily, "date", "left")
    return _with_rates(daily)


def day_over_day(
    daily: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each metric's `value`, `previous` value, relative `change` and `trend`.

    Values are compared with the previous calendar day; `previous` is null if that day is missing.
    """
    window = Window.partitionBy(*by, "metric").orderBy("date")
    is_consecutive = F.datediff("date", F.lag("date").over(window)) == 1
    previous = F.col("previous")
    value = F.col("value")
    return (
        to_long(daily, ["date", *by], metrics)
        .withColumn("previous", F.when(is_consecutive, F.lag("value").over(window)))
        .withColumns(
            {
                "change": relative_change(previous, value),
                "trend": trend(previous, value),
            }
        )
    )


def segment_daily_changes(
    feed: DataFrame, segment_cols: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Return the feed's main KPIs and their day-over-day changes per audience segment."""
    daily = (
        feed.groupBy(event_date().alias("date"), *segment_cols)
        .agg(F.countDistinct("user_id").alias("dau"), *counts(REACTION_SPLITS))
        .withColumn("ctr", ratio("likes", "views", scale=100))
    )
    return day_over_day(daily, ["dau", "views", "likes", "ctr"], by=segment_cols)


def _daily_counts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    in_feed, in_messages = (F.col("product") == product for product in (FEED, MESSAGES))
    return ExactCounts(
        by=["date"],
        users={**audience_predicates(), "dau": in_feed, "dau_messages": in_messages},
        rows={**build_split_predicates(REACTION_SPLITS), "messages": in_messages},
        targets={"posts": "post_id", "receivers": "receiver_id"},
    ).of(union_activity_logs(feed, messages))


def _daily_users(active_days: DataFrame) -> DataFrame:
    product_predicates = {"dau": F.col("in_feed"), "dau_messages": F.col("in_messages")}
    return ExactCounts(["date"], audience_predicates() | product_predicates).of(
        active_days
    )


def _daily_traffic(feed: DataFrame, messages: DataFrame) -> DataFrame:
    event_splits = {**REACTION_SPLITS, "messages": ("product", MESSAGES)}
    by_target = union_activity_logs(feed, messages).groupBy(
        "date", "post_id", "receiver_id"
    )
    distinct_counts = F.count("post_id").alias("posts"), F.count("receiver_id").alias(
        "receivers"
    )
    return (
        by_target.agg(*counts(event_splits))
        .groupBy("date")
        .agg(*sum_counters(*event_splits), *distinct_counts)
    )


def _with_new_users(
    daily: DataFrame, first_seen_dates: DataFrame, fill_gaps: bool
) -> DataFrame:
    daily = daily.join(
        count_new_users(first_seen_dates), "date", "left" if fill_gaps else "inner"
    )
    return (
        daily
        if fill_gaps
        else daily.filter((F.col("dau") > 0) & (F.col("messages") > 0))
    )


def _with_rates(daily: DataFrame) -> DataFrame:
    report = daily.fillna(0).withColumns(feed_rates() | message_rates())
    return report.select("date", *REPORT_COUNTS, *REPORT_RATES)
