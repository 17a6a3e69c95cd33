"""Audience metrics: active, new and returning users across both products.

Every event counts as activity for its `user_id`; receiving a message does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.clock import event_date
from feedscope.functions.events import FEED, MESSAGES, build_split_predicates, counts
from feedscope.functions.ratios import ratio
from feedscope.operators.counting import ExactCounts
from feedscope.operators.reshape import union_logs, build_date_spine
from feedscope.workspace import materialize

AUDIENCE_SPLITS = {
    "users_ios": ("os", "iOS"),
    "users_android": ("os", "Android"),
    "ads": ("source", "ads"),
    "organic": ("source", "organic"),
    "gender_0": ("gender", 0),
    "gender_1": ("gender", 1),
}
NEW_USER_SPLITS = {
    "new_users_ads": ("source", "ads"),
    "new_users_organic": ("source", "organic"),
}

# Metric name -> rolling window length in days, including the current day.
ROLLING_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}
LOOKBACK_DAYS = 120


def union_activity_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both event logs, adding `product` and UTC `date` columns."""
    return union_logs(feed, messages).withColumn("date", event_date())


def get_active_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per date, user and attribute combination, with per-product activity flags."""
    return (
        union_activity_logs(feed, messages)
        .groupBy("date", "user_id", "os", "source", "gender")
        .agg(
            *(
                F.bool_or(F.col("product") == p).alias(f"in_{p}")
                for p in (FEED, MESSAGES)
            )
        )
    )


def audience_predicates() -> dict[str, Column]:
    """Return the row predicates for the total user count and each audience split."""
    return {"users": F.lit(True), **build_split_predicates(AUDIENCE_SPLITS)}


def count_daily_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return exact daily active user counts, in total and per split."""
    return ExactCounts(["date"], audience_predicates()).of(
        union_activity_logs(feed, messages)
    )


def get_first_seen_dates(activity: DataFrame) -> DataFrame:
    """Return `first_date` per user and source, from dated events or `get_active_user_days`."""
    return activity.groupBy("user_id", "source").agg(F.min("date").alias("first_date"))


def first_seen(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each user's first active date per acquisition source within the given events."""
    return get_first_seen_dates(union_activity_logs(feed, messages))


def get_new_and_reactivated_users(
    feed: DataFrame, messages: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the `first_seen` rows plus a row for each reactivation of a user and source.

    A reactivation follows a gap of at least `lookback_days`. Such a gap cannot fit within a date
    bucket of that length, so only each bucket's first and last active dates need comparing.
    """
    date_bucket = F.floor(F.unix_date("date") / lookback_days).alias("stretch")
    previous_date = F.lag("last_date").over(
        Window.partitionBy("user_id", "source").orderBy("stretch")
    )
    return (
        union_activity_logs(feed, messages)
        .groupBy("user_id", "source", date_bucket)
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .withColumn("pause", F.datediff("first_date", previous_date))
        .filter(F.col("pause").isNull() | (F.col("pause") >= lookback_days))
        .select("user_id", "source", "first_date")
    )


def count_new_users(first_seen_df: DataFrame) -> DataFrame:
    """Count daily new users from `first_seen` or `get_new_and_reactivated_users`.

    A user who is new under several sources on the same day counts once in the total.
    """
    return first_seen_df.groupBy(F.col("first_date").alias("date")).agg(
        F.countDistinct("user_id").alias("new_users"), *counts(NEW_USER_SPLITS)
    )


def count_rolling_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return exact DAU, WAU and MAU for every calendar day.

    Each active day covers the interval until the user's next one, which avoids double counting.
    User-days are pre-aggregated by date and interval length, so only those counts are exploded
    over the following days.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS.values())
    next_date = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    interval_days = F.least(F.datediff(next_date, "date"), F.lit(max_window_days))
    user_days = union_activity_logs(feed, messages).select("user_id", "date").distinct()
    interval_counts = materialize(
        user_days.withColumn("days", interval_days).groupBy("date", "days").count()
    )

    agg_exprs = (
        F.sum(F.when(F.col("days_ago") < window_days, F.col("count"))).alias(metric)
        for metric, window_days in ROLLING_WINDOW_DAYS.items()
    )
    rolling_counts = (
        interval_counts.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("date", "days_ago").alias("date"))
        .agg(*agg_exprs)
    )
    filled_counts = (
        build_date_spine(interval_counts).join(rolling_counts, "date", "left").fillna(0)
    )
    return filled_counts.withColumn("stickiness", ratio("dau", "mau"))


def compute_new_user_retention(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute day-N retention by cohort date and source, counting activity under any source."""
    user_days = materialize(
        union_activity_logs(feed, messages)
        .select("user_id", "source", "date")
        .distinct()
    )
    user_cohorts = user_days.groupBy("user_id", "source").agg(
        F.min("date").alias("cohort_date")
    )
    active_counts = (
        user_cohorts.join(user_days.select("user_id", "date").distinct(), "user_id")
        .filter(F.col("date") >= F.col("cohort_date"))
        .groupBy(
            "cohort_date",
            "source",
            F.datediff("date", "cohort_date").alias("day_offset"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every user is active on day 0, so a cohort's maximum active count equals its size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("cohort_date", "source")
    )
    return active_counts.select(
        "cohort_date",
        "source",
        "day_offset",
        cohort_size.alias("cohort_users"),
        "active_users",
    ).withColumn("retention", ratio("active_users", "cohort_users"))
