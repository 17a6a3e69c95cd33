"""Daily KPIs for the feed and the messenger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.clock import event_date
from feedscope.functions.events import REACTION_SPLITS, build_split_predicates, counts
from feedscope.functions.ratios import ratio
from feedscope.operators.counting import ExactCounts
from feedscope.operators.joins import join_lookup
from feedscope.operators.ranking import top_n_per_group


def feed_counts() -> ExactCounts:
    """Return the count definitions for the daily feed KPIs."""
    return ExactCounts(
        ["date"],
        {"dau": F.lit(True)},
        build_split_predicates(REACTION_SPLITS),
        {"posts": "post_id"},
    )


def feed_rates() -> dict[str, Column]:
    """Return expressions for the metrics derived from feed counts; `ctr` is a percentage here."""
    return {
        "reactions": F.col("views") + F.col("likes"),
        "ctr": ratio("likes", "views", scale=100),
        "likes_user": ratio("likes", "dau"),
    }


def message_rates() -> dict[str, Column]:
    """Return expressions for the metrics derived from messenger counts."""
    return {
        f"{name}_per_user": ratio(name, "dau_messages")
        for name in ("messages", "receivers")
    }


def aggregate_daily_feed(feed: DataFrame) -> DataFrame:
    """Pre-aggregate the feed into each day's distinct posts and per-user views and likes."""
    return feed_counts().tally(feed.withColumn("date", event_date()))


def kpis_from_tallies(tallies: DataFrame) -> DataFrame:
    """Compute the daily feed KPIs from the output of `aggregate_daily_feed`."""
    daily_kpis = feed_counts().total(tallies).withColumns(feed_rates())
    return daily_kpis.select(
        "date", "posts", "views", "likes", "reactions", "dau", "ctr", "likes_user"
    )


def compute_feed_daily_kpis(feed: DataFrame) -> DataFrame:
    """Compute daily post, view, like and active user counts, and their derived metrics."""
    return kpis_from_tallies(aggregate_daily_feed(feed))


def compute_message_daily_kpis(messages: DataFrame) -> DataFrame:
    """Count daily senders, messages and recipients, plus messages and recipients per sender."""
    daily_counts = ExactCounts(
        by=["date"],
        users={"dau_messages": F.lit(True)},
        rows={"messages": F.lit(True)},
        targets={"receivers": "receiver_id"},
    )
    return daily_counts.of(messages.withColumn("date", event_date())).withColumns(
        message_rates()
    )


def top_posts_daily(feed: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's most viewed posts, breaking ties by most likes, then lowest post ID.

    Distinct viewers are counted in a second pass, for the top posts only. Counting them for
    every post would shuffle nearly the entire event log.
    """
    post_events = feed.filter(F.col("post_id").isNotNull()).withColumn(
        "date", event_date()
    )
    viewed_posts = (
        post_events.groupBy("date", "post_id")
        .agg(*counts(REACTION_SPLITS))
        .filter(F.col("views") > 0)
    )
    top_posts = top_n_per_group(
        viewed_posts, ["date"], [F.desc("views"), F.desc("likes"), "post_id"], places
    )
    view_events = post_events.filter(
        build_split_predicates(REACTION_SPLITS)["views"]
    ).select("date", "post_id", "user_id")
    return (
        join_lookup(view_events, top_posts, ["date", "post_id"])
        .groupBy("date", "place", "post_id", "views", "likes")
        .agg(F.countDistinct("user_id").alias("viewers"))
        .withColumn("ctr", ratio("likes", "views", scale=100))
    )
