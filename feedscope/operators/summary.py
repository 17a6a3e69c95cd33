"""Per-user daily counters and their totals by gender, age and operating system."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.clock import event_date
from feedscope.functions.events import REACTION_SPLITS, counts, sum_counters
from feedscope.operators.reshape import explode_records

DIMENSIONS = ("gender", "age", "os")
USER_DAY_KEYS = ("event_date", "user_id")
MESSAGE_COUNTERS = (
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
COUNTERS = (*REACTION_SPLITS, *MESSAGE_COUNTERS)


def user_feed_daily(feed: DataFrame) -> DataFrame:
    """Count views and likes per day, user and combination of dimension values."""
    date_col = event_date().alias("event_date")
    return feed.groupBy(date_col, "user_id", *DIMENSIONS).agg(*counts(REACTION_SPLITS))


def conversations(messages: DataFrame) -> DataFrame:
    """Count `messages` per day, sender and recipient, including null recipients.

    Grouping by both sender and recipient reduces skew from bulk senders and support accounts.
    """
    date_col = event_date().alias("event_date")
    return messages.groupBy(date_col, "user_id", "receiver_id").agg(
        F.count("*").alias("messages")
    )


def message_counters(pair_counts: DataFrame, keep_receivers: bool = False) -> DataFrame:
    """Aggregate `conversations` into daily message and distinct contact counts per user.

    Each pair is exploded into a sender row and a recipient row, so one aggregation covers both
    directions. Users who sent nothing that day are excluded unless `keep_receivers` is set.
    """
    participants = explode_records(
        [
            {"user_id": F.col("user_id"), "is_sender": True},
            {"user_id": F.col("receiver_id"), "is_sender": False},
        ]
    )
    delivered = F.when(F.col("receiver_id").isNotNull(), F.col("messages")).alias(
        "delivered"
    )
    sent = F.when(F.col("is_sender"), F.col("delivered"))
    received = F.when(~F.col("is_sender"), F.col("delivered"))
    return (
        pair_counts.select("event_date", delivered, participants)
        .filter(F.col("user_id").isNotNull())
        .groupBy(*USER_DAY_KEYS)
        .agg(
            F.zeroifnull(F.sum(received)).alias("messages_received"),
            F.zeroifnull(F.sum(sent)).alias("messages_sent"),
            F.count(received).alias("users_received"),
            F.count(sent).alias("users_sent"),
            F.bool_or("is_sender").alias("has_sent"),
        )
        .filter(F.col("has_sent") | keep_receivers)
        .drop("has_sent")
    )


def user_message_daily(messages: DataFrame, keep_receivers: bool = False) -> DataFrame:
    """Count each sender's daily messages and distinct contacts, both sent and received."""
    return message_counters(conversations(messages), keep_receivers)


def messages_sent(messages: DataFrame) -> DataFrame:
    """Count messages and distinct recipients per day and sender, ignoring null recipients."""
    return messages.groupBy(event_date().alias("event_date"), "user_id").agg(
        F.count("receiver_id").alias("messages_sent"),
        F.countDistinct("receiver_id").alias("users_sent"),
    )


def messages_received(messages: DataFrame) -> DataFrame:
    """Count received messages and distinct senders per day and recipient."""
    return (
        conversations(messages.filter(F.col("receiver_id").isNotNull()))
        .groupBy("event_date", F.col("receiver_id").alias("user_id"))
        .agg(
            F.sum("messages").alias("messages_received"),
            F.count("*").alias("users_received"),
        )
    )


def user_activity_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Full outer join daily feed and message counters, leaving nulls for an unused product."""
    return user_feed_daily(feed).join(
        user_message_daily(messages), list(USER_DAY_KEYS), "full"
    )


def sum_by_dimension(
    user_feed: DataFrame,
    user_messages: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Sum per-user counters by day and each dimension's non-null values.

    Dimension values come from the feed, so users without feed rows are excluded. A user with
    two sets of attributes on the same day has their messages counted under both.
    """
    # Pre-aggregate across users before the grouping sets duplicate rows for each dimension.
    pre_aggregated = (
        user_feed.join(user_messages, list(USER_DAY_KEYS), "left")
        .groupBy("event_date", *dimensions)
        .agg(*sum_counters(*COUNTERS))
    )
    grouping_sets = [["event_date", dimension] for dimension in dimensions]
    dimension_name = F.coalesce(*(F.when(F.grouping(d) == 0, d) for d in dimensions))
    dimension_value = F.coalesce(*(F.col(d).cast("string") for d in dimensions))
    return (
        pre_aggregated.groupingSets(grouping_sets, "event_date", *dimensions)
        .agg(dimension_name.alias("dimension"), *sum_counters(*COUNTERS))
        .select(
            "event_date",
            "dimension",
            dimension_value.alias("dimension_value"),
            *COUNTERS,
        )
        .filter(F.col("dimension_value").isNotNull())
    )


def daily_summary(
    feed: DataFrame,
    messages: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    keep_receivers: bool = False,
) -> DataFrame:
    """Build the nine-column summary for every day in the logs."""
    user_messages = user_message_daily(messages, keep_receivers)
    return sum_by_dimension(user_feed_daily(feed), user_messages, dimensions)


def summary_message_audit(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the messages that the summary drops or overcounts each day.

    The summary counts a user's messages once per set of attributes in their feed rows, and
    counts received messages only for users who also sent one.
    """
    attribute_sets = (
        user_feed_daily(feed).groupBy(*USER_DAY_KEYS).agg(F.count("*").alias("sets"))
    )
    senders = user_message_daily(messages).join(
        attribute_sets, list(USER_DAY_KEYS), "left"
    )
    set_count = F.zeroifnull("sets")
    delivered = F.sum("messages_sent")
    agg_exprs = [delivered.alias("messages")]
    for direction in ("sent", "received"):
        message_count = F.col(f"messages_{direction}")
        agg_exprs += [
            (delivered - F.sum(message_count * F.least(set_count, F.lit(1)))).alias(
                f"{direction}_lost"
            ),
            F.sum(message_count * F.greatest(set_count - 1, F.lit(0))).alias(
                f"{direction}_extra"
            ),
        ]
    return senders.groupBy("event_date").agg(*agg_exprs)


def dimension_cube(feed: DataFrame) -> DataFrame:
    """Count daily users, views and likes for every combination of dimensions.

    Users with one set of attributes on a day fall into one group per grouping set, so they are
    pre-aggregated before expanding to the eight sets. Only the other users need a distinct count.
    """
    has_multiple_sets = F.count("*").over(Window.partitionBy(*USER_DAY_KEYS)) > 1
    pre_aggregated = (
        user_feed_daily(feed)
        .withColumn("changing_user", F.when(has_multiple_sets, F.col("user_id")))
        .groupBy("event_date", *DIMENSIONS, "changing_user")
        .agg(
            F.count_if(F.col("changing_user").isNull()).alias("steady_users"),
            *sum_counters(*REACTION_SPLITS),
        )
    )
    grouping_sets = [
        ["event_date", *subset]
        for size in range(len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    dimension_names = F.concat_ws(
        ",", *(F.when(F.grouping(d) == 0, d) for d in DIMENSIONS)
    )
    keys_not_null = reduce(
        and_, ((F.grouping(d) == 1) | F.col(d).isNotNull() for d in DIMENSIONS)
    )
    return (
        pre_aggregated.groupingSets(grouping_sets, "event_date", *DIMENSIONS)
        .agg(
            F.when(dimension_names == "", "all")
            .otherwise(dimension_names)
            .alias("dimensions"),
            keys_not_null.alias("complete"),
            (F.sum("steady_users") + F.countDistinct("changing_user")).alias("users"),
            *sum_counters(*REACTION_SPLITS),
        )
        .filter("complete")
        .select("event_date", "dimensions", *DIMENSIONS, "users", *REACTION_SPLITS)
    )
