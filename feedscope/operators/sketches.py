"""Approximate audience counts using HyperLogLog sketches, which avoid shuffling user ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.operators.audience import (
    ROLLING_WINDOW_DAYS,
    audience_predicates,
    union_activity_logs,
)
from feedscope.operators.reshape import build_date_spine

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
PRECISION = 14


def build_sketch(id_col: str) -> Column:
    """Aggregate the distinct non-null ids in a column into an HLL sketch.

    Takes a column name because Spark would evaluate an expression here without code generation.
    """
    return F.hll_sketch_agg(id_col, PRECISION)


def estimate_cardinality(sketch: Column) -> Column:
    """Estimate the number of distinct ids in a sketch.

    The estimate from an unmerged sketch depends on insertion order. Merging the sketch with
    itself makes the estimate depend only on the set of ids.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def audience_approx(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute daily event counts, with approximate distinct users in total and per split."""
    user_id_cols = {
        name: F.when(predicate, F.col("user_id"))
        for name, predicate in audience_predicates().items()
    }
    estimates = (
        estimate_cardinality(build_sketch(name)).alias(name) for name in user_id_cols
    )
    activity = union_activity_logs(feed, messages).withColumns(user_id_cols)
    return activity.groupBy("date").agg(F.count("*").alias("event_count"), *estimates)


def daily_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build one `sketch` of active users per `date`."""
    return (
        union_activity_logs(feed, messages)
        .groupBy("date")
        .agg(build_sketch("user_id").alias("sketch"))
    )


def estimate_audience_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge the daily sketches in an inclusive date range into a single-row `users` estimate."""
    in_range = sketches.filter(F.col("date").between(start_date, end_date))
    return in_range.agg(estimate_cardinality(F.hll_union_agg("sketch")).alias("users"))


def rolling_audience_approx(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each calendar day from daily sketches."""
    days_ago = F.explode(
        F.sequence(F.lit(0), F.lit(max(ROLLING_WINDOW_DAYS.values()) - 1))
    )
    estimates = (
        estimate_cardinality(
            F.hll_union_agg(F.when(F.col("days_ago") < days, F.col("sketch")))
        ).alias(name)
        for name, days in ROLLING_WINDOW_DAYS.items()
    )
    rolling_counts = (
        sketches.withColumn("days_ago", days_ago)
        .groupBy(F.date_add("date", "days_ago").alias("date"))
        .agg(*estimates)
    )
    return build_date_spine(sketches).join(rolling_counts, "date", "left").fillna(0)
