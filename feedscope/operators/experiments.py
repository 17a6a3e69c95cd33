"""Build experiment units from feed events and compute the per-user metrics under test.

All experiments are processed together in a single scan. A unit is a user within one arm of one
experiment. An arm is flagged `is_control` or `is_treatment`, or both if an experiment compares
a group with itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.clock import event_date
from feedscope.functions.events import (
    REACTION_SPLITS,
    build_split_predicates,
    sum_counters,
)
from feedscope.functions.hashing import hash_bucket
from feedscope.functions.ratios import ratio
from feedscope.operators.filters import filter_by_arms, prune_to_date_ranges
from feedscope.operators.joins import join_group_stats, join_lookup
from feedscope.operators.reshape import explode_records, union_by_name
from feedscope.workspace import materialize

EXPERIMENT_KEY = ("experiment_id",)
ARM_KEY = ("experiment_id", "exp_group")
ROLE_COLUMNS = ("is_control", "is_treatment")

BUCKETS = 50
SMOOTHING_STRENGTH = 5
RECENT_DAYS = 14
# Maximum number of experiments collected to the driver to prune the scan to their date ranges.
MAX_LISTED_EXPERIMENTS = 10_000
# Week numbers are taken modulo this value, bounding the join keys even for an open-ended range.
WEEK_BUCKETS = 256


class Experiment(NamedTuple):
    """Two groups compared over the UTC dates `first_date` through `last_date`, inclusive."""

    first_date: date
    last_date: date
    control_group: int
    treatment_group: int


def create_experiment_table(
    spark: SparkSession, experiments: Iterable[Experiment]
) -> DataFrame:
    """Create an experiments DataFrame with sequential IDs starting at 1."""
    rows = (
        {"experiment_id": F.lit(experiment_id).cast("long"), **experiment._asdict()}
        for experiment_id, experiment in enumerate(experiments, start=1)
    )
    return spark.range(1, numPartitions=1).select(explode_records(rows))


def with_reactions(feed: DataFrame) -> DataFrame:
    """Add `views` and `likes` as 0/1 indicators, so events and units aggregate the same way."""
    flags = {
        name: F.when(predicate, 1).otherwise(0)
        for name, predicate in build_split_predicates(REACTION_SPLITS).items()
    }
    return feed.withColumns(flags)


def join_experiment_arms(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Join each feed row to every experiment covering its date and group, adding reaction flags.

    The join key is (group, week bucket), which avoids fanning out to experiments in other weeks.
    """
    control = F.col("control_group")
    treatment = F.col("treatment_group")
    group = F.col("exp_group")
    exploded_group = F.explode(F.array_distinct(F.array(control, treatment)))
    first_week = _week(F.col("first_date"))
    last_week = _week(F.col("last_date"))
    arms = (
        experiments.filter(first_week <= last_week)
        .withColumn("exp_group", exploded_group)
        .withColumn(
            "_week",
            F.explode(
                F.sequence(
                    first_week, F.least(last_week, first_week + WEEK_BUCKETS - 1)
                )
            ),
        )
        .withColumns(
            {"is_control": group == control, "is_treatment": group == treatment}
        )
        .select(
            *ARM_KEY,
            *ROLE_COLUMNS,
            "first_date",
            "last_date",
            _week_bucket(F.col("_week")),
        )
    )
    max_lookup_rows = None
    if (experiment_rows := _collect_if_small(experiments)) is not None:
        periods = [(row.first_date, row.last_date) for row in experiment_rows]
        groups = [row.control_group for row in experiment_rows] + [
            row.treatment_group for row in experiment_rows
        ]
        feed = filter_by_arms(prune_to_date_ranges(feed, periods), groups)
        max_lookup_rows = len(ROLE_COLUMNS) * sum(
            _max_week_buckets(*period) for period in periods
        )
    events = with_reactions(feed).select("*", _week_bucket(_week(event_date())))
    return (
        join_lookup(events, arms, ["exp_group", "_week"], lookup_rows=max_lookup_rows)
        .filter(event_date().between(F.col("first_date"), F.col("last_date")))
        .drop("first_date", "last_date", "_week")
    )


def with_earlier_activity(
    units: DataFrame, feed: DataFrame, experiments: DataFrame, days: int | None = None
) -> DataFrame:
    """Add pre-experiment `earlier_likes` and `earlier_views` over `days` days, or all history.

    Events from any group are included. `recent_views` counts only views within RECENT_DAYS of the
    experiment start, and `recent_days` is the age of the oldest event in that window. Each column
    is null if no events match. Events are pre-aggregated per user and day before the join.
    """
    start_dates = experiments.select("experiment_id", "first_date")
    experiment_rows = _collect_if_small(experiments)
    lookback_days = days or date.max.toordinal()
    if experiment_rows is not None:
        first_dates = (row.first_date for row in experiment_rows)
        feed = prune_to_date_ranges(
            feed,
            ((_before(day, lookback_days), _before(day, 1)) for day in first_dates),
        )
    daily = with_reactions(feed).groupBy(
        F.col("user_id").alias("actor"), event_date().alias("day")
    )
    daily = daily.agg(*(F.sum(name).alias(f"day_{name}") for name in REACTION_SPLITS))

    days_before_start = F.datediff("first_date", "day")
    units_with_start = join_lookup(
        units,
        start_dates,
        EXPERIMENT_KEY,
        None if experiment_rows is None else len(experiment_rows),
    )
    same_user = F.col("user_id") == F.col("actor")
    history = units_with_start.join(
        daily, same_user & days_before_start.between(1, lookback_days), "left"
    )
    return history.groupBy(*units.columns).agg(
        F.sum("day_likes").alias("earlier_likes"),
        F.sum("day_views").alias("earlier_views"),
        F.sum(F.when(days_before_start <= RECENT_DAYS, F.col("day_views"))).alias(
            "recent_views"
        ),
        F.max(F.when(days_before_start <= RECENT_DAYS, days_before_start)).alias(
            "recent_days"
        ),
    )


def aggregate_ctr(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Sum likes and views per group and add their ratio `ctr`, null if there are no views."""
    totals = df.groupBy(*by).agg(*sum_counters("likes", "views"))
    return totals.withColumn("ctr", ratio("likes", "views"))


def compute_user_ctr(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute likes, views and `ctr` (as a fraction) for each unit of every experiment."""
    return aggregate_ctr(
        join_experiment_arms(feed, experiments), [*ARM_KEY, *ROLE_COLUMNS, "user_id"]
    )


def bucket_ctr(df: DataFrame, buckets: int = BUCKETS, id_width: int = 64) -> DataFrame:
    """Hash enrolled events or units into user buckets and compute CTR as a ratio of sums."""
    bucket = hash_bucket(F.col("user_id"), buckets, id_width).alias("bucket")
    return aggregate_ctr(df, [*ARM_KEY, *ROLE_COLUMNS, bucket])


def add_placeholder_units(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Add a null-filled unit per experiment, so experiments without users get a result row."""
    return union_by_name(units, experiments.select("experiment_id"))


def pooled_ctr(condition: Column | None = None) -> Column:
    """Return an aggregate of total likes over total views, optionally filtered by `condition`."""
    likes, views = F.col("likes"), F.col("views")
    if condition is not None:
        likes = F.when(condition, likes)
        views = F.when(condition, views)
    return ratio(F.sum(likes), F.sum(views))


def arm_sizes(units: DataFrame) -> DataFrame:
    """Count `users` per arm, sorted by descending size within each experiment."""
    sizes = units.groupBy(*ARM_KEY).agg(F.count("*").alias("users"))
    return sizes.orderBy("experiment_id", F.desc("users"), "exp_group")


def arm_summary(units: DataFrame) -> DataFrame:
    """Compute each arm's size, pooled CTR, and the mean and standard deviation of user CTR."""
    return units.groupBy(*ARM_KEY).agg(
        F.count("*").alias("users"),
        F.count("ctr").alias("rated_users"),
        *sum_counters("likes", "views"),
        pooled_ctr().alias("pooled_ctr"),
        F.avg("ctr").alias("mean_ctr"),
        F.stddev_samp("ctr").alias("std_ctr"),
    )


def with_smoothed_ctr(
    units: DataFrame, strength: float = SMOOTHING_STRENGTH, most_arms: int | None = None
) -> DataFrame:
    """Add each unit's CTR smoothed with `strength` pseudo-views at its arm's prior rate.

    `smoothed_pooled` uses the arm's pooled CTR as the prior. `smoothed_ctr_sum` uses the sum of
    user CTRs, which grows with arm size; it is provided for comparison with legacy analyses.
    `most_arms` is an optional upper bound on the number of arms.
    """
    units = materialize(units)
    priors = {"pooled": pooled_ctr(), "ctr_sum": F.sum("ctr")}
    arm_priors = units.groupBy(*ARM_KEY).agg(
        *(prior.alias(name) for name, prior in priors.items())
    )
    likes, views = F.col("likes"), F.col("views")
    smoothed_columns = {
        f"smoothed_{name}": ratio(likes + strength * F.col(name), views + strength)
        for name in priors
    }
    return (
        join_group_stats(units, arm_priors, ARM_KEY, most_arms)
        .withColumns(smoothed_columns)
        .drop(*priors)
    )


def linearized_likes(
    units: DataFrame, most_experiments: int | None = None
) -> DataFrame:
    """Add `control_ctr` and each unit's linearized likes, `likes - control_ctr * views`."""
    units = materialize(units)
    control_rates = units.groupBy(*EXPERIMENT_KEY).agg(
        pooled_ctr(F.col("is_control")).alias("control_ctr")
    )
    residual = F.col("likes") - F.col("control_ctr") * F.col("views")
    joined = join_group_stats(units, control_rates, EXPERIMENT_KEY, most_experiments)
    return joined.withColumn("linearized_likes", residual)


def _week(day: Column) -> Column:
    return F.floor(F.unix_date(day) / 7).cast("int")


def _week_bucket(week: Column) -> Column:
    return F.pmod(week, F.lit(WEEK_BUCKETS)).alias("_week")


def _max_week_buckets(first: date, last: date) -> int:
    return min(max((last - first).days // 7 + 2, 0), WEEK_BUCKETS)


def _before(day: date, days: int) -> date:
    return date.fromordinal(max(day.toordinal() - days, 1))


def _collect_if_small(experiments: DataFrame) -> list[Row] | None:
    """Collect the experiments, or return None if there are more than MAX_LISTED_EXPERIMENTS."""
    rows = experiments.take(MAX_LISTED_EXPERIMENTS + 1)
    return rows if len(rows) <= MAX_LISTED_EXPERIMENTS else None
