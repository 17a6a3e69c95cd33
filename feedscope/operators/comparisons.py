"""Experiment analyses, each defined by its metric, unit of analysis and grouping."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.clock import event_date, week_start
from feedscope.functions.probability import normal_two_sided
from feedscope.functions.ratios import ratio
from feedscope.operators.experiments import (
    ARM_KEY,
    BUCKETS,
    EXPERIMENT_KEY,
    ROLE_COLUMNS,
    bucket_ctr,
    aggregate_ctr,
    join_experiment_arms,
    add_placeholder_units,
    linearized_likes,
    with_smoothed_ctr,
    compute_user_ctr,
    with_earlier_activity,
    with_reactions,
)
from feedscope.operators.joins import join_group_stats
from feedscope.operators.reshape import to_long
from feedscope.operators.significance import (
    ALPHA,
    SIDES,
    combine_tests,
    mann_whitney,
    moments,
    sample_moments,
    side_value,
    build_welch_results,
    welch_ttest,
    with_p_value,
)
from feedscope.workspace import materialize

UNIT_METRICS = ("likes", "views", "ctr")
PER_METRIC = ("experiment_id", "metric")
SEGMENT_DIMENSIONS = ("gender", "age", "os", "source")
MEANS = ("mean_control", "mean_treatment")


def unpivot_metrics(
    units: DataFrame, experiments: DataFrame, metrics: Sequence[str] = UNIT_METRICS
) -> DataFrame:
    """Unpivot unit metrics to the long format that the tests expect, to be grouped `PER_METRIC`."""
    return to_long(
        add_placeholder_units(units, experiments), [*ARM_KEY, *ROLE_COLUMNS], metrics
    )


def check_sample_ratio(
    df: DataFrame, experiments: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Run a chi-square test for sample ratio mismatch per experiment, and count users in both arms.

    Arms are expected to be equal in size. `df` holds either units or events joined to their arms.
    """
    grouped = df.groupBy("experiment_id", "user_id")
    user_roles = grouped.agg(*(F.bool_or(role).alias(role) for role in ROLE_COLUMNS))
    arm_sizes = (
        add_placeholder_units(user_roles, experiments)
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            *(F.count_if(f"is_{side}").alias(f"users_{side}") for side in SIDES),
            F.count_if(F.col("is_control") & F.col("is_treatment")).alias("users_both"),
        )
    )
    control = F.col("users_control")
    treatment = F.col("users_treatment")
    chi2_df = arm_sizes.withColumn(
        "chi2", ratio((control - treatment) ** 2, control + treatment)
    )
    results = with_p_value(chi2_df, normal_two_sided(F.sqrt("chi2")), alpha)
    return results.withColumnRenamed("rejected", "unbalanced")


def run_smoothed_ttest(
    units: DataFrame, experiments: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test on smoothed click-through rate for each `prior`."""
    priors = {"smoothed_pooled": "pooled", "smoothed_ctr_sum": "ctr_sum"}
    smoothed_df = with_smoothed_ctr(units).withColumnsRenamed(priors)
    long_df = unpivot_metrics(smoothed_df, experiments, list(priors.values()))
    results = welch_ttest(long_df, PER_METRIC, alpha=alpha)
    return results.withColumnRenamed("metric", "prior").drop(*MEANS)


def run_linearized_ttest(
    units: DataFrame, experiments: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test on both linearized likes and raw click-through rate."""
    long_df = unpivot_metrics(
        linearized_likes(units), experiments, ["ctr", "linearized_likes"]
    )
    return welch_ttest(long_df, PER_METRIC, alpha=alpha).drop(*MEANS)


def estimate_pooled_ctr_lift(
    units: DataFrame, by: Sequence[str], alpha: float = ALPHA, power: float = 0.8
) -> DataFrame:
    """Estimate the treatment's absolute lift in pooled click-through rate, with a confidence interval.

    `detectable_lift` is the minimum detectable effect (MDE) for arms of this size at the given
    `power`.
    """
    z_alpha = NormalDist().inv_cdf(1 - alpha / 2)
    z_power = NormalDist().inv_cdf(power)
    lift = F.col("ctr_treatment") - F.col("ctr_control")
    std_error = F.sqrt(F.col("var_control") + F.col("var_treatment"))
    rates = units.groupBy(*by).agg(
        *_pooled_ctr_aggregates("control"), *_pooled_ctr_aggregates("treatment")
    )
    lifts = rates.withColumns(
        {
            "lift": lift,
            "std_error": std_error,
            "lift_low": lift - z_alpha * std_error,
            "lift_high": lift + z_alpha * std_error,
            "detectable_lift": (z_alpha + z_power) * std_error,
        }
    )
    results = with_p_value(
        lifts, normal_two_sided(F.abs(ratio("lift", "std_error"))), alpha
    )
    return results.drop("var_control", "var_treatment")


def run_bucket_tests(
    feed: DataFrame,
    experiments: DataFrame,
    num_buckets: int = BUCKETS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on the rates of each arm's hash buckets."""
    bucket_rates = bucket_ctr(join_experiment_arms(feed, experiments), num_buckets)
    rates = materialize(add_placeholder_units(bucket_rates, experiments))
    return combine_tests(
        welch_ttest(rates, EXPERIMENT_KEY, "ctr", alpha),
        mann_whitney(rates, EXPERIMENT_KEY, "ctr", alpha),
        EXPERIMENT_KEY,
    )


def run_segment_ttests(
    feed: DataFrame,
    experiments: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Welch's t-test on click-through rate for each value of each dimension."""
    unit_cols = [*ARM_KEY, *ROLE_COLUMNS, "user_id"]
    segment_cols = ["dimension", "dimension_value"]
    dimension_cols = [F.col(name).cast("string").alias(name) for name in dimensions]
    # Pre-aggregate events per user before the unpivot duplicates rows for each dimension.
    user_segments = (
        aggregate_ctr(
            join_experiment_arms(feed, experiments), [*unit_cols, *dimensions]
        )
        .unpivot([*unit_cols, "likes", "views"], dimension_cols, *segment_cols)
        .filter(F.col("dimension_value").isNotNull())
    )
    rates = aggregate_ctr(user_segments, [*unit_cols, *segment_cols])
    return welch_ttest(rates, [*EXPERIMENT_KEY, *segment_cols], "ctr", alpha)


def run_cumulative_ttests(
    feed: DataFrame, experiments: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test on cumulative click-through rate as of the end of each day with events.

    A user's cumulative rate is valid from one active day until their next. Rates with the same
    validity interval are aggregated to moments, and only those are exploded by day, not user rows.
    """
    user_days = aggregate_ctr(
        join_experiment_arms(feed, experiments),
        [*ARM_KEY, *ROLE_COLUMNS, "user_id", event_date().alias("since")],
    )
    user_window = Window.partitionBy(*ARM_KEY, "user_id").orderBy("since")
    cumulative_rates = user_days.withColumns(
        {
            "ctr": ratio(
                F.sum("likes").over(user_window), F.sum("views").over(user_window)
            ),
            "until": F.date_sub(F.lead("since").over(user_window), 1),
        }
    )
    last_day = F.max("since").over(Window.partitionBy(*EXPERIMENT_KEY))
    by = [*EXPERIMENT_KEY, "date"]
    has_events = F.bool_or(F.col("date") == F.col("since")).over(
        Window.partitionBy(*by)
    )
    partial_moments = (
        sample_moments(cumulative_rates, [*EXPERIMENT_KEY, "since", "until"], "ctr")
        .withColumn("until", F.coalesce("until", last_day))
        .withColumn("date", F.explode(F.sequence("since", "until")))
        .withColumn("has_events", has_events)
        .filter("has_events")
    )
    return build_welch_results(_merge_moments(partial_moments, by), by, alpha=alpha)


def run_weekly_pairwise_ttests(
    feed: DataFrame, first_weekday: str = "Wednesday", alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test on click-through rate for every pair of experiment groups in each week.

    Each group is aggregated to one row of moments per week, and only those rows are self-joined.
    """
    week = week_start(event_date(), first_weekday).alias("week_start")
    assigned_events = with_reactions(feed).filter(F.col("exp_group").isNotNull())
    rates = aggregate_ctr(
        assigned_events, [week, F.col("exp_group").alias("group_a"), "user_id"]
    ).dropna()
    moments_a = materialize(
        rates.groupBy("week_start", "group_a").agg(*moments(F.col("ctr"), "a"))
    )
    moments_b = moments_a.withColumnsRenamed(
        {f"{c}_a": f"{c}_b" for c in ("group", "n", "mean", "var")}
    )
    pairs = moments_a.join(moments_b, "week_start").filter(
        F.col("group_a") < F.col("group_b")
    )
    return build_welch_results(
        pairs, ["week_start", "group_a", "group_b"], ("a", "b"), alpha
    )


def run_cuped_ttest(
    feed: DataFrame,
    experiments: DataFrame,
    lookback_days: int = 7,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Welch's t-test on click-through rate adjusted for each user's pre-experiment rate.

    This is CUPED variance reduction (Deng, Xu, Kohavi and Walker, 2013). `theta` is the regression
    slope of the rate on the pre-experiment rate over both arms; users without pre-experiment views
    stay unadjusted.
    """
    user_rates = compute_user_ctr(feed, experiments).filter(F.col("ctr").isNotNull())
    covariate_df = with_earlier_activity(
        user_rates, feed, experiments, lookback_days
    ).withColumn("earlier", ratio("earlier_likes", "earlier_views"))
    units = materialize(
        add_placeholder_units(
            covariate_df.select(*EXPERIMENT_KEY, *ROLE_COLUMNS, "ctr", "earlier"),
            experiments,
        )
    )
    has_variance = F.min("earlier") < F.max("earlier")
    regression_stats = units.groupBy(*EXPERIMENT_KEY).agg(
        F.when(has_variance, F.regr_slope("ctr", "earlier"))
        .otherwise(0.0)
        .alias("theta"),
        F.avg("earlier").alias("earlier_mean"),
    )
    adjustment = F.zeroifnull(
        F.col("theta") * (F.col("earlier") - F.col("earlier_mean"))
    )
    adjusted_df = join_group_stats(units, regression_stats, EXPERIMENT_KEY).withColumn(
        "value", F.col("ctr") - adjustment
    )
    return welch_ttest(adjusted_df, [*EXPERIMENT_KEY, "theta"], alpha=alpha).select(
        *EXPERIMENT_KEY,
        "n_control",
        "n_treatment",
        "theta",
        "t",
        "df",
        "p_value",
        "rejected",
    )


def _pooled_ctr_aggregates(side: str) -> list[Column]:
    """Build aggregate expressions for `n_<side>`, `ctr_<side>` and its variance `var_<side>`.

    The variance comes from the delta method (Deng, Knoblich and Lu, 2018), which accounts for
    correlation between views from the same user.
    """
    likes = side_value(side, "likes")
    views = side_value(side, "views")
    n = F.count(views)
    rate = ratio(F.sum(likes), F.sum(views))
    residual_variance = F.var_samp(likes) - rate * (
        2 * F.covar_samp(likes, views) - rate * F.var_samp(views)
    )
    # Force zero variance when all users have the same rate; the sums would leave rounding error.
    is_constant = F.min(ratio(likes, likes + views)) == F.max(
        ratio(likes, likes + views)
    )
    variance = F.when(is_constant, 0.0).otherwise(
        ratio(n * residual_variance, F.sum(views) ** 2)
    )
    return [
        n.alias(f"n_{side}"),
        rate.alias(f"ctr_{side}"),
        F.when((n > 1) & rate.isNotNull(), variance).alias(f"var_{side}"),
    ]


def _merge_moments(partial_moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial moments into full-sample moments, adding within- and between-group variance."""
    window = Window.partitionBy(*by)
    grand_means, aggregates = {}, []
    for side in SIDES:
        n, mean, variance = (
            F.col(f"{moment}_{side}") for moment in ("n", "mean", "var")
        )
        grand_means[f"centre_{side}"] = ratio(
            F.sum(n * mean).over(window), F.sum(n).over(window)
        )
        sum_of_squares = F.sum(
            (n - 1) * variance + n * (mean - F.col(f"centre_{side}")) ** 2
        )
        is_constant = (F.max(variance) == 0) & (F.min(mean) == F.max(mean))
        aggregates += [
            F.sum(n).alias(f"n_{side}"),
            F.max(f"centre_{side}").alias(f"mean_{side}"),
            F.when(is_constant, 0.0)
            .otherwise(ratio(sum_of_squares, F.sum(n) - 1))
            .alias(f"var_{side}"),
        ]
    return partial_moments.withColumns(grand_means).groupBy(*by).agg(*aggregates)
