"""Per-user metrics and significance tests for every experiment, plus two end-to-end studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscope.operators import (
    comparisons,
    experiments,
    profiling,
    rollout,
    significance,
)
from feedscope.operators.comparisons import PER_METRIC
from feedscope.operators.experiments import EXPERIMENT_KEY, ROLE_COLUMNS
from feedscope.plans import studies
from feedscope.queries import dataset
from feedscope.queries.dataset import AB_WEEK
from feedscope.workspace import materialize, new_scratch_path


def ab_ctr_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end A/B study of the new ranking in group 2 against group 1."""
    feed_df = dataset.feed(spark, data_dir)
    return studies.ab_study(
        feed_df, new_scratch_path(spark, "study"), *AB_WEEK, arms=(2, 1)
    )


def linearized_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end study of linearized likes for groups 0 vs. 3 and 1 vs. 2."""
    feed_df = dataset.feed(spark, data_dir)
    arm_pairs = [(0, 3), (1, 2)]
    return studies.linearization_study(
        feed_df, new_scratch_path(spark, "study"), *AB_WEEK, arm_pairs
    )


def rollout_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each experiment's arm balance, test results, lift and rollout decision."""
    feed_df, experiments_df = dataset.load_feed_and_experiments(spark, data_dir)
    return studies.decide_rollouts(
        feed_df, experiments_df, new_scratch_path(spark, "study")
    )


def post_lift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each post's contribution to the lift into exposure and rate effects."""
    return rollout.post_lift_attribution(
        *dataset.load_feed_and_experiments(spark, data_dir)
    )


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes, views and click-through rate (CTR) per experiment, arm and user."""
    return dataset.units(spark, data_dir).drop(*ROLE_COLUMNS)


def bucket_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR for 50 hash buckets of users per arm."""
    enrolled_df = experiments.join_experiment_arms(
        *dataset.load_feed_and_experiments(spark, data_dir)
    )
    return experiments.bucket_ctr(enrolled_df).drop(*ROLE_COLUMNS)


def arm_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each arm, sorted by descending count."""
    return experiments.arm_sizes(dataset.units(spark, data_dir))


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's size, pooled CTR, and the mean and standard deviation of user CTR."""
    return experiments.arm_summary(dataset.units(spark, data_dir))


def experiment_unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of each experiment's per-user table."""
    units_df = materialize(user_ctr(spark, data_dir))
    return profiling.profile_columns(units_df, EXPERIMENT_KEY, profiling.as_number)


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each user's CTR towards the arm's CTR to reduce noise from users with few views."""
    return experiments.with_smoothed_ctr(dataset.units(spark, data_dir)).drop(
        *ROLE_COLUMNS, "ctr"
    )


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's likes minus the likes expected at the control arm's CTR."""
    return experiments.linearized_likes(dataset.units(spark, data_dir)).drop(
        *ROLE_COLUMNS, "ctr"
    )


def arm_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch and count the users present in both arms."""
    feed_df, experiments_df = dataset.load_feed_and_experiments(spark, data_dir)
    return comparisons.check_sample_ratio(
        experiments.join_experiment_arms(feed_df, experiments_df), experiments_df
    )


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on likes, views and CTR."""
    values_df = comparisons.unpivot_metrics(
        *_load_units_and_experiments(spark, data_dir)
    )
    return significance.welch_ttest(values_df, PER_METRIC)


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test on likes, views and CTR."""
    values_df = comparisons.unpivot_metrics(
        *_load_units_and_experiments(spark, data_dir)
    )
    return significance.mann_whitney(values_df, PER_METRIC)


def smoothed_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test on smoothed CTR under each of the two priors."""
    return comparisons.run_smoothed_ttest(*_load_units_and_experiments(spark, data_dir))


def linearized_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run t-tests on linearized likes and on raw CTR for comparison."""
    return comparisons.run_linearized_ttest(
        *_load_units_and_experiments(spark, data_dir)
    )


def pooled_ctr_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each treatment's lift in pooled CTR and the minimum detectable effect."""
    units_df = experiments.add_placeholder_units(
        *_load_units_and_experiments(spark, data_dir)
    )
    return comparisons.estimate_pooled_ctr_lift(units_df, EXPERIMENT_KEY)


def bucket_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the t-test and Mann-Whitney U test on the 50 bucket CTRs per arm."""
    return comparisons.run_bucket_tests(
        *dataset.load_feed_and_experiments(spark, data_dir)
    )


def segment_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test within each gender, age, OS and channel segment."""
    return comparisons.run_segment_ttests(
        *dataset.load_feed_and_experiments(spark, data_dir)
    )


def segment_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the segments that remain significant after Benjamini-Hochberg correction."""
    return significance.apply_benjamini_hochberg(
        segment_ttests(spark, data_dir), EXPERIMENT_KEY
    )


def cumulative_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test on the cumulative data as of the end of each day."""
    return comparisons.run_cumulative_ttests(
        *dataset.load_feed_and_experiments(spark, data_dir)
    )


def weekly_arm_pair_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise t-tests between all groups for each week, whether treated or not."""
    return comparisons.run_weekly_pairwise_ttests(dataset.feed(spark, data_dir))


def pre_period_adjusted_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a CUPED-adjusted t-test, using each user's CTR in the preceding week as the covariate."""
    return comparisons.run_cuped_ttest(
        *dataset.load_feed_and_experiments(spark, data_dir)
    )


def _load_units_and_experiments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    feed_df, experiments_df = dataset.load_feed_and_experiments(spark, data_dir)
    return experiments.compute_user_ctr(feed_df, experiments_df), experiments_df
