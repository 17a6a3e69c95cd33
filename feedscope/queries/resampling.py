"""Sampling, bootstrap and A/A test queries. Results are reproducible for a given seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators import bootstrap, sampling
from feedscope.operators.experiments import (
    ARM_KEY,
    EXPERIMENT_KEY,
    Experiment,
    create_experiment_table,
    compute_user_ctr,
)
from feedscope.plans import studies
from feedscope.queries import dataset
from feedscope.queries.dataset import AA_WEEK, AB_WEEK
from feedscope.workspace import materialize, new_scratch_path

AA_ARMS = (2, 3)


def aa_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full A/A study: the rejection rate of 10,000 tests between two untreated arms."""
    feed_df = dataset.feed(spark, data_dir)
    return studies.aa_study(
        feed_df, new_scratch_path(spark, "study"), *AA_WEEK, AA_ARMS
    )


def aa_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means, variances and p-value for each of the 10,000 A/A replicates."""
    replicates_df = sampling.aa_pvalues(
        _load_units(spark, data_dir, Experiment(*AA_WEEK, *AA_ARMS))
    )
    return studies.rename_arm_columns(replicates_df).select(
        "rep", "sample_size", "mean_a", "mean_b", "var_a", "var_b", "t", "p_value"
    )


def aa_pvalue_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rejection rate of the A/A replicates at each significance level."""
    feed_df = dataset.feed(spark, data_dir)
    return studies.uniformity_study(
        feed_df, new_scratch_path(spark, "study"), *AA_WEEK, AA_ARMS
    )


def user_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 500 users with views from each arm of every experiment, without replacement."""
    sample_df = sampling.subsample(
        dataset.units(spark, data_dir).filter(F.col("views") > 0)
    )
    return sample_df.select(*ARM_KEY, "draw", "user_id", "ctr", "arm_users")


def poisson_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 2,000 bootstrap replicates of the pooled click-through rate for groups 1 and 2."""
    units_df = _load_units(spark, data_dir, Experiment(*AB_WEEK, 1, 2))
    return bootstrap.poisson_bootstrap(units_df).drop(*EXPERIMENT_KEY)


def bootstrap_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per experiment, whether the arms' bootstrap ranges overlap and which is higher."""
    units_df = materialize(dataset.units(spark, data_dir))
    return bootstrap.bootstrap_overlap(units_df, bootstrap.poisson_bootstrap(units_df))


def bootstrap_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 10,000 bootstrap means of the click-through rate for untreated group 2."""
    means_df = bootstrap.bootstrap_means(
        _load_units(spark, data_dir, Experiment(*AA_WEEK, 2, 2))
    )
    return means_df.select("rep", "n", F.col("mean").alias("mean_ctr"))


def bootstrap_mean_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the bootstrap means of untreated group 2 for normality."""
    feed_df = dataset.feed(spark, data_dir)
    return studies.normality_study(
        feed_df, new_scratch_path(spark, "study"), *AA_WEEK, group=2
    )


def _load_units(
    spark: SparkSession, data_dir: str, experiment: Experiment
) -> DataFrame:
    return compute_user_ctr(
        dataset.feed(spark, data_dir), create_experiment_table(spark, [experiment])
    )
