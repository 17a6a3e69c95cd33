"""Distributions and models of per-user click-through rate (CTR) within each experiment arm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscope.operators import distributions
from feedscope.operators.comparisons import UNIT_METRICS
from feedscope.operators.experiments import (
    ARM_KEY,
    EXPERIMENT_KEY,
    ROLE_COLUMNS,
    linearized_likes,
)
from feedscope.operators.models import mixture, prior, response
from feedscope.queries import dataset


def ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of user CTR per arm, using the same bins for both arms."""
    return _histogram_by_arm(dataset.units(spark, data_dir), "ctr")


def linearized_likes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of linearized likes per arm, using the same bins for both arms."""
    return _histogram_by_arm(
        linearized_likes(dataset.units(spark, data_dir)), "linearized_likes"
    )


def ctr_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of user CTR per arm, to reveal a bimodal treatment response."""
    return distributions.estimate_kernel_density(
        dataset.units(spark, data_dir), "ctr", ARM_KEY
    )


def ctr_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q-Q plot points for user CTR against uniform and normal quantiles."""
    return distributions.compute_qq_points(
        dataset.units(spark, data_dir), "ctr", ARM_KEY, "user_id"
    )


def ctr_qq_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well normal and uniform distributions fit user CTR in each arm."""
    return distributions.fit_qq_line(ctr_qq_points(spark, data_dir), "ctr", ARM_KEY)


def ctr_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of user likes, views and CTR per arm."""
    return distributions.approx_quantiles(
        dataset.units(spark, data_dir), UNIT_METRICS, ARM_KEY
    )


def ctr_prior_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each arm's smoothing prior and prior strength from its per-user metrics."""
    return prior.fit_prior(dataset.units(spark, data_dir))


def ctr_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component mixture per arm: low CTR, high CTR and the share of high-CTR users."""
    return mixture.fit_mixture(dataset.units(spark, data_dir))


def treatment_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predicted positive and negative responders per treatment, validated on a holdout."""
    return response.summarize_response_groups(
        response.predict_treatment_effects(_load_response_features(spark, data_dir))
    )


def treatment_response_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much user attributes and pre-period behaviour change each treatment effect."""
    return response.estimate_feature_effects(_load_response_features(spark, data_dir))


def treatment_response_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict per-user treatment effects, so that a rollout can target users who benefit."""
    return response.predict_treatment_effects(
        _load_response_features(spark, data_dir)
    ).drop(*ROLE_COLUMNS)


def _histogram_by_arm(units_df: DataFrame, column: str) -> DataFrame:
    histogram_df = distributions.compute_histogram(
        units_df, column, EXPERIMENT_KEY, split=["exp_group"]
    )
    return histogram_df.withColumnRenamed("count", "users")


def _load_response_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.build_response_features(
        *dataset.load_feed_and_experiments(spark, data_dir)
    )
