"""Estimate the prior mean and strength for CTR smoothing from each arm's users."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.probability import log_beta
from feedscope.operators.experiments import ARM_KEY
from feedscope.operators.joins import join_group_stats
from feedscope.operators.models.outcomes import (
    OUTCOME_COLUMNS,
    count_outcomes,
    per_user,
)
from feedscope.operators.reshape import repartition_across_cores, to_long
from feedscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

STRENGTH_RANGE = (0.1, 10_000.0)

# Number of strengths evaluated per grid search pass; each pass narrows around the previous best.
_GRID_SIZES = (25, 9, 9, 9, 9)
# Bisection step sizes in log-odds space, which resolve any rate above 1e-13 to six digits.
_LOG_ODDS_STEPS = 16 * 0.5 ** np.arange(24)

_FIT_SCHEMA = "experiment_id bigint, exp_group int, prior_ctr double, alpha double"


def fit_prior(units: DataFrame) -> DataFrame:
    """Fit each arm's beta-binomial mean `prior_ctr` and strength `alpha` by maximum likelihood.

    The likelihood depends only on the marginal histograms of likes, misses and views, so the
    search runs on those. They are exact but small, since n distinct counts require about n^2/2
    events. Arms with a CTR of 0 or 1 are omitted.
    """
    outcomes = count_outcomes(units)
    histograms = (
        to_long(outcomes, [*ARM_KEY, "users"], OUTCOME_COLUMNS, name="tally")
        .groupBy(*ARM_KEY, "tally", "value")
        .agg(F.sum("users").alias("users"))
    )
    fits = (
        repartition_across_cores(histograms, *ARM_KEY)
        .groupBy(*ARM_KEY)
        .applyInPandas(_fit_arm_prior, _FIT_SCHEMA)
    )

    a = F.col("alpha") * F.col("prior_ctr")
    b = F.col("alpha") * (1 - F.col("prior_ctr"))
    return (
        join_group_stats(outcomes, fits, ARM_KEY)
        .withColumn(
            "fit", log_beta(F.col("likes") + a, F.col("misses") + b) - log_beta(a, b)
        )
        .groupBy(*ARM_KEY, "prior_ctr", "alpha")
        .agg(
            F.sum("users").alias("users"),
            per_user(F.col("fit")).alias("log_likelihood"),
        )
        .select(*ARM_KEY, "users", "prior_ctr", "alpha", "log_likelihood")
    )


class _Histogram(NamedTuple):
    counts: np.ndarray
    users: np.ndarray

    def rise(self, func: Callable, offsets: np.ndarray) -> np.ndarray:
        """For each offset, sum func(offset + count) - func(offset) over all users."""
        offsets = offsets[:, None]
        return (func(offsets + self.counts) - func(offsets)) @ self.users


def _fit_arm_prior(bins: pd.DataFrame) -> pd.DataFrame:
    """Run a coarse-to-fine grid search over strength, optimizing the rate for each candidate."""
    bins_by_column = (
        bins[bins["tally"] == name].sort_values("value") for name in OUTCOME_COLUMNS
    )
    likes, misses, views = (
        _Histogram(*rows[["value", "users"]].to_numpy().T) for rows in bins_by_column
    )
    fit = bins[list(ARM_KEY)].head(1).assign(prior_ctr=np.nan, alpha=np.nan)
    if not (likes.counts.any() and misses.counts.any()):
        return fit.head(0)

    lower, upper = STRENGTH_RANGE
    for grid_size in _GRID_SIZES:
        strengths = np.geomspace(lower, upper, grid_size)
        rates = _optimize_rates(likes, misses, strengths)
        best_index = np.argmax(
            likes.rise(_log_gamma, strengths * rates)
            + misses.rise(_log_gamma, strengths * (1 - rates))
            - views.rise(_log_gamma, strengths)
        )
        lower = strengths[max(best_index - 1, 0)]
        upper = strengths[min(best_index + 1, grid_size - 1)]
    return fit.assign(
        prior_ctr=rates[best_index],
        alpha=np.clip(strengths[best_index], *STRENGTH_RANGE),
    )


def _optimize_rates(
    likes: _Histogram, misses: _Histogram, strengths: np.ndarray
) -> np.ndarray:
    """Find the best rate per strength by bisection on the gradient of the unimodal likelihood."""
    log_odds = np.zeros_like(strengths)
    for step in _LOG_ODDS_STEPS:
        a = strengths / (1 + np.exp(-log_odds))
        b = strengths / (1 + np.exp(log_odds))
        log_odds += step * np.sign(likes.rise(_digamma, a) - misses.rise(_digamma, b))
    return 1 / (1 + np.exp(-log_odds))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate ln(Gamma(x)) up to an additive constant, using Stirling's series at x + 4."""
    z = x + 4
    series = (z - 0.5) * np.log(z) - z + (1 / 12 - 1 / (360 * z * z)) / z
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the digamma function, the derivative of `_log_gamma`."""
    z = x + 4
    series = np.log(z) - (0.5 + (1 / 12 - 1 / (120 * z * z)) / z) / z
    return series - 1 / x - 1 / (x + 1) - 1 / (x + 2) - 1 / (x + 3)
