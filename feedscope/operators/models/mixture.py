"""Two-component binomial mixture model for detecting low- and high-CTR users within an arm."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.ratios import ratio
from feedscope.operators.experiments import ARM_KEY
from feedscope.operators.joins import join_group_stats
from feedscope.operators.models.outcomes import (
    OUTCOME_COLUMNS,
    count_outcomes,
    per_user,
)
from feedscope.operators.reshape import repartition_across_cores, union_by_name
from feedscope.session import register_pickle_by_value
from feedscope.workspace import materialize

register_pickle_by_value(__name__)

# A fit has converged once an EM step would improve the mean log-likelihood by less than this.
TOLERANCE = 1e-5

# Parameters are clipped this far from 0 and 1 to keep their logarithms finite.
_EPSILON = 1e-12
# The search grid only bins together users with statistically indistinguishable rates, at any
# view count. Its size grows at most with the cube root of an arm's views.
_CELLS_PER_STANDARD_ERROR = 16
_VIEW_CELLS_PER_DOUBLING = 4
# Each stage is (EM iterations to run on all remaining candidates, best candidates to keep).
_SEARCH_SCHEDULE = ((15, 8), (60, 2), (400, 1))

_PARAMETERS = ("ctr_low", "ctr_high", "share_high")
_FIT_SCHEMA = "experiment_id bigint, exp_group int, ctr_low double, ctr_high double, share_high double"


def fit_mixture(units: DataFrame) -> DataFrame:
    """Fit each arm's two rates and mixing weight, with a single-rate log-likelihood for comparison.

    Multi-start expectation maximisation (EM) runs on a grid of rates and view counts. Its best
    fit is compared with a threshold split of the exact rates, and the better one is refined by EM
    over all users until convergence. Arms with a CTR of 0 or 1 are omitted.
    """
    outcomes = count_outcomes(units)
    fits = union_by_name(
        _fit_on_grid(outcomes), _split_at_pooled_rate(outcomes)
    ).distinct()
    log_likelihood = F.col("log_likelihood")
    gain = F.col("gain")
    while True:
        candidates = _run_em_step(outcomes, fits)
        best_candidate = F.max(
            F.struct((log_likelihood + gain).alias("prospect"), *candidates.columns)
        ).alias("best")
        best_fits = materialize(
            candidates.groupBy(*ARM_KEY).agg(best_candidate).select("best.*")
        )
        if best_fits.where(
            gain > TOLERANCE + _EPSILON * F.abs(log_likelihood)
        ).isEmpty():
            break
        fits = best_fits.select(*ARM_KEY, "next.*")

    low_rate, high_rate, share_high = map(F.col, _PARAMETERS)
    return best_fits.select(
        *ARM_KEY,
        "users",
        F.least(low_rate, high_rate).alias("ctr_low"),
        F.greatest(low_rate, high_rate).alias("ctr_high"),
        F.when(low_rate <= high_rate, share_high)
        .otherwise(1 - share_high)
        .alias("share_high"),
        "log_likelihood",
        "single_log_likelihood",
    )


def _fit_on_grid(outcomes: DataFrame) -> DataFrame:
    """Bin outcomes by view count and rate, and return each arm's best fit on that grid."""
    view_cell = F.ceil(_VIEW_CELLS_PER_DOUBLING * F.log2("views"))
    # Variance-stabilizing arcsine transform: the standard error is 1 regardless of the rate.
    binned_views = F.pow(2, view_cell / _VIEW_CELLS_PER_DOUBLING)
    scaled_rate = 2 * F.sqrt(binned_views) * F.asin(F.sqrt(ratio("likes", "views")))
    cells = outcomes.groupBy(
        *ARM_KEY,
        view_cell.alias("view_cell"),
        F.floor(_CELLS_PER_STANDARD_ERROR * scaled_rate).alias("rate_cell"),
    ).agg(
        F.sum("users").alias("users"),
        *(per_user(F.col(name)).alias(name) for name in OUTCOME_COLUMNS),
    )
    return (
        repartition_across_cores(cells, *ARM_KEY)
        .groupBy(*ARM_KEY)
        .applyInPandas(_fit_arm_mixture, _FIT_SCHEMA)
    )


def _split_at_pooled_rate(outcomes: DataFrame) -> DataFrame:
    """Fit by assigning users above their arm's pooled CTR to the high component, if there are any."""
    likes, views = F.col("likes"), F.col("views")
    pooled_rates = outcomes.groupBy(*ARM_KEY).agg(
        (per_user(likes) / per_user(views)).alias("pooled")
    )
    is_high = (likes / views > F.col("pooled")).cast("int")
    rates = [
        ratio(per_user(mask * likes), per_user(mask * views))
        for mask in (1 - is_high, is_high)
    ]
    rate_columns = (
        _clip_probability(rate).alias(name) for name, rate in zip(_PARAMETERS, rates)
    )
    by_arm = join_group_stats(outcomes, pooled_rates, ARM_KEY).groupBy(*ARM_KEY)
    fits = by_arm.agg(*rate_columns, per_user(is_high).alias("share_high"))
    return fits.where("0 < share_high AND share_high < 1")


def _clip_probability(probability: Column) -> Column:
    return F.least(F.greatest(probability, F.lit(_EPSILON)), F.lit(1 - _EPSILON))


def _log_likelihood(successes: Column, failures: Column, rate: Column) -> Column:
    return successes * F.log(rate) + failures * F.log1p(-rate)


def _with_memberships(outcomes: DataFrame, fits: DataFrame) -> DataFrame:
    """Add each outcome's log-likelihood `fit` and posterior probabilities `low` and `high`."""
    likes, misses = F.col("likes"), F.col("misses")
    log_joint_low = F.log1p(-F.col("share_high")) + _log_likelihood(
        likes, misses, F.col("ctr_low")
    )
    log_joint_high = F.log("share_high") + _log_likelihood(
        likes, misses, F.col("ctr_high")
    )
    log_marginal = F.greatest(log_joint_low, log_joint_high) + F.log1p(
        F.exp(-F.abs(log_joint_low - log_joint_high))
    )
    return (
        join_group_stats(outcomes, fits, ARM_KEY)
        .withColumn("fit", log_marginal)
        .withColumns(
            {
                "low": F.exp(log_joint_low - F.col("fit")),
                "high": F.exp(log_joint_high - F.col("fit")),
            }
        )
    )


def _run_em_step(outcomes: DataFrame, fits: DataFrame) -> DataFrame:
    """Score `fits` on all users; add the `next` parameters and a lower bound on their `gain`."""
    likes, misses, posterior_low, posterior_high = map(
        F.col, ("likes", "misses", "low", "high")
    )
    # The M-step estimates each parameter from its expected (successes, failures).
    expected_counts = {
        "ctr_low": (posterior_low * likes, posterior_low * misses),
        "ctr_high": (posterior_high * likes, posterior_high * misses),
        "share_high": (posterior_high, posterior_low),
    }
    updates, gain = [], F.lit(0.0)
    for name, counts in expected_counts.items():
        successes, failures = map(per_user, counts)
        update = _clip_probability(
            F.coalesce(ratio(successes, successes + failures), F.col(name))
        )
        updates.append(update.alias(name))
        gain += _log_likelihood(successes, failures, update) - _log_likelihood(
            successes, failures, F.col(name)
        )

    pooled_rate = per_user(likes) / per_user(F.col("views"))
    by_fit = _with_memberships(outcomes, fits).groupBy(*ARM_KEY, *_PARAMETERS)
    return by_fit.agg(
        F.sum("users").alias("users"),
        per_user(F.col("fit")).alias("log_likelihood"),
        _log_likelihood(per_user(likes), per_user(misses), pooled_rate).alias(
            "single_log_likelihood"
        ),
        F.struct(*updates).alias("next"),
        gain.alias("gain"),
    )


def _fit_arm_mixture(cells: pd.DataFrame) -> pd.DataFrame:
    """Run multi-start EM on one arm's grid; arrays have one row per candidate."""
    sorted_cells = cells.sort_values(["view_cell", "rate_cell"])
    users, likes, misses, views = sorted_cells[["users", *OUTCOME_COLUMNS]].to_numpy().T
    fit = cells[list(ARM_KEY)].head(1).assign(**dict.fromkeys(_PARAMETERS, np.nan))
    if not (likes.any() and misses.any()):
        return fit.head(0)

    def divide_and_clip(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.clip(
            numerator / np.maximum(denominator, 1e-300), _EPSILON, 1 - _EPSILON
        )[:, None]

    posterior_high = _starts(likes / views, users, views)
    for num_iterations, num_to_keep in _SEARCH_SCHEDULE:
        for _ in range(num_iterations):
            low_users = (1 - posterior_high) * users
            high_users = posterior_high * users
            low_rate = divide_and_clip(low_users @ likes, low_users @ views)
            high_rate = divide_and_clip(high_users @ likes, high_users @ views)
            share_high = divide_and_clip(high_users.sum(axis=1), users.sum())
            log_joint_low = (
                np.log1p(-share_high)
                + likes * np.log(low_rate)
                + misses * np.log1p(-low_rate)
            )
            log_joint_high = (
                np.log(share_high)
                + likes * np.log(high_rate)
                + misses * np.log1p(-high_rate)
            )
            log_marginal = np.logaddexp(log_joint_low, log_joint_high)
            posterior_high = np.exp(log_joint_high - log_marginal)
        best_indices = np.argsort(-(log_marginal @ users), kind="stable")[:num_to_keep]
        posterior_high = posterior_high[best_indices]
    best_parameters = (
        parameter[best_indices[0], 0] for parameter in (low_rate, high_rate, share_high)
    )
    return fit.assign(**dict(zip(_PARAMETERS, best_parameters)))


def _starts(rates: np.ndarray, users: np.ndarray, views: np.ndarray) -> np.ndarray:
    """Build initial assignments, each placing rates above a threshold in the high component.

    Thresholds are evenly spaced rates plus user- and view-weighted quantiles. The view-weighted
    ones bracket any very heavy user, whose assignment determines much of the likelihood.
    """
    levels = np.linspace(0, 1, 17)
    user_quantiles, view_quantiles = (
        np.quantile(rates, levels, weights=weights, method="inverted_cdf")
        for weights in (users, users * views)
    )
    thresholds = np.concatenate(
        [levels, user_quantiles, view_quantiles, np.nextafter(view_quantiles, 0)]
    )
    return np.unique(rates > thresholds[:, None], axis=0).astype(float)
