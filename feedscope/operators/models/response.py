"""Estimate heterogeneous treatment effects with a cross-fitted T-learner.

For each arm, a ridge regression predicts click-through rate (CTR) from user attributes and
pre-experiment activity. A user's treatment effect is the difference between the two predictions.
Spark aggregates the cross-products, so each fit only solves a system the size of the feature list.
Users are scored out of fold so that the predictions can be evaluated without leakage.

CTRs based on few views are noisy, so each user is weighted by the precision of their CTR.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.events import sum_counters
from feedscope.functions.probability import normal_two_sided
from feedscope.functions.ratios import ratio
from feedscope.operators.experiments import (
    ARM_KEY,
    EXPERIMENT_KEY,
    ROLE_COLUMNS,
    SMOOTHING_STRENGTH,
    join_experiment_arms,
    pooled_ctr,
    with_earlier_activity,
)
from feedscope.operators.joins import join_group_stats
from feedscope.operators.models.prior import fit_prior
from feedscope.operators.reshape import explode_records
from feedscope.operators.sampling import SEED, seeded_hash
from feedscope.operators.significance import (
    SIDES,
    side_value,
    welch_from_moments,
    with_p_value,
)
from feedscope.session import register_pickle_by_value
from feedscope.workspace import materialize

register_pickle_by_value(__name__)

FEATURES = (
    *("log_daily_views", "earlier_ctr", "newcomer", "returning"),
    *("age", "gender_1", "ios", "ads"),
)
FOLDS = 5
# Ages outside this range are treated as input errors and, like nulls, imputed with TYPICAL_AGE.
VALID_AGE_RANGE = (10, 100)
TYPICAL_AGE = 25
# L2 penalty, equivalent to this many extra users whose CTR is independent of every feature.
RIDGE_PENALTY = 10.0
# A predicted effect within this many standard errors of zero is "unclear".
CRITICAL_Z = 1.96

_ALL_FOLDS = -1
_TERMS = ("one", *FEATURES, "ctr")
_MODEL_SCHEMA = "experiment_id bigint, fold int, effects array<double>, covariance array<array<double>>"


def build_response_features(
    feed: DataFrame,
    experiments: DataFrame,
    lookback_days: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return the `fold`, `weight` and `FEATURES` of each unit with a non-null CTR.

    A categorical attribute that changes during the experiment is encoded as its share of the
    user's rows. All pre-experiment activity is used unless `lookback_days` limits it. That history
    provides `earlier_ctr` and distinguishes a `newcomer` from a user `returning` after inactivity.
    `log_daily_views` is the log of the user's views per day leading up to the experiment.
    """
    age = F.avg(F.when(F.col("age").between(*VALID_AGE_RANGE), F.col("age")))
    indicators = {
        "gender_1": ("gender", 1),
        "ios": ("os", "iOS"),
        "ads": ("source", "ads"),
    }
    shares = (
        F.avg(F.col(column).eqNullSafe(value).cast("int")).alias(name)
        for name, (column, value) in indicators.items()
    )
    units = (
        join_experiment_arms(feed, experiments)
        .groupBy(*ARM_KEY, *ROLE_COLUMNS, "user_id")
        .agg(
            pooled_ctr().alias("ctr"),
            *sum_counters("likes", "views"),
            F.coalesce(age, F.lit(TYPICAL_AGE)).alias("age"),
            *shares,
        )
        .where(F.col("ctr").isNotNull())
    )
    views = F.zeroifnull("earlier_views")
    derived_cols = {
        # Normalize by days since first seen, so a new user isn't mistaken for a low-activity one.
        "log_daily_views": F.zeroifnull(F.log(ratio("recent_views", "recent_days"))),
        "earlier_ctr": F.least("earlier_likes", views) / (views + SMOOTHING_STRENGTH),
        "newcomer": (views == 0).cast("double"),
        "returning": ((views > 0) & (F.zeroifnull("recent_views") == 0)).cast("double"),
        "fold": F.pmod(seeded_hash(seed, "user_id"), F.lit(FOLDS)).cast("int"),
    }
    weighted = _with_weights(materialize(units), experiments)
    features = with_earlier_activity(
        weighted, feed, experiments, lookback_days
    ).withColumns(derived_cols)
    return features.select(
        *ARM_KEY, *ROLE_COLUMNS, "user_id", "fold", "weight", "ctr", *FEATURES
    )


def estimate_feature_effects(features: DataFrame) -> DataFrame:
    """Estimate the change in treatment `effect` per unit of each `feature`, with a z-test."""
    feature_effects = explode_records(
        {
            "feature": name,
            "effect": F.col("effects")[i],
            "std_error": F.sqrt(F.abs(F.col("covariance")[i][i])),
        }
        for i, name in enumerate(FEATURES, start=1)
    )
    estimates = (
        _fit_models(features)
        .where(F.col("fold") == _ALL_FOLDS)
        .select(*EXPERIMENT_KEY, feature_effects)
    )
    return with_p_value(
        estimates, normal_two_sided(F.abs(ratio("effect", "std_error")))
    )


def predict_treatment_effects(features: DataFrame) -> DataFrame:
    """Add each unit's out-of-fold `predicted_effect` and its `std_error`.

    `response` is "gains" or "loses" if the effect is significant, otherwise "unclear". The effect
    is null if an arm has no users outside the unit's fold; its standard error is also null if an
    arm has only one.
    """
    features = materialize(features)
    inputs = F.col("inputs")
    effect = _dot(F.col("effects"), inputs)
    variance = _dot(F.transform("covariance", lambda row: _dot(row, inputs)), inputs)
    z_score = ratio("predicted_effect", "std_error")
    response = F.when(z_score > CRITICAL_Z, "gains").when(
        z_score < -CRITICAL_Z, "loses"
    )
    return (
        join_group_stats(features, _fit_models(features), [*EXPERIMENT_KEY, "fold"])
        .withColumn("inputs", F.array(F.lit(1.0), *FEATURES))
        .withColumns({"predicted_effect": effect, "std_error": F.sqrt(F.abs(variance))})
        .withColumn("response", response.otherwise("unclear"))
        .drop("inputs", "effects", "covariance")
    )


def summarize_response_groups(predictions: DataFrame) -> DataFrame:
    """Return feature means and observed outcomes for each predicted response group.

    `observed_effect` is treatment minus control within the group. If the model is predictive,
    this effect has the predicted sign and is significant under Welch's t-test.
    """
    by = [*EXPERIMENT_KEY, "response"]
    group_stats = predictions.groupBy(*by).agg(
        *(moment for side in SIDES for moment in _weighted_moments(side)),
        *(F.avg(name).alias(name) for name in ("predicted_effect", *FEATURES)),
    )
    return welch_from_moments(group_stats).select(
        *by,
        "n_control",
        "n_treatment",
        "mean_control",
        "mean_treatment",
        "predicted_effect",
        (F.col("mean_treatment") - F.col("mean_control")).alias("observed_effect"),
        "p_value",
        "rejected",
        *FEATURES,
    )


def _with_weights(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Add a precision `weight` for each unit's CTR.

    When a user's view count equals the strength of the control arm's prior, sampling noise and
    between-user variation contribute equally to the variance of the CTR.
    """
    controls = experiments.select(
        *EXPERIMENT_KEY, F.col("control_group").alias("exp_group")
    )
    strength = F.coalesce("alpha", F.lit(SMOOTHING_STRENGTH)).alias("strength")
    strengths = controls.join(fit_prior(units), list(ARM_KEY), "left").select(
        *EXPERIMENT_KEY, strength
    )
    weight = ratio("views", F.col("views") + F.col("strength"))
    return join_group_stats(units, strengths, EXPERIMENT_KEY).withColumn(
        "weight", weight
    )


def _weighted_moments(side: str) -> list[Column]:
    """Return a side's sample size, weighted mean CTR, and that mean's variance times the size."""
    weight = side_value(side, "weight")
    ctr = F.col("ctr")
    n, total_weight = F.count(weight), F.sum(weight)
    mean = ratio(F.sum(weight * ctr), total_weight)
    sums = [F.sum(weight * weight * term) for term in (F.lit(1), ctr, ctr * ctr)]
    sum_of_squares = F.abs(sums[2] - 2 * mean * sums[1] + mean * mean * sums[0])
    variance = ratio(sum_of_squares * n * n, total_weight * total_weight * (n - 1))
    return [
        n.alias(f"n_{side}"),
        mean.alias(f"mean_{side}"),
        variance.alias(f"var_{side}"),
    ]


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _fit_models(features: DataFrame) -> DataFrame:
    """For each experiment, fit one model per held-out fold and one on all folds."""
    index_pairs = zip(*np.triu_indices(len(_TERMS)))
    terms = [F.col(name) for name in _TERMS]
    products = F.array(
        *(F.sum(F.col("weight") * terms[i] * terms[j]) for i, j in index_pairs)
    )
    sums = (
        features.withColumn("one", F.lit(1.0))
        .groupBy(*EXPERIMENT_KEY, *ROLE_COLUMNS, "fold")
        .agg(F.count("*").alias("users"), products.alias("products"))
    )
    return sums.groupBy(*EXPERIMENT_KEY).applyInPandas(_fit_experiment, _MODEL_SCHEMA)


def _fit_experiment(sums: pd.DataFrame) -> pd.DataFrame:
    """Fit an experiment's models from sufficient statistics, at most one row per arm and fold."""
    arms = [sums[sums[role]].sort_values("fold") for role in ROLE_COLUMNS]
    models = []
    for fold in (_ALL_FOLDS, *range(FOLDS)):
        training_sets = [arm[arm["fold"] != fold] for arm in arms]
        effects = covariance = None
        if not any(arm.empty for arm in training_sets):
            (control_coef, control_cov), (treatment_coef, treatment_cov) = map(
                _fit_ridge, training_sets
            )
            effects = treatment_coef - control_coef
            effect_cov = control_cov + treatment_cov
            covariance = effect_cov.tolist() if np.isfinite(effect_cov).all() else None
        models.append((sums["experiment_id"].iloc[0], fold, effects, covariance))
    return pd.DataFrame(
        models, columns=["experiment_id", "fold", "effects", "covariance"]
    )


def _fit_ridge(sums: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return ridge coefficients and covariance from upper-triangular weighted cross-products."""
    moments = np.zeros((len(_TERMS), len(_TERMS)))
    moments[np.triu_indices(len(_TERMS))] = sum(sums["products"])
    moments += np.triu(moments, 1).T
    n = sums["users"].sum()
    total_weight = moments[0, 0]
    gram = moments[:-1, :-1]
    xty = moments[:-1, -1]

    # Scale each coefficient's penalty by its feature's variance. Constant features are excluded.
    feature_var = np.diag(gram) / total_weight - (gram[0] / total_weight) ** 2
    active_indices = [0, *np.flatnonzero(feature_var > 1e-9)]
    active_block = np.ix_(active_indices, active_indices)
    inverse = np.zeros_like(gram)
    inverse[active_block] = np.linalg.inv(
        (gram + RIDGE_PENALTY * total_weight / n * np.diag(feature_var))[active_block]
    )
    coefficients = inverse @ xty

    rss = moments[-1, -1] - 2 * coefficients @ xty + coefficients @ gram @ coefficients
    residual_var = max(rss, 0) / (n - np.trace(inverse @ gram)) if n > 1 else np.nan
    return coefficients, residual_var * inverse @ gram @ inverse
