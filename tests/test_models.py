"""Test fitted models against exhaustive searches, synthetic effects and held-out data."""

from __future__ import annotations

import math
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedscope.operators.experiments import Experiment, create_experiment_table
from feedscope.operators.filters import filter_date_range
from feedscope.operators.forecast import forecast_slots
from feedscope.operators.models import mixture, prior, response
from feedscope.queries import alerts, dataset, distributions
from feedscope.queries.alerts_sql import SLOTS_CTE
from feedscope.workspace import materialize
from tests.checks import (
    assert_rows,
    index_by_arm,
    query_user_metrics,
    collect_sorted_rows,
    run_sql,
)
from tests.tables import make_event, july, make_logs, make_units_df, parse_utc

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sf0.001", "sf0.01", "tricky", "empty"]
)

log_gamma = np.vectorize(math.lgamma)


def get_usable_arms(data_dir: str) -> dict[tuple, pd.DataFrame]:
    units = query_user_metrics(data_dir).query("views > 0 and likes <= views")
    arms = units.groupby(["experiment_id", "exp_group"])
    return {
        key: users for key, users in arms if 0 < users.likes.sum() < users.views.sum()
    }


def beta_binomial_log_likelihood(
    users: pd.DataFrame, rate: np.ndarray, alpha: float
) -> np.ndarray:
    def sum_log_rising_factorials(counts: pd.Series, start: np.ndarray) -> np.ndarray:
        values, frequencies = np.unique(counts, return_counts=True)
        return (
            log_gamma(start[:, None] + values) - log_gamma(start[:, None])
        ) @ frequencies

    success_term = sum_log_rising_factorials(users.likes, alpha * rate)
    failure_term = sum_log_rising_factorials(
        users.views - users.likes, alpha * (1 - rate)
    )
    return (
        success_term
        + failure_term
        - sum_log_rising_factorials(users.views, np.array([alpha]))
    ) / len(users)


def mixture_log_terms(
    users: pd.DataFrame, ctr_low, ctr_high, share_high
) -> list[np.ndarray]:
    successes = users.likes.to_numpy()
    failures = (users.views - users.likes).to_numpy()
    return [
        np.log(weight) + successes * np.log(rate) + failures * np.log1p(-rate)
        for weight, rate in ((1 - share_high, ctr_low), (share_high, ctr_high))
    ]


def max_mixture_log_likelihood(users: pd.DataFrame) -> float:
    """Return the best mean log-likelihood from per-user EM, initialized at each pair of 12 rates."""
    initial_rates = [
        0.001,
        0.03,
        0.08,
        0.12,
        0.16,
        0.2,
        0.25,
        0.3,
        0.4,
        0.55,
        0.75,
        0.999,
    ]
    ctr_low, ctr_high = np.array(list(combinations(initial_rates, 2))).T[:, :, None]
    share_high = np.full_like(ctr_low, 0.5)
    likes = users[["likes"]].to_numpy()
    views = users[["views"]].to_numpy()
    for _ in range(200):
        log_joint_low, log_joint_high = mixture_log_terms(
            users, ctr_low, ctr_high, share_high
        )
        log_likelihoods = np.logaddexp(log_joint_low, log_joint_high)
        posterior_high = np.clip(
            np.exp(log_joint_high - log_likelihoods), 1e-15, 1 - 1e-15
        )
        weights = np.array([1 - posterior_high, posterior_high])
        ctr_low, ctr_high = np.clip(
            weights @ likes / (weights @ views), 1e-12, 1 - 1e-12
        )
        share_high = posterior_high.mean(axis=1, keepdims=True)
    return log_likelihoods.mean(axis=1).max()


@parametrize_datasets
def test_prior_likelihood_is_no_worse_than_grid_search(spark, data_dirs, tables):
    arms = get_usable_arms(data_dirs[tables])
    fits = index_by_arm(distributions.ctr_prior_fit(spark, data_dirs[tables]))

    assert fits.keys() == arms.keys()
    for key, users in arms.items():
        fit = fits[key]
        assert fit.users == len(users) and 0.1 <= fit.alpha <= 10_000
        (fitted_loglik,) = beta_binomial_log_likelihood(
            users, np.array([fit.prior_ctr]), fit.alpha
        )
        assert fit.log_likelihood == pytest.approx(fitted_loglik, abs=1e-8)
        rates = np.append(
            np.linspace(0.01, 0.99, 50), fit.prior_ctr * np.linspace(0.97, 1.03, 13)
        )
        for alpha in np.geomspace(0.1, 10_000, 41):
            assert (
                beta_binomial_log_likelihood(users, rates, alpha).max()
                < fitted_loglik + 1e-6
            )


def test_prior_recovers_true_parameters_from_heavy_users(spark):
    rng = np.random.default_rng(5)
    views = rng.integers(1, 100_000, 20_000)
    likes = rng.binomial(views, rng.beta(0.2 * 30, 0.8 * 30, len(views)))
    (fit,) = prior.fit_prior(make_units_df(spark, zip(likes, views), [])).collect()
    assert (fit.prior_ctr, fit.alpha) == pytest.approx((0.2, 30), rel=0.03)


@pytest.mark.parametrize("strength", [30, 9_000])
def test_prior_is_local_optimum_for_heavy_users(spark, strength):
    rng = np.random.default_rng(8)
    users = pd.DataFrame({"views": rng.integers(1_000_000, 1_003_000, 40)})
    users["likes"] = rng.binomial(
        users.views, rng.beta(0.2 * strength, 0.8 * strength, 40)
    )
    (fit,) = prior.fit_prior(
        make_units_df(spark, zip(users.likes, users.views), [])
    ).collect()

    rates = fit.prior_ctr * np.linspace(0.99, 1.01, 81)
    for alpha in np.minimum(fit.alpha * np.geomspace(0.5, 2, 21), 10_000):
        assert (
            beta_binomial_log_likelihood(users, rates, alpha).max()
            < fit.log_likelihood + 1e-6
        )


@parametrize_datasets
def test_mixture_likelihood_is_no_worse_than_multistart_em(spark, data_dirs, tables):
    arms = get_usable_arms(data_dirs[tables])
    fits = index_by_arm(distributions.ctr_mixture_fit(spark, data_dirs[tables]))

    assert fits.keys() == arms.keys()
    for key, users in arms.items():
        fit = fits[key]
        pooled_ctr = users.likes.sum() / users.views.sum()
        assert fit.users == len(users) and 0 <= fit.ctr_low <= fit.ctr_high <= 1
        fitted_loglik = np.logaddexp(
            *mixture_log_terms(users, fit.ctr_low, fit.ctr_high, fit.share_high)
        ).mean()
        single_loglik = np.logaddexp(
            *mixture_log_terms(users, pooled_ctr, pooled_ctr, 0.5)
        ).mean()
        assert (fit.log_likelihood, fit.single_log_likelihood) == pytest.approx(
            (fitted_loglik, single_loglik)
        )
        assert fitted_loglik > max_mixture_log_likelihood(users) - 0.001


@pytest.mark.parametrize(
    ("low", "high", "share"), [(0.1995, 0.2010, 0.5), (0.2, 0.2001, 0.1)]
)
def test_mixture_separates_close_components_for_heavy_users(spark, low, high, share):
    views = round(2.25 / (high - low) ** 2)
    rates = np.where(np.arange(20) < 20 * share, high, low)
    users = pd.DataFrame({"likes": np.round(rates * views), "views": views})
    (fit,) = mixture.fit_mixture(make_units_df(spark, users.to_numpy(), [])).collect()
    true_loglik = np.logaddexp(*mixture_log_terms(users, low, high, share)).mean()
    assert fit.log_likelihood > true_loglik - 0.005
    assert fit.share_high == pytest.approx(share, abs=0.01)


def test_mixture_is_refined_when_grid_is_too_coarse(spark):
    rng = np.random.default_rng(6)
    users = pd.DataFrame({"views": rng.integers(500_000, 1_000_000, 400)})
    users["likes"] = rng.binomial(users.views, rng.normal(0.2, 0.003, len(users)))
    units_df = make_units_df(spark, zip(users.likes, users.views), [])
    (fit,) = mixture.fit_mixture(units_df).collect()

    rates = (users.likes / users.views).to_numpy()
    for threshold in np.quantile(rates, np.linspace(0.3, 0.7, 41)):
        ctr_low, ctr_high = users.groupby(rates > threshold).sum().eval("likes / views")
        split_loglik = np.logaddexp(
            *mixture_log_terms(users, ctr_low, ctr_high, (rates > threshold).mean())
        ).mean()
        assert fit.log_likelihood > split_loglik - 0.005


def make_features_df(spark, events: list[dict]):
    experiments_df = create_experiment_table(
        spark, [Experiment(july(13), july(19), 0, 1)]
    )
    return response.build_response_features(
        make_logs(spark, events).feed, experiments_df
    )


@pytest.fixture(scope="module")
def planted_features(spark):
    """Build features with a synthetic treatment effect on CTR: +0.1 on iOS and -0.1 elsewhere."""
    rng, events = np.random.default_rng(7), []
    for user_id in range(3000):
        group, is_ios, gender = map(int, rng.integers(2, size=3))
        attributes = {
            "exp_group": group,
            "os": "iOS" if is_ios else None,
            "gender": gender,
        }
        attributes["age"] = [None, 999, 20, 45][user_id % 4]
        rate = 0.3 + group * (0.1 if is_ios else -0.1)
        events += [make_event(user_id, "2022-07-14", **attributes)] * 10
        events += [
            make_event(user_id, "2022-07-14", "like", **attributes)
        ] * rng.binomial(10, rate)
        events += [make_event(user_id, "2022-07-10", **attributes)] * (user_id % 3)
    return materialize(make_features_df(spark, events))


def test_response_model_recovers_heterogeneous_effects(planted_features):
    groups_df = response.summarize_response_groups(
        response.predict_treatment_effects(planted_features)
    )
    positive_group, negative_group = groups_df.orderBy("response").collect()
    assert (positive_group.ios, negative_group.ios) == (1, 0)
    for group, effect in ((positive_group, 0.1), (negative_group, -0.1)):
        assert group.rejected
        assert group.predicted_effect == pytest.approx(effect, abs=0.02)
        assert group.observed_effect == pytest.approx(effect, abs=0.02)


def test_only_true_effect_modifier_is_significant(planted_features):
    factors_df = response.estimate_feature_effects(planted_features)
    (significant_factor,) = factors_df.where("p_value < 0.001").collect()
    assert (significant_factor.feature, significant_factor.effect) == (
        "ios",
        pytest.approx(0.2, abs=0.03),
    )


def test_response_scores_have_no_target_leakage(planted_features):
    in_fold = F.col("fold") == 2
    perturbed_df = planted_features.withColumn(
        "ctr", F.when(in_fold, 9.0).otherwise(F.col("ctr"))
    )
    score_dfs = (
        response.predict_treatment_effects(df).where(in_fold)
        for df in (planted_features, perturbed_df)
    )
    before, after = (
        dict(df.select("user_id", "predicted_effect").collect()) for df in score_dfs
    )
    assert before and after == pytest.approx(before)


def test_response_model_segments_users_in_ranking_experiment(spark, data_dirs):
    result_df = distributions.treatment_response_model(spark, data_dirs["sf0.1"])
    positive_group, negative_group, unclear_group = (
        result_df.where("experiment_id = 102").orderBy("response").collect()
    )
    assert (
        positive_group.rejected
        and negative_group.rejected
        and not unclear_group.rejected
    )
    assert positive_group.observed_effect > 0 > negative_group.observed_effect


@pytest.mark.parametrize("tables", ["tricky", "empty"])
def test_response_model_retains_all_users_with_ctr(spark, data_dirs, tables):
    scores = distributions.treatment_response_scores(
        spark, data_dirs[tables]
    ).toPandas()
    factors = distributions.treatment_response_factors(
        spark, data_dirs[tables]
    ).toPandas()
    users_with_ctr = query_user_metrics(data_dirs[tables]).dropna()
    assert len(scores) == len(users_with_ctr)
    assert scores.query("experiment_id <= 2").predicted_effect.notna().all()
    assert len(factors) == users_with_ctr.experiment_id.nunique() * len(
        response.FEATURES
    )


@pytest.mark.parametrize(("treated", "with_effect"), [(9, 59), (0, 0)])
def test_response_scores_retain_all_users_when_arm_is_small(
    spark, treated, with_effect
):
    events = [
        make_event(user_id, "2022-07-14", action, exp_group=int(user_id < treated))
        for user_id in range(50 + treated)
        for action in ["view", "view", "like"][: 1 + user_id % 3]
    ]
    scores = response.predict_treatment_effects(
        make_features_df(spark, events)
    ).toPandas()
    assert (len(scores), scores.predicted_effect.count()) == (50 + treated, with_effect)
    assert set(scores[scores.predicted_effect.isna()].response) <= {"unclear"}


def test_response_model_uses_full_activity_history(spark):
    """The treatment effect is +0.1 for users last seen 1-4 months ago and -0.1 for new users."""
    rng, events = np.random.default_rng(9), []
    for user_id in range(2000):
        group, is_returning = user_id % 2, user_id % 4 < 2
        likes = rng.binomial(10, 0.3 + group * (0.1 if is_returning else -0.1))
        actions = ["view"] * 10 + ["like"] * likes
        events += [
            make_event(user_id, "2022-07-14", action, exp_group=group)
            for action in actions
        ]
        events += [
            make_event(user_id, parse_utc("2022-06-13") - timedelta(user_id % 90))
        ] * is_returning
    groups_df = response.summarize_response_groups(
        response.predict_treatment_effects(make_features_df(spark, events))
    )
    assert_rows(groups_df.select("response", "newcomer"), [("gains", 0), ("loses", 1)])


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1", "tricky", "empty"])
def test_forecast_error_is_comparable_to_weekly_mean_on_held_out_day(
    spark, data_dirs, tables
):
    timestamps = pd.date_range("2022-07-19", periods=8 * 96, freq="15min")
    slots = (
        run_sql(f"WITH {SLOTS_CTE} FROM slots", data_dirs[tables])
        .to_pandas()
        .set_index("ts")
    )
    result = (
        alerts.slot_forecast(spark, data_dirs[tables])
        .toArrow()
        .to_pandas()
        .sort_values("ts")
    )

    assert len(result) == 960 and (result.forecast >= 0).all()
    for metric, rows in result.groupby("metric"):
        *previous_week, actual = (
            slots[metric].reindex(timestamps, fill_value=0).to_numpy().reshape(8, 96)
        )
        assert list(rows.ts.dt.tz_localize(None)) == list(timestamps[-96:])
        assert list(rows.actual) == list(actual)
        baseline_error = np.abs(np.mean(previous_week, axis=0) - actual).sum()
        assert np.abs(rows.forecast - actual).sum() <= 1.25 * baseline_error + 5


def test_forecast_ignores_target_day_data(spark, data_dirs):
    logs = dataset.logs(spark, data_dirs["sf0.01"])
    prior_logs = [
        filter_date_range(log_df, None, july(25)).repartition(3) for log_df in logs
    ]
    with_day_df, without_day_df = (
        forecast_slots(*inputs, july(26)).drop("actual")
        for inputs in (logs, prior_logs)
    )
    assert collect_sorted_rows(with_day_df) == collect_sorted_rows(without_day_df)


@pytest.mark.parametrize(
    "peak",
    [
        pytest.param(lambda day: (9 if day < 19 else 15, 100), id="moved peak"),
        pytest.param(
            lambda day: (9 + day % 2, 20 if day < 22 else 200), id="level shift"
        ),
        pytest.param(
            lambda day: (3, 5000) if day == 15 else (9, 100), id="one old surge"
        ),
    ],
)
def test_forecast_error_is_comparable_to_weekly_mean_on_irregular_traffic(spark, peak):
    views = np.zeros((27, 96))
    events = []
    for day in range(1, 27):
        hour, count = peak(day)
        views[day, 4 * hour] = count
        events += [make_event(1, f"{july(day)} {hour:02}:00")] * count
    forecast_df = forecast_slots(*make_logs(spark, events), july(26)).where(
        "metric = 'views'"
    )
    error = forecast_df.agg(F.sum(F.abs(F.col("forecast") - F.col("actual")))).first()[
        0
    ]
    assert error <= 1.25 * np.abs(views[19:26].mean(axis=0) - views[26]).sum() + 5


def test_forecast_preserves_sharp_daily_peak(spark):
    events = [
        make_event(1, parse_utc("2022-07-01 09:00") + timedelta(day))
        for day in range(20)
    ] * 30
    forecast_df = forecast_slots(*make_logs(spark, events), july(21)).where(
        "metric = 'views'"
    )
    peaks = collect_sorted_rows(
        forecast_df.where("forecast > 0").select("ts", "forecast")
    )
    assert peaks == collect_sorted_rows([(parse_utc("2022-07-21 09:00"), 30.0)])
