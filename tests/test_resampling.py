"""Test sampling and bootstrapping against theoretical results and in-memory resampling."""

from __future__ import annotations

from collections import Counter
from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedscope.operators import bootstrap, comparisons, sampling
from feedscope.queries import resampling
from feedscope.queries.dataset import AA_WEEK, AB_WEEK
from tests.checks import (
    assert_rows,
    index_by_arm,
    query_user_metrics,
    collect_sorted_rows,
    query_weekly_user_metrics,
)
from tests.tables import make_units_df

parametrize_datasets = pytest.mark.parametrize("tables", ["sf0.1", "tricky"])


def get_aa_ctrs(data_dir: str) -> list[np.ndarray]:
    return [
        np.sort(query_weekly_user_metrics(data_dir, AA_WEEK, group).ctr.dropna())
        for group in (2, 3)
    ]


def aa_sample_size(arms: list[np.ndarray]) -> int:
    min_arm_size = min(map(len, arms))
    return 500 if min_arm_size >= 500 else min_arm_size // 2


def brute_force_pvalues(arms: list[np.ndarray], replicates: int = 20_000) -> np.ndarray:
    """Draw samples one at a time and compute Welch p-values by numerically integrating the t tail."""
    rng = np.random.default_rng(1)
    sample_size = aa_sample_size(arms)
    a, b = (
        np.array(
            [rng.choice(arm, sample_size, replace=False) for _ in range(replicates)]
        )
        for arm in arms
    )
    sq_error_a = a.var(axis=1, ddof=1) / sample_size
    sq_error_b = b.var(axis=1, ddof=1) / sample_size
    t = (a.mean(axis=1) - b.mean(axis=1)) / np.sqrt(sq_error_a + sq_error_b)
    dof = (
        (sample_size - 1)
        * (sq_error_a + sq_error_b) ** 2
        / (sq_error_a**2 + sq_error_b**2)
    )
    angles = (np.arange(400)[:, None] + 0.5) / 400 * np.pi / 2
    return ((1 + t**2 / (dof * np.sin(angles) ** 2)) ** (-dof / 2)).mean(axis=0)


@parametrize_datasets
def test_aa_replicate_moments_match_sampling_without_replacement(
    spark, data_dirs, tables
):
    arms = get_aa_ctrs(data_dirs[tables])
    sample_size = aa_sample_size(arms)
    result = resampling.aa_pvalues(spark, data_dirs[tables]).toPandas()

    assert sorted(result.rep) == list(range(1, 10_001))
    assert set(result.sample_size) == {sample_size}
    for rates, suffix in zip(arms, "ab"):
        std_error = np.sqrt(rates.var(ddof=1) * (1 / sample_size - 1 / len(rates)))
        assert result[f"mean_{suffix}"].mean() == pytest.approx(
            rates.mean(), abs=0.05 * std_error
        )
        assert result[f"mean_{suffix}"].std() == pytest.approx(std_error, rel=0.05)
        assert result[f"var_{suffix}"].mean() == pytest.approx(
            rates.var(ddof=1), rel=0.03
        )
    t = (result.mean_a - result.mean_b) / np.sqrt(
        (result.var_a + result.var_b) / sample_size
    )
    np.testing.assert_allclose(result.t, t, atol=1e-9)


@parametrize_datasets
def test_aa_analyses_match_brute_force(spark, data_dirs, tables):
    arms = get_aa_ctrs(data_dirs[tables])
    pvalues = brute_force_pvalues(arms)

    (split_check,) = resampling.aa_split_check(spark, data_dirs[tables]).collect()
    expected_stats = (*map(len, arms), *map(np.mean, arms), aa_sample_size(arms))
    assert split_check[:5] == pytest.approx(expected_stats)
    assert split_check.rejection_rate == pytest.approx(
        (pvalues < 0.05).mean(), abs=0.015
    )

    levels = collect_sorted_rows(
        resampling.aa_pvalue_uniformity(spark, data_dirs[tables])
    )
    assert [level for level, _, _ in levels] == list(range(1, 101))
    for level, _, rejection_rate in levels:
        assert rejection_rate == pytest.approx(
            (pvalues < level / 100).mean(), abs=0.025
        )


def test_aa_full_arm_sample_includes_each_user_once(spark):
    units_df = make_units_df(spark, [(0, 1), (1, 2), (1, 1), (5, 0)], [(1, 4)] * 3)
    result_df = sampling.aa_pvalues(units_df, replicates=20, size=3)
    moments_df = result_df.select(
        "mean_control", "var_control", "mean_treatment", "var_treatment"
    )
    assert_rows(moments_df, [(0.5, 0.25, 0.25, 0.0)] * 20)


@pytest.mark.parametrize("pages", [1, 7])
def test_aa_replicates_are_independent_of_page_count(spark, monkeypatch, pages):
    pairs = [(user_id % 3 and user_id % 11, 12) for user_id in range(100)]
    units_df = make_units_df(spark, pairs, pairs[:45])
    one_user_per_page = collect_sorted_rows(
        sampling.aa_pvalues(units_df, replicates=30, size=40)
    )
    monkeypatch.setattr(sampling, "PAGES", pages)
    assert_rows(
        sampling.aa_pvalues(units_df, replicates=30, size=40), one_user_per_page
    )


def test_aa_false_positive_rate_is_five_percent_for_unbiased_split(spark):
    rng = np.random.default_rng(2)
    arms = ([(likes, 40) for likes in rng.binomial(40, 0.2, 10_000)] for _ in range(2))
    result_df = sampling.aa_pvalues(
        make_units_df(spark, *arms), replicates=4000, size=100
    )
    assert result_df.where("rejected").count() / 4000 == pytest.approx(0.05, abs=0.015)


@parametrize_datasets
def test_subsample_is_representative_of_each_arm(spark, data_dirs, tables):
    arm_key_cols = ["experiment_id", "exp_group"]
    arms = query_user_metrics(data_dirs[tables]).dropna().groupby(arm_key_cols)
    samples = (
        resampling.user_subsample(spark, data_dirs[tables])
        .toPandas()
        .groupby(arm_key_cols)
    )

    assert samples.groups.keys() == arms.groups.keys()
    for key, sample in samples:
        population = arms.get_group(key)
        assert sorted(sample.draw) == list(range(1, min(500, len(population)) + 1))
        assert sample.user_id.is_unique and set(sample.arm_users) == {len(population)}
        assert set(zip(sample.user_id, sample.ctr)) <= set(
            zip(population.user_id, population.ctr)
        )
        for column in ("user_id", "ctr"):
            sample_ecdf, population_ecdf = (
                np.searchsorted(np.sort(rows[column]), population[column], "right")
                / len(rows)
                for rows in (sample, population)
            )
            assert np.abs(sample_ecdf - population_ecdf).max() < 0.12


@parametrize_datasets
def test_poisson_sum_moments_match_independent_weights(spark, data_dirs, tables):
    result = resampling.poisson_bootstrap(spark, data_dirs[tables]).toPandas()
    for group in (1, 2):
        users = query_weekly_user_metrics(data_dirs[tables], AB_WEEK, group).assign(
            weight=1
        )
        sums = result[result.exp_group == group]
        assert sorted(sums.rep) == list(range(1, 2001))
        np.testing.assert_allclose(sums.ctr, sums.likes / sums.views)
        pooled_ctr = users.likes.sum() / users.views.sum()
        for metric_expr in (
            "weight",
            "likes",
            "views",
            f"likes - {pooled_ctr} * views",
        ):
            expected_std = np.sqrt((users.eval(metric_expr) ** 2).sum())
            assert (
                abs(sums.eval(metric_expr).mean() - users.eval(metric_expr).sum())
                < 0.12 * expected_std
            )
            assert sums.eval(metric_expr).std() == pytest.approx(expected_std, rel=0.1)


@pytest.mark.parametrize("tables", ["sf0.01", "tricky"])
def test_bootstrap_overlap_matches_per_user_poisson_weighting(spark, data_dirs, tables):
    rng = np.random.default_rng(3)
    arms = query_user_metrics(data_dirs[tables]).groupby(["experiment_id", "exp_group"])
    arms = {
        key: users.sort_values("user_id") for key, users in arms if users.views.sum()
    }
    result = index_by_arm(resampling.bootstrap_overlap(spark, data_dirs[tables]))

    assert result.keys() == arms.keys()
    for key, users in arms.items():
        row = result[key]
        weights = rng.poisson(1, (20_000, len(users)))
        likes = weights @ users.likes
        views = weights @ users.views
        rates = likes[views > 0] / views[views > 0]
        assert row.pooled_ctr == users.likes.sum() / users.views.sum()
        assert row.boot_mean == pytest.approx(
            rates.mean(), abs=0.12 * rates.std() + 1e-12
        )
        assert row.boot_sd == pytest.approx(rates.std(), rel=0.15, abs=1e-12)
        assert ((rates < row.boot_min) | (rates > row.boot_max)).mean() < 0.01

        other_arm = next(
            (r for k, r in result.items() if k[0] == key[0] and k != key), None
        )
        overlaps = (
            other_arm
            and row.boot_min <= other_arm.boot_max
            and other_arm.boot_min <= row.boot_max
        )
        assert (row.overlapping, row.higher) == (
            overlaps,
            other_arm and row.boot_mean > other_arm.boot_mean,
        )


def test_lift_standard_error_matches_bootstrap(spark):
    rng = np.random.default_rng(8)
    views = rng.geometric(0.05, 4000)
    pairs = list(zip(rng.binomial(views, rng.beta(2, 8, len(views))), views))
    units_df = make_units_df(spark, pairs[:2500], pairs[2500:])
    variances = (
        bootstrap.poisson_bootstrap(units_df).toPandas().groupby("exp_group").ctr.var()
    )
    (lift,) = comparisons.estimate_pooled_ctr_lift(
        units_df, ["experiment_id"]
    ).collect()
    assert lift.std_error == pytest.approx(np.sqrt(variances.sum()), rel=0.05)


@parametrize_datasets
def test_bootstrap_means_std_matches_standard_error(spark, data_dirs, tables):
    rates = get_aa_ctrs(data_dirs[tables])[0]
    std_error = rates.std() / np.sqrt(len(rates))
    result = resampling.bootstrap_means(spark, data_dirs[tables]).toPandas()

    assert sorted(result.rep) == list(range(1, 10_001)) and set(result.n) == {
        len(rates)
    }
    assert result.mean_ctr.between(rates.min(), rates.max()).all()
    assert result.mean_ctr.mean() == pytest.approx(rates.mean(), abs=0.05 * std_error)
    assert result.mean_ctr.std() == pytest.approx(std_error, rel=0.05)


@parametrize_datasets
def test_normal_qq_fit_matches_brute_force(spark, data_dirs, tables):
    rates = get_aa_ctrs(data_dirs[tables])[0]
    rng = np.random.default_rng(4)
    std_error = rates.std() / np.sqrt(len(rates))
    means = sorted(rng.choice(rates, len(rates)).mean() for _ in range(10_000))
    quantiles = [
        NormalDist().inv_cdf((i - 0.3175) / 10_000.365) for i in range(1, 10_001)
    ]

    (qq_fit,) = resampling.bootstrap_mean_normality(spark, data_dirs[tables]).collect()
    assert qq_fit.n == len(rates)
    assert qq_fit.intercept == pytest.approx(rates.mean(), abs=0.05 * std_error)
    assert qq_fit.slope / qq_fit.r == pytest.approx(std_error, rel=0.05)
    assert qq_fit.r == pytest.approx(np.corrcoef(means, quantiles)[0, 1], abs=0.005)


@pytest.mark.parametrize("block_values", [1, 2, 64])
def test_bootstrap_matches_exact_distribution_for_any_block_size(
    spark, monkeypatch, block_values
):
    monkeypatch.setattr(bootstrap, "BLOCK_VALUES", block_values)
    likes = [1, 10, 10, 100, 1000]
    units_df = make_units_df(spark, [(count, 1) for count in likes], [])
    means = bootstrap.bootstrap_means(units_df, 200_000).toPandas()["mean"]
    observed_counts = Counter(np.rint(means * 5))
    exact_counts = Counter(map(sum, product(likes, repeat=5)))

    assert observed_counts.keys() == exact_counts.keys()
    for total, frequency in exact_counts.items():
        expected = 200_000 * frequency / 5**5
        assert abs(observed_counts[total] - expected) < 5 * np.sqrt(expected)


def test_bootstrap_blocks_use_distinct_random_streams(monkeypatch):
    stream_keys = []
    monkeypatch.setattr(
        bootstrap, "_draws_before", lambda position, *_: np.full(3, position)
    )
    monkeypatch.setattr(
        bootstrap,
        "generator",
        lambda *keys: stream_keys.append(keys) or sampling.generator(*keys),
    )
    arm = {"experiment_id": 1, "exp_group": 0, "key": 9, "count": 1, "count_total": 4}
    for start in (0, 2):
        block = pd.DataFrame(
            {**arm, "value": [0.1, 0.2], "count_before": [start, start + 1]}
        )
        bootstrap._resample_block(block, replicates=3)
    assert len(set(stream_keys)) == 2


@pytest.mark.parametrize(
    "draw",
    [
        lambda units_df, seed: sampling.subsample(units_df, 10, seed),
        lambda units_df, seed: sampling.aa_pvalues(units_df, 50, 10, seed),
        lambda units_df, seed: bootstrap.poisson_bootstrap(units_df, 50, seed),
        lambda units_df, seed: bootstrap.bootstrap_means(units_df, 50, seed),
    ],
    ids=["subsample", "aa_pvalues", "poisson_bootstrap", "bootstrap_means"],
)
def test_samples_depend_on_seed_but_not_partitioning(spark, request, draw):
    pairs = [(user_id % 17, 20 + user_id % 23) for user_id in range(300)]
    units_df = make_units_df(spark, pairs, pairs[::2])
    baseline_rows = collect_sorted_rows(draw(units_df, 5))
    assert collect_sorted_rows(draw(units_df, 6)) != baseline_rows

    request.getfixturevalue("as_if_large")
    assert_rows(
        draw(units_df.orderBy(F.desc("user_id")).repartition(5), 5), baseline_rows
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (resampling.aa_split_check, [(0, 0, None, None, 0, 0.0)]),
        (resampling.aa_pvalue_uniformity, [(level, 0, 0.0) for level in range(1, 101)]),
        (resampling.aa_pvalues, []),
        (resampling.user_subsample, []),
        (resampling.poisson_bootstrap, []),
        (resampling.bootstrap_overlap, []),
        (resampling.bootstrap_means, []),
        (resampling.bootstrap_mean_normality, []),
    ],
)
def test_resampling_without_events(spark, data_dirs, query, expected):
    assert_rows(query(spark, data_dirs["empty"]), expected)
