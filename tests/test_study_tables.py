"""Validate each study's supporting tables against reference values computed with NumPy."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
import xxhash

from feedscope.plans import studies
from feedscope.queries import dataset
from feedscope.queries.dataset import AB_WEEK
from feedscope.queries.shared_sql import LIKES, LOGS_CTE, VIEWS
from tests.checks import run_sql

ARMS, REPLICATES = (2, 1), 60


@pytest.fixture(scope="module")
def users(data_dirs) -> pd.DataFrame:
    sql = f"""
        WITH {LOGS_CTE} SELECT exp_group, user_id, {LIKES} AS likes, {VIEWS} AS views,
                           likes / nullif(views, 0) AS ctr
        FROM feed WHERE exp_group IN {ARMS} AND date BETWEEN '{AB_WEEK[0]}' AND '{AB_WEEK[1]}'
        GROUP BY 1, 2"""
    return run_sql(sql, data_dirs["sf0.001"]).to_pandas()


@pytest.fixture
def tables_of(spark, data_dirs, tmp_path):
    def run_study(study, **settings) -> dict[str, pd.DataFrame]:
        study(
            dataset.feed(spark, data_dirs["sf0.001"]),
            str(tmp_path),
            *AB_WEEK,
            **settings,
        )
        return {path.name: pd.read_parquet(path) for path in tmp_path.iterdir()}

    return run_study


def assert_histogram(
    actual: pd.DataFrame, values: pd.Series, groups: pd.Series | None = None
):
    """Assert that each group's histogram matches NumPy's binning over the full range of values."""
    values = values.dropna()
    min_value = values.min()
    value_range = np.ptp(values)
    num_bins = actual.bins.iloc[0]
    candidate_edges = (
        np.histogram_bin_edges(values, rule) for rule in ("sturges", "fd")
    )
    assert num_bins == max(map(len, candidate_edges)) - 1
    np.testing.assert_allclose(
        actual.bin_low, min_value + actual.bin * value_range / num_bins, atol=1e-12
    )

    bin_indices = np.minimum(
        np.floor(num_bins * (values - min_value) / value_range), num_bins - 1
    ).astype(int)
    keys = (
        {"bin": bin_indices}
        if groups is None
        else {"exp_group": groups, "bin": bin_indices}
    )
    expected = values.groupby(list(keys.values())).size()
    assert actual.set_index(list(keys))["count"].to_dict() == expected.to_dict()


def assert_profile(actual: pd.DataFrame, users: pd.DataFrame):
    profile = actual.set_index("column_name").loc[users.columns]
    assert list(profile.row_count) == list(users.count())
    assert list(profile.unique_count) == list(users.nunique())
    np.testing.assert_allclose(profile["mean"], users.mean())


def test_aa_study_tables_match_reference(tables_of, users):
    tables = tables_of(studies.aa_study, arms=ARMS, replicates=REPLICATES)
    assert_profile(tables["unit_profile"], users)
    arm_sizes = tables["arm_sizes"].set_index("exp_group").users
    assert arm_sizes.to_dict() == users.exp_group.value_counts().to_dict()
    assert_histogram(tables["ctr_histogram"], users.ctr, users.exp_group)
    p_values = tables["aa_pvalues"].p_value
    assert_histogram(tables["pvalue_histogram"], p_values)
    assert tables["aa_result"].rejection_rate.item() == pytest.approx(
        (p_values < 0.05).mean()
    )


def test_uniformity_study_tables_match_reference(tables_of):
    tables = tables_of(studies.uniformity_study, arms=ARMS, replicates=REPLICATES)
    qq_points = tables["pvalue_qq_points"].sort_values("i")
    levels = tables["pvalue_levels"]
    assert qq_points.p_value.is_monotonic_increasing
    qq_line = np.polyfit(qq_points.uniform_quantile, qq_points.p_value, 1)
    np.testing.assert_allclose(
        tables["pvalue_qq_line"][["slope", "intercept"]].iloc[0], qq_line
    )
    rejection_rates = [
        (qq_points.p_value < level / 100).mean() for level in levels.level_pct
    ]
    np.testing.assert_allclose(levels.share_below, rejection_rates)


def test_normality_study_tables_match_reference(tables_of):
    tables = tables_of(studies.normality_study, group=2, replicates=REPLICATES)
    qq_points = tables["mean_qq_points"]
    kde = tables["mean_density"]
    means = qq_points["mean"]
    assert_histogram(tables["mean_histogram"], means)
    kernel = NormalDist(0, means.std() * REPLICATES ** (-1 / 5))
    np.testing.assert_allclose(
        kde.density, [(means - x).map(kernel.pdf).mean() for x in kde.x]
    )
    qq_line = np.polyfit(qq_points.uniform_quantile.map(NormalDist().inv_cdf), means, 1)
    np.testing.assert_allclose(
        tables["mean_qq_line"][["slope", "intercept"]].iloc[0], qq_line
    )


def test_ab_study_tables_match_reference(tables_of, users):
    tables = tables_of(studies.ab_study, arms=ARMS, replicates=REPLICATES)
    assert_profile(tables["unit_profile"], users)
    arms = users.groupby("exp_group")
    replicates = tables["bootstrap_replicates"]
    summary = tables["arm_summary"].sort_values("exp_group")
    np.testing.assert_allclose(
        summary[["mean_ctr", "std_ctr"]], arms.ctr.agg(["mean", "std"])
    )
    ranges = tables["bootstrap_overlap"].sort_values("exp_group")[
        ["boot_min", "boot_max"]
    ]
    np.testing.assert_allclose(
        ranges, replicates.groupby("exp_group").ctr.agg(["min", "max"])
    )

    def smooth_ctr(prior: pd.Series) -> pd.Series:
        return (users.likes + 5 * prior) / (users.views + 5)

    arm_totals = arms[["likes", "views", "ctr"]].transform("sum")
    bucket_ids = users.user_id.map(
        lambda user_id: xxhash.xxh64_intdigest(np.int64(user_id).tobytes()) % 50
    )
    buckets = (
        users.groupby(["exp_group", bucket_ids])[["likes", "views"]].sum().reset_index()
    )
    expected = {
        "ctr": (users.ctr, users.exp_group),
        "smoothed_pooled": (
            smooth_ctr(arm_totals.likes / arm_totals.views),
            users.exp_group,
        ),
        "smoothed_ctr_sum": (smooth_ctr(arm_totals.ctr), users.exp_group),
        "bucket_ctr": (
            buckets.likes / buckets.views.replace(0, np.nan),
            buckets.exp_group,
        ),
        "bootstrap_ctr": (replicates.ctr, replicates.exp_group),
    }
    histograms = dict(list(tables["metric_histograms"].groupby("metric")))
    assert histograms.keys() == expected.keys()
    for metric, values in expected.items():
        assert_histogram(histograms[metric], *values)


def test_linearization_study_tables_match_reference(tables_of, users):
    tables = tables_of(studies.linearization_study, pairs=[ARMS])
    control = users[users.exp_group == ARMS[0]]
    linearized_likes = (
        users.likes - control.likes.sum() / control.views.sum() * users.views
    )
    assert_histogram(tables["linearized_histogram"], linearized_likes, users.exp_group)


def test_study_with_empty_input_overwrites_existing_tables(spark, data_dirs, tmp_path):
    for dataset_name in ("tricky", "empty"):
        feed = dataset.feed(spark, data_dirs[dataset_name])
        result = studies.normality_study(
            feed, str(tmp_path), *AB_WEEK, group=2, replicates=10
        )
    assert result.isEmpty()
    assert all(pd.read_parquet(path).empty for path in tmp_path.iterdir())
