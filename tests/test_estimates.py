"""Tests that sketch estimates match exact results within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.operators.sketches import audience_approx, estimate_audience_between
from feedscope.plans.reporting import store_audience_sketches
from feedscope.queries import distributions, reports, reports_sql, streams
from feedscope.queries.shared_sql import LOGS_CTE
from tests.checks import (
    Result,
    assert_rows,
    list_data_files,
    query_user_metrics,
    collect_sorted_rows,
    run_sql,
)
from tests.tables import make_event, july, make_logs, message

parametrize_datasets = pytest.mark.parametrize("tables", ["sf0.1", "tricky", "empty"])

EXACT_AUDIENCE_SQL = f"""
WITH {LOGS_CTE} SELECT * FROM (SELECT date, count(*) FROM activity GROUP BY date)
JOIN ({reports_sql.AUDIENCE_DAILY}) USING (date)"""

EXACT_SLOT_USERS_SQL = f"""
WITH {LOGS_CTE}
SELECT ts, count(*), count(DISTINCT user_id) FILTER (product = 'feed'),
       count(DISTINCT user_id) FILTER (product = 'messages'), count(DISTINCT user_id),
       count(DISTINCT reciever_id)
FROM activity GROUP BY ts QUALIFY ts < max(ts) OVER ()"""


def assert_estimates(actual: Result, exact: Result, num_exact_columns: int) -> None:
    for actual_row, exact_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(exact), strict=True
    ):
        assert actual_row[:num_exact_columns] == exact_row[:num_exact_columns]
        for estimate, count in zip(
            actual_row[num_exact_columns:], exact_row[num_exact_columns:], strict=True
        ):
            assert abs(estimate - count) <= (max(3, 0.05 * count) if count else 0)


@parametrize_datasets
def test_daily_audience_estimates(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    assert_estimates(
        reports.audience_approx(spark, data_dir),
        run_sql(EXACT_AUDIENCE_SQL, data_dir),
        2,
    )


@parametrize_datasets
def test_rolling_audience_estimates(spark, data_dirs, tables):
    exact = run_sql(reports_sql.ROLLING_AUDIENCE, data_dirs[tables]).drop_columns(
        "stickiness"
    )
    assert_estimates(
        reports.rolling_audience_approx(spark, data_dirs[tables]), exact, 1
    )


@parametrize_datasets
def test_streaming_slot_estimates(spark, data_dirs, tables):
    exact = run_sql(EXACT_SLOT_USERS_SQL, data_dirs[tables])
    assert_estimates(
        streams.stream_slot_users_approx(spark, data_dirs[tables]), exact, 2
    )


def test_estimates_are_invariant_to_duplicates_and_row_order(spark):
    template_df, messages_df = make_logs(spark, [make_event(0, "2022-07-01")])
    feed_df = template_df.withColumn(
        "user_id", F.explode(F.sequence(F.lit(1), F.lit(30_000)))
    )
    shuffled_df = feed_df.union(feed_df.filter("user_id < 9000")).repartition(7)
    expected_df, actual_df = (
        audience_approx(df, messages_df).drop("event_count")
        for df in (feed_df, shuffled_df)
    )
    assert_rows(actual_df, expected_df)


def test_incremental_sketch_write_preserves_existing_days(spark, tmp_path):
    feed = [
        make_event(1, "2022-07-01"),
        make_event(2, "2022-07-01"),
        make_event(2, "2022-07-03"),
    ]
    logs = make_logs(spark, feed, [message(3, 4, "2022-07-03")])
    store_audience_sketches(logs, str(tmp_path), last=july(2))
    files_before = list_data_files(tmp_path)
    sketches_df = store_audience_sketches(logs, str(tmp_path), july(3), july(3))

    assert files_before < list_data_files(tmp_path)
    for first_day, last_day, expected_users in [(1, 3, 3), (3, 3, 2), (2, 2, 0)]:
        assert_rows(
            estimate_audience_between(sketches_df, july(first_day), july(last_day)),
            [(expected_users,)],
        )


@parametrize_datasets
def test_approximate_quantiles_are_sample_values_within_rank_error(
    spark, data_dirs, tables
):
    samples = {
        (*arm, metric): np.sort(users[metric].dropna())
        for arm, users in query_user_metrics(data_dirs[tables]).groupby(
            ["experiment_id", "exp_group"]
        )
        for metric in ("likes", "views", "ctr")
        if users[metric].count()
    }
    result = collect_sorted_rows(
        distributions.ctr_quantiles_approx(spark, data_dirs[tables])
    )

    percentiles = (1, 5, 25, 50, 75, 95, 99)
    assert [row[:4] for row in result] == [
        (*key, p) for key in sorted(samples) for p in percentiles
    ]
    for *key, percentile, n, value in result:
        values = samples[tuple(key)]
        ranks = np.flatnonzero(values == value) + 1
        assert n == len(values)
        assert np.abs(ranks - n * percentile / 100).min() <= 0.001 * n + 1
