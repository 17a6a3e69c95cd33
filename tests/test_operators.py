"""Test operators on worked examples and with settings that the built-in queries don't use."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedscope.operators import bands, comparisons, filters, profiling, significance
from feedscope.operators.distributions import compute_histogram
from feedscope.operators.experiments import (
    EXPERIMENT_KEY,
    arm_sizes,
    bucket_ctr,
    linearized_likes,
)
from feedscope.operators.joins import join_group_stats
from feedscope.operators.profiling import count_duplicate_rows, profile_table
from feedscope.operators.ranking import OrderedGroups
from feedscope.operators.report import daily_report
from feedscope.operators.summary import daily_summary
from tests.checks import assert_rows
from tests.tables import (
    make_event,
    july,
    make_logs,
    message,
    make_series_df,
    make_units_df,
)


def make_samples_df(spark, control, treatment):
    return make_units_df(
        spark, *([(likes, 1) for likes in arm] for arm in (control, treatment))
    )


@pytest.mark.parametrize(("last", "verdict"), [(100, "spike"), (1, "drop"), (21, "ok")])
def test_latest_point_classification_matches_worked_example(spark, last, verdict):
    classified_df = bands.classify_latest_points(
        make_series_df(spark, [10, 12, 11, 13, 14, 18, 12, last])
    )
    assert_rows(
        classified_df, [("views", 7, last, 11 / 3, 65 / 3, verdict, abs(1 - last / 12))]
    )
    assert bands.filter_breaches(classified_df).count() == (verdict != "ok")
    assert bands.filter_breaches(classified_df, drops_only=True).count() == (
        verdict == "drop"
    )


@pytest.mark.parametrize(
    "values", [[5, 5, 5, 5, 900], [5] * 9], ids=["too short", "on the edge"]
)
def test_short_or_constant_series_does_not_alert(spark, values):
    assert bands.filter_breaches(
        bands.classify_points(make_series_df(spark, values))
    ).isEmpty()


@pytest.mark.parametrize("history", [1, 4, 5, 7])
def test_bands_match_rolling_quantiles_in_pandas(spark, history):
    values = [*np.random.default_rng(history).normal(50, 10, 40)]
    values[17] = None
    trailing_window = pd.Series(values, dtype=float).rolling(history, closed="left")
    q1 = trailing_window.quantile(0.25)
    q3 = trailing_window.quantile(0.75)
    iqr_bounds = pd.DataFrame({"low": 2.5 * q1 - 1.5 * q3, "up": 2.5 * q3 - 1.5 * q1})

    bands_df = bands.compute_anomaly_bands(
        make_series_df(spark, values), bands.BandConfig(1.5, history)
    ).orderBy("ts")
    expected = iqr_bounds.rolling(history, min_periods=1, center=True).mean()
    np.testing.assert_allclose(bands_df.select("low", "up").toPandas(), expected)


def test_welch_and_mann_whitney_match_worked_example_in_both_arm_orders(spark):
    a, b = [1, 2, 3, 4, 5], [2, 4, 6, 8, 10]
    for units_df, t, u in (
        (make_samples_df(spark, a, b), -1.897367, 5),
        (make_samples_df(spark, b, a), 1.897367, 20),
    ):
        welch_df = significance.welch_ttest(units_df, EXPERIMENT_KEY, "ctr").select(
            "t", "df", "p_value"
        )
        mann_whitney_df = significance.mann_whitney(
            units_df, EXPERIMENT_KEY, "ctr"
        ).select("u", "z", "p_value")
        assert_rows(welch_df, [(t, 5.882353, 0.107531)], tolerance=1e-5)
        assert_rows(mann_whitney_df, [(u, 1.471196, 0.141238)], tolerance=1e-5)


def test_only_raw_ttest_misses_heterogeneous_treatment_effect(spark):
    control = [
        (likes * scale, 40 * scale) for likes in range(6, 11) for scale in (1, 5, 5, 5)
    ] * 50
    treatment = [
        (likes + 6, 40) if views == 40 else (likes - 10, 200)
        for likes, views in control
    ]
    units_df = make_units_df(spark, control, treatment)

    assert (
        not significance.welch_ttest(units_df, EXPERIMENT_KEY, "ctr").first().rejected
    )
    assert significance.mann_whitney(units_df, EXPERIMENT_KEY, "ctr").first().rejected
    assert (
        significance.welch_ttest(bucket_ctr(units_df), EXPERIMENT_KEY, "ctr")
        .first()
        .rejected
    )
    ttests_df = comparisons.run_linearized_ttest(
        units_df, units_df.select(*EXPERIMENT_KEY).distinct()
    )
    assert_rows(
        ttests_df.select("metric", "rejected"),
        [("ctr", False), ("linearized_likes", True)],
    )


def test_benjamini_hochberg_rejection_extends_to_all_smaller_p_values(spark):
    families = {"a": [0.02, 0.024, 0.04, 0.9, None], "b": [0.03, 0.9]}
    rows = [
        (family, p_value)
        for family, p_values in families.items()
        for p_value in p_values
    ]
    p_values_df = spark.createDataFrame(rows, "family string, p_value double")
    expected = [(family, p_value, p_value in (0.02, 0.024)) for family, p_value in rows]
    assert_rows(
        significance.apply_benjamini_hochberg(p_values_df, ["family"]), expected
    )


def test_linearized_likes_sum_to_zero_in_control_arm(spark):
    units_df = linearized_likes(
        make_units_df(spark, [(1, 3), (2, 0), (4, 19)], [(9, 9)])
    )
    assert_rows(units_df.where("is_control").agg(F.sum("linearized_likes")), [(0,)])


def test_arm_sizes_are_sorted_descending(spark):
    sizes_df = arm_sizes(make_samples_df(spark, [1], [1, 2]))
    assert [(row.exp_group, row.users) for row in sizes_df.collect()] == [
        (1, 2),
        (0, 1),
    ]


def test_histogram_with_custom_bin_count(spark):
    bins_df = compute_histogram(
        make_samples_df(spark, [0, 1, 4], [4]),
        "ctr",
        EXPERIMENT_KEY,
        ["exp_group"],
        bins=2,
    )
    expected = [(0, 0, 2, 0, 2, 2 / 3), (0, 1, 2, 2, 1, 1 / 3), (1, 1, 2, 2, 1, 1)]
    assert_rows(bins_df.drop(*EXPERIMENT_KEY), expected)


@pytest.mark.usefixtures("as_if_large")
def test_ranks_and_statistics_treat_null_as_a_group(spark):
    df = spark.range(600).selectExpr("nullif(id % 3, 0) AS group", "id")
    ranked_df = OrderedGroups(df, ["group"], ["id"]).with_rank()
    group_min_df = df.groupBy("group").agg(F.min("id").alias("least"))
    expected = [(n % 3 or None, n, n // 3 + 1, 200, n % 3) for n in range(600)]
    assert_rows(join_group_stats(ranked_df, group_min_df, ["group"]), expected)


@pytest.mark.parametrize("max_periods", [1, 64])
def test_date_filters_retain_all_matching_events(spark, monkeypatch, max_periods):
    monkeypatch.setattr(filters, "MAX_PERIODS", max_periods)
    feed_df = make_logs(
        spark, [make_event(day, f"2022-07-0{day}") for day in range(1, 9)]
    ).feed
    dates_df = spark.createDataFrame(
        [(july(day),) for day in (2, 3, 7)], "event_date date"
    )
    assert_rows(
        filters.filter_by_dates(feed_df, dates_df).select("user_id"), [(2,), (3,), (7,)]
    )

    pruned_df = filters.prune_to_date_ranges(
        feed_df, [(july(2), july(5)), (july(3), july(3)), (july(7), july(7))]
    )
    assert (
        {2, 3, 4, 5, 7}
        <= {row.user_id for row in pruned_df.collect()}
        <= set(range(2, 8))
    )


def test_summary_by_one_dimension(spark):
    logs = make_logs(
        spark, [make_event(1, "2022-07-01"), make_event(2, "2022-07-01", age=None)]
    )
    assert_rows(
        daily_summary(*logs, ["age"]), [(july(1), "age", "20", 1, 0, 0, 0, 0, 0)]
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, []),
        ({"lookback": 5}, [(july(8), 1, 1)]),
        (
            {"days": 3, "fill_gaps": True},
            [(july(7), 0, 0), (july(8), 1, 0), (july(9), 0, 0)],
        ),
    ],
)
def test_report_settings(spark, settings, expected):
    events = [make_event(1, "2022-07-01"), make_event(1, "2022-07-08")]
    logs = make_logs(spark, events, [message(1, 2, "2022-07-08")])
    report_df = daily_report(*logs, july(10), **settings)
    assert_rows(report_df.select("date", "users", "new_users"), expected)


@pytest.mark.parametrize(
    "task_bytes", [50, 250, 10**6], ids=["grouped", "mixed", "sorted"]
)
def test_duplicate_count_handles_edge_case_values(spark, monkeypatch, task_bytes):
    monkeypatch.setattr(profiling, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(profiling, "MIN_TASK_BYTES", task_bytes)
    rows = [
        *[(None, None, None, None)] * 3,
        # Hashing skips nulls, so these two rows cause a hash collision.
        *[(1, "a", None, None), (1, None, "a", None)],
        *((2, text, "", 1.0) for text in ("a", "A", "a ", "", None, "a")),
        *(
            (3, "", "", number)
            for number in (0.0, -0.0, float("nan"), -float("nan"), None)
        ),
    ]
    df = spark.createDataFrame(rows, "id long, `a.b` string, hash string, bytes double")
    assert_rows(
        count_duplicate_rows(df, by=["id"]),
        [
            (None, 3, 2, 2 / 3, 3),
            (1, 2, 0, 0, 1),
            (2, 6, 1, 1 / 6, 2),
            (3, 5, 2, 2 / 5, 2),
        ],
    )
    assert_rows(count_duplicate_rows(df.where("id > 3")), [(0, 0, None, None)])
    assert_rows(count_duplicate_rows(df.where("id > 3"), by=["id"]), [])


@pytest.mark.parametrize("column", ["text COLLATE UTF8_LCASE", "map(1, lower(text))"])
def test_duplicate_count_respects_collated_and_nested_column_equality(spark, column):
    df = spark.createDataFrame([("a",), ("A",), ("b",)], "text string")
    assert_rows(
        count_duplicate_rows(df.selectExpr(f"{column} AS value")), [(3, 1, 1 / 3, 2)]
    )


def test_profile_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(None, None), (None, None), (1, ""), (1, ""), (1, None)]
    df = spark.createDataFrame(rows, "id long, text string")
    columns = [
        "column_name",
        "row_count",
        "unique_count",
        "nan_count",
        "duplicated_count",
        "place",
    ]
    assert_rows(
        profile_table(df).select(columns),
        [("id", 3, 1, 2, 2, 2), ("text", 2, 1, 3, 2, 1)],
    )
    empty_profile_df = profile_table(df.where("id > 1")).select(columns)
    assert_rows(empty_profile_df, [("id", 0, 0, 0, 0, 1), ("text", 0, 0, 0, 0, 2)])


def test_profile_supports_arbitrary_flat_schema(spark):
    row = (
        1.5,
        Decimal("10.25"),
        True,
        date(2022, 1, 2),
        datetime(2022, 1, 2, 3),
        "b",
        None,
    )
    other_row = (float("nan"), Decimal("9.75"), False, None, None, "", None)
    schema = (
        "`a.b` float, value decimal(6,2), count boolean, `the day` date, at timestamp_ntz, "
        "column_name string, nothing int"
    )
    profile_df = profile_table(spark.createDataFrame([row, row, other_row], schema))
    assert_rows(
        profile_df.select(
            "place", "column_name", "unique_count", "min_value", "max_value", "mean"
        ),
        [
            (1, "nothing", 0, None, None, None),
            (2, "a.b", 1, "1.5", "1.5", 1.5),
            (3, "at", 1, "2022-01-02 03:00:00", "2022-01-02 03:00:00", None),
            (4, "the day", 1, "2022-01-02", "2022-01-02", None),
            (5, "column_name", 2, "", "b", None),
            (6, "count", 2, "false", "true", None),
            (7, "value", 2, "9.75", "10.25", 30.25 / 3),
        ],
    )
    assert_rows(
        profile_df.select("duplicated_count", "duplicated_pct").distinct(), [(1, 1 / 3)]
    )
