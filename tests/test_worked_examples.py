"""Tests for analysis operators on small inputs with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import timedelta
from statistics import NormalDist

import pytest

from feedscope.operators import audience, bands, comparisons, rollout, summary
from feedscope.operators.causes import alert_causes
from feedscope.operators.distributions import estimate_kernel_density
from feedscope.operators.experiments import (
    ARM_KEY,
    Experiment,
    join_experiment_arms,
    create_experiment_table,
)
from feedscope.operators.kpis import top_posts_daily
from tests.checks import assert_rows
from tests.tables import (
    make_event,
    july,
    make_logs,
    message,
    make_series_df,
    make_units_df,
    parse_utc,
)


@pytest.fixture
def experiment(spark):
    return create_experiment_table(spark, [Experiment(july(13), july(19), 0, 1)])


def reactions(
    user_id: int, day: int, likes: int, views: int, **overrides
) -> list[dict]:
    """Build a user's events for a day in July. IDs below 10 are control; the rest are treatment."""
    actions = ["like"] * likes + ["view"] * views
    exp_group = int(user_id >= 10)
    return [
        make_event(user_id, str(july(day)), action, exp_group=exp_group, **overrides)
        for action in actions
    ]


def test_drop_is_attributed_to_segment_with_largest_decrease(spark):
    times = [
        parse_utc("2022-07-01") + timedelta(minutes=15 * slot) for slot in range(6)
    ]
    views = {"iOS": [6, 6, 6, 6, 6, 1], "Android": [4, 4, 4, 4, 4, 5]}
    feed = [
        make_event(1, t, os=os)
        for os in views
        for t, n in zip(times, views[os])
        for _ in range(n)
    ]
    causes_df = alert_causes(
        *make_logs(spark, feed, [message(1, 2, time) for time in times])
    )
    assert_rows(causes_df, [("views", times[5], "drop", -4, "iOS", "ads", -5, 5 / 4)])


def test_consecutive_alerts_in_same_direction_form_one_incident(spark):
    # The band stays at 10 through point 6. The IQR fences at point 7 are -70 and 110, giving
    # a band of -50/3 to 130/3.
    classified_df = bands.classify_points(
        make_series_df(spark, [10, 10, 10, 10, 10, 30, 35, -20])
    )
    expected = [("views", 5, 6, "spike", 2, 25), ("views", 7, 7, "drop", 1, 10 / 3)]
    assert_rows(bands.group_incidents(classified_df), expected)


def test_wider_band_raises_fewer_alerts(spark):
    # The quartiles are 2 and 4, so 10 exceeds the upper fence at width 2 and equals it at width 3.
    series_df = make_series_df(spark, [1, 2, 3, 4, 5, 10])
    sweep_df = bands.sweep_thresholds(
        series_df, ["views"], widths=(2, 3), histories=(5, 9)
    )
    expected = [(2, 5, 1, 0, 1), (3, 5, 1, 0, 0), (2, 9, 0, 0, 0), (3, 9, 0, 0, 0)]
    assert_rows(sweep_df.drop("metric"), expected)


def test_daily_ttests_use_cumulative_ctr(spark, experiment):
    # Cumulative control CTRs are 0, 1/2 on July 13 and 1/2, 1/2 on July 15; treatment stays 1/2, 1.
    rows = [(1, 13, 0, 2), (2, 13, 1, 2), (10, 13, 1, 2), (11, 13, 2, 2), (1, 15, 2, 2)]
    feed = make_logs(
        spark, [row for user_day in rows for row in reactions(*user_day)]
    ).feed
    ttests_df = comparisons.run_cumulative_ttests(feed, experiment).select(
        "date", "t", "df", "p_value"
    )
    assert_rows(
        ttests_df,
        [(july(13), -math.sqrt(2), 2, 1 - math.sqrt(0.5)), (july(15), -1, 1, 0.5)],
    )


def test_cuped_adjusts_for_pre_period_ctr(spark, experiment):
    # Pre-period CTRs 0, 1, 0, 1 and experiment CTRs 0, 3/4, 1/2, 3/4 give theta = 1/2, so the
    # adjusted CTRs are 1/4, 1/2 vs. 3/4, 1/2. July 5 falls before the one-week pre-period.
    rows = [(1, 13, 0, 4), (2, 13, 3, 4), (10, 13, 2, 4), (11, 13, 3, 4)]
    rows += [(1, 6, 0, 1), (2, 12, 1, 1), (10, 8, 0, 1), (11, 8, 1, 1), (1, 5, 9, 9)]
    feed = make_logs(
        spark, [row for user_day in rows for row in reactions(*user_day)]
    ).feed
    ttest_df = comparisons.run_cuped_ttest(feed, experiment)
    assert_rows(ttest_df.select("theta", "t", "df"), [(0.5, -math.sqrt(2), 2)])


def test_detects_sample_ratio_mismatch_for_nine_to_one_split(spark, experiment):
    rows = [
        *(reactions(user_id, 13, 0, 1)[0] for user_id in range(9)),
        make_event(0, "2022-07-14"),
    ]
    sample_ratio_df = comparisons.check_sample_ratio(
        join_experiment_arms(make_logs(spark, rows).feed, experiment), experiment
    )
    assert_rows(sample_ratio_df, [(1, 9, 1, 1, 6.4, math.erfc(math.sqrt(3.2)), True)])


def test_audit_detects_dropped_and_duplicated_messages(spark):
    # User 1 has two sets of attributes, user 2 has no feed rows, and user 3 only receives messages.
    feed = [
        make_event(1, "2022-07-01"),
        make_event(1, "2022-07-01", os="Android"),
        make_event(3, "2022-07-01"),
    ]
    pairs = [(1, 2), (1, 3), (1, 3), (2, 1), (2, None)]
    logs = make_logs(spark, feed, [message(*pair, "2022-07-01") for pair in pairs])
    assert_rows(summary.summary_message_audit(*logs), [(july(1), 4, 1, 3, 3, 1)])


def test_cube_total_counts_multi_os_user_once(spark):
    day = "2022-07-01"
    feed = [
        make_event(1, day),
        make_event(1, day, "like", os="Android"),
        make_event(2, day, age=None),
    ]
    cube_df = summary.dimension_cube(make_logs(spark, feed).feed)
    assert cube_df.count() == 12
    assert_rows(
        cube_df.filter("dimensions IN ('all', 'age', 'os')").drop(
            "event_date", "gender"
        ),
        [
            ("all", None, None, 2, 2, 1),
            ("age", 20, None, 1, 1, 1),
            ("os", None, "Android", 1, 0, 1),
            ("os", None, "iOS", 2, 2, 0),
        ],
    )


def test_weekly_active_users_excludes_user_after_seven_inactive_days(spark):
    logs = make_logs(
        spark, [make_event(1, "2022-07-01")], [message(2, 3, "2022-07-08")]
    )
    active_users_df = audience.count_rolling_active_users(*logs)
    inactive_days = [(july(day), 0, 1, 1, 0) for day in range(2, 8)]
    assert_rows(
        active_users_df,
        [(july(1), 1, 1, 1, 1), *inactive_days, (july(8), 1, 1, 2, 0.5)],
    )


def test_user_returning_via_different_source_is_retained_and_starts_new_cohort(spark):
    feed = [make_event(1, "2022-07-01"), make_event(2, "2022-07-01")]
    logs = make_logs(spark, feed, [message(1, 2, "2022-07-03", source="organic")])
    first_cohort = [(july(1), "ads", 0, 2, 2, 1), (july(1), "ads", 2, 2, 1, 0.5)]
    expected = [*first_cohort, (july(3), "organic", 0, 1, 1, 1)]
    assert_rows(audience.compute_new_user_retention(*logs), expected)


def test_top_posts_breaks_ties_by_likes_then_post_id(spark):
    posts = [
        (7, 1, 0, 2),
        (7, 2, 0, 1),
        (5, 1, 1, 2),
        (4, 1, 0, 2),
        (3, 1, 0, 2),
        (None, 1, 0, 9),
    ]
    feed = [
        row
        for post_id, user_id, *counts in posts
        for row in reactions(user_id, 1, *counts, post_id=post_id)
    ]
    top_posts_df = top_posts_daily(make_logs(spark, feed).feed, places=3).drop("date")
    assert_rows(
        top_posts_df, [(1, 7, 3, 0, 2, 0), (2, 5, 2, 1, 1, 50), (3, 3, 2, 0, 1, 0)]
    )


def test_kde_of_two_values_averages_two_gaussian_kernels(spark):
    density_df = estimate_kernel_density(
        make_units_df(spark, [(0, 1), (1, 1)], []), "ctr", ARM_KEY, points=3
    )
    kernel_pdf = NormalDist(0, math.sqrt(0.5) * 2 ** (-1 / 5)).pdf
    endpoint_density = (kernel_pdf(0) + kernel_pdf(1)) / 2
    assert_rows(
        density_df.select("x", "density"),
        [(0, endpoint_density), (0.5, kernel_pdf(0.5)), (1, endpoint_density)],
    )


def test_lift_decomposes_into_rate_and_exposure_effects(spark, experiment):
    # Post 1's CTR rises from 1/4 to 1/2. Post 2 appears only in control, post 3 only in treatment.
    posts = [(1, 1, 1, 4), (2, 1, 0, 4), (1, 10, 1, 2), (3, 10, 3, 6)]
    feed = [
        row
        for post_id, user_id, *counts in posts
        for row in reactions(user_id, 13, *counts, post_id=post_id)
    ]
    attribution_df = rollout.post_lift_attribution(
        make_logs(spark, feed).feed, experiment
    )
    assert_rows(
        attribution_df.select(
            "post_id", "contribution", "rate_effect", "exposure_effect"
        ),
        [(1, 0, 3 / 32, -3 / 32), (2, 0, 0, 0), (3, 3 / 8, 0, 3 / 8)],
    )
