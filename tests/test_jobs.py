"""Tests for the tables written by the report, alert and study jobs, including on reruns."""

from __future__ import annotations

from datetime import timedelta

import pytest

from feedscope.operators.reshape import preview
from feedscope.plans import alerting, reporting, studies
from feedscope.queries import dataset
from feedscope.queries.dataset import AA_WEEK, AB_WEEK
from feedscope.sources.tables import save_partition
from tests.checks import assert_rows, collect_sorted_rows
from tests.tables import make_event, july, make_logs, message, parse_utc


def test_morning_report_is_idempotent(spark, data_dirs, tmp_path):
    logs = dataset.logs(spark, data_dirs["tricky"])
    for run_date in (july(26), july(27), july(27)):
        lines_df = reporting.morning_report(logs, str(tmp_path), run_date, days=2)

    for table, row_count in {
        "report": 2,
        "charts": 38,
        "digest_lines": 17,
        "digest": 1,
    }.items():
        stored_df = spark.read.parquet(str(tmp_path / table))
        assert_rows(
            stored_df.groupBy("run_date").count(),
            [(july(26), row_count), (july(27), row_count)],
        )
    labels_df = (
        spark.read.parquet(str(tmp_path / "charts")).select("date_label").distinct()
    )
    assert_rows(labels_df, [("07-24",), ("07-25",), ("07-26",)])
    lines = [row.line for row in lines_df.orderBy("line_no").collect()]
    assert stored_df.filter("run_date = '2022-07-27'").first().message.splitlines() == [
        "Report for 2022-07-26",
        *("", "News feed", *lines[:7]),
        *("", "Messenger", *lines[7:10]),
        *("", "Whole app", *lines[10:]),
    ]


def test_empty_rerun_overwrites_only_its_own_partition(spark, tmp_path):
    rows = [message(user, 9, str(july(day))) for user, day in [(1, 1), (2, 7), (1, 8)]]
    logs = make_logs(spark, rows, rows)
    output_dir = str(tmp_path)
    for run_date in (july(8), july(9)):
        assert (
            reporting.morning_report(
                logs, output_dir, run_date, days=1, lookback=5
            ).count()
            == 17
        )

    assert reporting.morning_report(logs, output_dir, july(9), days=1).isEmpty()
    assert_rows(
        reporting.read_morning_reports(spark, output_dir).select("run_date").distinct(),
        [(july(8),)],
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/digest").select("run_date"), [(july(8),)]
    )


def test_later_report_reads_history_from_stored_table(spark, tmp_path):
    rows = [message(user, 9, str(july(day))) for user, day in [(1, 1), (1, 8), (2, 8)]]
    reporting.morning_report(
        make_logs(spark, rows, rows), str(tmp_path), july(2), days=1
    )
    recent_logs = make_logs(spark, rows[1:], rows[1:])
    lines_df = reporting.morning_report(recent_logs, str(tmp_path), july(9), days=1)
    metrics = dict(lines_df.select("metric", "value").collect())
    assert (metrics["users"], metrics["new_users"]) == (2, 1)


def test_failed_rerun_preserves_existing_partition(spark, tmp_path):
    stored_rows = collect_sorted_rows(
        save_partition(spark.range(2), str(tmp_path), run=1)
    )
    with pytest.raises(Exception, match="lost"):
        save_partition(
            spark.range(2).filter("raise_error('lost') IS NULL"), str(tmp_path), run=1
        )
    assert_rows(spark.read.parquet(str(tmp_path)).drop("run"), stored_rows)


def test_alert_charts_are_sorted_by_metric_and_time(spark):
    times = [
        parse_utc("2022-07-01 23:00") + timedelta(minutes=15 * slot)
        for slot in range(8)
    ]
    feed = [
        *(make_event(1, time) for time in times[:-1] * 4),
        make_event(1, times[-1], "like"),
    ]
    logs = make_logs(spark, feed[::-1], [message(1, 2, time) for time in times])
    charts_df = alerting.alert_charts(logs, parse_utc("2022-07-02 01:00"))

    expected = [
        (metric, point_no, f"{time:%d-%H}", side)
        for metric, side in (("likes", "spike"), ("views", "drop"))
        for point_no, time in enumerate(times, start=1)
    ]
    for df, expected_rows in (
        (charts_df, expected),
        (preview(charts_df), expected[:5]),
    ):
        assert (
            df.select("metric", "point_no", "label", "side").collect() == expected_rows
        )


@pytest.mark.parametrize("drops_only", [False, True])
def test_threshold_breach_writes_alert_and_chart_once(spark, tmp_path, drops_only):
    times = [
        parse_utc("2022-07-01 23:00") + timedelta(minutes=15 * slot)
        for slot in range(8)
    ]
    feed = [
        *(make_event(1, time) for time in times[:-1] * 4),
        make_event(1, times[-1], "like"),
    ]
    logs = make_logs(spark, feed, [message(1, 2, time) for time in times])
    for now in ("01:00", "01:14", "01:20"):
        alerting.alert_scan(
            logs, str(tmp_path), parse_utc(f"2022-07-02 {now}"), drops_only=drops_only
        )

    expected = {"views": "drop in views: 0.00, 100.00% off the slot before"}
    if not drops_only:
        expected["likes"] = "spike in likes: 1.00"
    alerts_df = spark.read.parquet(str(tmp_path / "alerts"))
    charts_df = spark.read.parquet(str(tmp_path / "alert_charts"))
    assert_rows(alerts_df.select("metric", "message"), expected.items())
    assert_rows(
        charts_df.groupBy("metric").count(), [(metric, 8) for metric in expected]
    )


@pytest.mark.parametrize(("fill_gaps", "verdict"), [(False, "ok"), (True, "drop")])
def test_outage_is_detected_only_when_gaps_are_filled(
    spark, tmp_path, fill_gaps, verdict
):
    rows = [
        message(1, 2, parse_utc("2022-07-01") + timedelta(minutes=15 * slot))
        for slot in range(8)
    ]
    logs = make_logs(spark, rows, rows)
    now = parse_utc("2022-07-01 02:15")
    scan_df = alerting.alert_scan(logs, str(tmp_path), now, fill_gaps=fill_gaps)
    assert_rows(scan_df.filter("metric = 'views'").select("verdict"), [(verdict,)])


@pytest.mark.parametrize(
    ("study", "settings", "sizes"),
    [
        (
            studies.aa_study,
            {"arms": (2, 3), "replicates": 40},
            {
                "unit_profile": 5,
                "arm_sizes": 2,
                "ctr_histogram": None,
                "aa_pvalues": 40,
                "pvalue_histogram": None,
                "aa_result": 1,
            },
        ),
        (
            studies.uniformity_study,
            {"arms": (2, 3), "replicates": 40},
            {"pvalue_levels": 100, "pvalue_qq_points": 40, "pvalue_qq_line": 1},
        ),
        (
            studies.normality_study,
            {"group": 2, "replicates": 40},
            {
                "mean_histogram": None,
                "mean_density": 200,
                "mean_qq_points": 40,
                "mean_qq_line": 1,
            },
        ),
        (
            studies.ab_study,
            {"arms": (2, 1), "replicates": 40},
            {
                "unit_profile": 5,
                "arm_summary": 2,
                "metric_histograms": None,
                "bootstrap_replicates": 80,
                "bootstrap_overlap": 2,
                "ab_tests": 6,
            },
        ),
        (
            studies.linearization_study,
            {"pairs": [(0, 3), (1, 2)]},
            {"linearized_histogram": None, "linearized_tests": 4},
        ),
    ],
)
def test_study_writes_one_partition_per_study_name(
    spark, data_dirs, tmp_path, study, settings, sizes
):
    for week in (AA_WEEK, AB_WEEK, AB_WEEK):
        study(
            dataset.feed(spark, data_dirs["tricky"]), str(tmp_path), *week, **settings
        )

    assert {path.name for path in tmp_path.iterdir()} == sizes.keys()
    for table, expected_count in sizes.items():
        row_counts = dict(
            spark.read.parquet(str(tmp_path / table)).groupBy("study").count().collect()
        )
        assert len(row_counts) == 2
        assert expected_count is None or set(row_counts.values()) == {expected_count}
