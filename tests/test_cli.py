"""Tests that the CLI dispatches to jobs with the correct arguments."""

from __future__ import annotations

import json
import re
import shlex

import pytest

from feedscope import cli
from feedscope.queries import alerts_sql, experiments_sql, reports_sql
from tests.checks import assert_matches_sql, assert_rows


@pytest.fixture
def run(spark, data_dirs, tmp_path):
    feed_path, messages_path = (
        f"{data_dirs['tricky']}/{log}_actions.parquet" for log in ("feed", "message")
    )

    def run_command(line: str):
        placeholders = {
            "feed": f"--feed {feed_path}",
            "logs": f"--logs {feed_path} {messages_path}",
            "out": tmp_path,
        }
        return cli.run(
            spark,
            cli.build_parser().parse_args(shlex.split(line.format(**placeholders))),
        )

    return run_command


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"feedscope {command}" in capsys.readouterr().out


def test_backfill_preserves_merged_late_rows(run, data_dirs):
    late_args = (
        f"--late-feed {data_dirs['tricky']}/late_feed_actions.parquet --delivery monday"
    )
    merged_df = run(
        "merge-late-rows {logs} --location {out}/merged --archive {out}/late "
        + late_args
    )
    backfilled_df = run(
        "backfill-summary {logs} --late-rows {out}/late --location {out}/new --progress {out}/notes"
    )
    assert not merged_df.isEmpty()
    assert_rows(
        backfilled_df.join(merged_df, "event_date", "left_semi"),
        merged_df.drop("refreshed"),
    )


@pytest.mark.parametrize("option", ["", "--active-days {out}/days"])
def test_report_matches_sql_with_and_without_stored_active_days(run, data_dirs, option):
    run("store-active-days {logs} --location {out}/days --last 2022-07-25")
    run("store-active-days {logs} --location {out}/days --first 2022-07-26")
    digest_df = run(
        "morning-report {logs} --folder {out}/report --run-date 2022-07-27 " + option
    )
    assert (
        assert_matches_sql(
            digest_df, reports_sql.DAILY_REPORT_DIGEST, data_dirs["tricky"]
        )
        > 0
    )


@pytest.mark.parametrize(
    ("line", "sql"),
    [
        (
            "alert-scan {logs} --folder {out} --now 2022-07-27T20:07+02:00",
            alerts_sql.ALERT_SCAN,
        ),
        ("stream-feed-kpis {feed} --folder {out}", reports_sql.FEED_DAILY_KPIS),
        (
            "linearization-study {feed} --folder {out} --first 2022-07-13 --last 2022-07-19 "
            "--pairs 0,3 1,2",
            experiments_sql.LINEARIZED_ANALYSIS,
        ),
    ],
    ids=["alerts", "stream", "study"],
)
def test_command_results_match_reference_sql(run, data_dirs, line, sql):
    assert assert_matches_sql(run(line), sql, data_dirs["tricky"]) > 0


def test_sql_command_binds_parameters(run):
    assert_rows(
        run("""sql {logs} --text 'SELECT :n + 1' --parameters '{{"n": 2}}'"""), [(3,)]
    )


def test_show_prints_first_rows_in_sorted_order(spark, data_dirs, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    log_paths = [
        f"{data_dirs['tricky']}/{log}_actions.parquet" for log in ("feed", "message")
    ]
    monkeypatch.setattr(
        cli, "run", lambda *_: spark.range(9).selectExpr("10 - id AS n")
    )
    cli.main(
        [
            "alert-charts",
            "--logs",
            *log_paths,
            "--now",
            "2022-07-27T18:07",
            "--show",
            "3",
        ]
    )
    assert re.findall(r"\d+", capsys.readouterr().out) == ["2", "3", "4"]
