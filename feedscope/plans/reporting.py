"""Jobs that write the morning report's table, digest message and chart series.

Outputs are partitioned by run date, so a retry overwrites that run's output.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.audience import LOOKBACK_DAYS, get_active_user_days
from feedscope.operators.digest import (
    build_chart_series,
    digest_lines,
    build_digest_message,
    with_axis_labels,
)
from feedscope.operators.filters import filter_date_range, prune_to_date_ranges
from feedscope.operators.report import (
    REPORT_COUNTS,
    REPORT_DAYS,
    REPORT_RATES,
    daily_report,
)
from feedscope.operators.reshape import union_by_name, to_long
from feedscope.operators.sketches import daily_sketches
from feedscope.session import run_concurrently
from feedscope.sources.logs import Logs
from feedscope.sources.tables import Table, save_partition


def write_report(
    logs: Logs,
    folder: str,
    run_date: date,
    days: int = REPORT_DAYS,
    lookback: int = LOOKBACK_DAYS,
    fill_gaps: bool = False,
    active_days: DataFrame | None = None,
) -> DataFrame:
    """Write the wide-format report for the days before `run_date` to `report`, and return it."""
    report = daily_report(*logs, run_date, days, lookback, fill_gaps, active_days)
    return save_partition(report, f"{folder}/report", run_date=run_date)


def write_digest(report: DataFrame, folder: str, run_date: date) -> DataFrame:
    """Write the previous day's key metrics to `digest_lines` and `digest`; return the lines."""
    lines = digest_lines(report, run_date - timedelta(1))
    stored = save_partition(lines, f"{folder}/digest_lines", run_date=run_date)
    save_partition(build_digest_message(stored), f"{folder}/digest", run_date=run_date)
    return stored


def write_charts(report: DataFrame, folder: str, run_date: date) -> DataFrame:
    """Write the three charts' series to `charts` with axis labels, and return the series."""
    series = build_chart_series(report)
    stored = save_partition(
        with_axis_labels(series), f"{folder}/charts", run_date=run_date
    )
    return stored.select(*series.columns)


def morning_report(
    logs: Logs,
    folder: str,
    run_date: date,
    days: int = REPORT_DAYS,
    lookback: int = LOOKBACK_DAYS,
    fill_gaps: bool = False,
    active_days: str | None = None,
) -> DataFrame:
    """Update the active days table, write the report, charts and digest; return the digest lines.

    `active_days` is the table's path, under `folder` by default. Each run backfills missing dates
    in the lookback window and recomputes the reported dates to pick up late-arriving rows. After
    the first run, it therefore scans a week of events instead of four months.
    """
    location = active_days or f"{folder}/active_days"
    user_days = _update_active_days(logs, location, run_date, days, lookback)
    report = write_report(logs, folder, run_date, days, lookback, fill_gaps, user_days)
    writers = {"charts": write_charts, "digest": write_digest}
    tasks = {
        name: partial(writer, report, folder, run_date)
        for name, writer in writers.items()
    }
    return run_concurrently(report.sparkSession, tasks)["digest"]


def read_morning_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all `morning_report` output, with one row per `run_date`, `part` and metric value."""
    report, digest, chart = (
        spark.read.parquet(f"{folder}/{table}")
        for table in ("report", "digest_lines", "charts")
    )
    metrics = to_long(report, ["run_date", "date"], [*REPORT_COUNTS, *REPORT_RATES])
    chart_points = chart.withColumnRenamed("chart", "section")
    parts = {"report": metrics, "digest": digest, "chart": chart_points}
    return union_by_name(
        *(df.withColumn("part", F.lit(part)) for part, df in parts.items())
    ).select(
        *("run_date", "part", "section", "panel", "metric", "date"),
        *("value", "change", "trend", "line_no", "line"),
    )


def store_active_days(
    logs: Logs, location: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Write the active users for each day from `first` through `last`; return the full table.

    `morning_report` maintains this table itself; use this to backfill dates it won't recompute.
    """
    user_days = get_active_user_days(
        *(filter_date_range(log, first, last) for log in logs)
    )
    table = Table.like(user_days, location, "date", bulky=True).create()
    table.replace(user_days)
    return table.read()


def store_audience_sketches(
    logs: Logs, location: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Write one sketch of active users per day from `first` through `last`; return the full table.

    Other date partitions are unchanged. The audience for any date range can then be estimated
    without scanning raw events.
    """
    sketches = daily_sketches(*(filter_date_range(log, first, last) for log in logs))
    table = Table.like(sketches, location, "date").create()
    table.replace(sketches)
    return table.read()


def _update_active_days(
    logs: Logs, location: str, run_date: date, days: int, lookback: int
) -> DataFrame:
    table = Table.like(get_active_user_days(*logs), location, "date").create()
    report_dates = {run_date - timedelta(offset + 1) for offset in range(days)}
    older_dates = {run_date - timedelta(offset + 1) for offset in range(days, lookback)}
    refresh_dates = report_dates | (older_dates - table.stored_among(older_dates))
    return store_active_days(
        Logs(
            *(
                prune_to_date_ranges(log, zip(refresh_dates, refresh_dates))
                for log in logs
            )
        ),
        location,
    )
