"""Anomaly alerting job that runs every 15 minutes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.clock import as_utc
from feedscope.operators.bands import (
    BandConfig,
    classify_latest_points,
    filter_breaches,
    build_chart_points,
    with_alert_message,
)
from feedscope.operators.slots import metric_series, slot_metrics
from feedscope.sources.logs import Logs
from feedscope.sources.tables import Table
from feedscope.workspace import materialize


def alert_scan(
    logs: Logs,
    folder: str,
    now: datetime,
    band: BandConfig = BandConfig(),
    drops_only: bool = False,
    fill_gaps: bool = False,
) -> DataFrame:
    """Classify and return each metric's latest closed slot, using the history since yesterday.

    For each breach, writes a message to `alerts` and the metric's series and band to
    `alert_charts`. Both are partitioned by the checked slot's start in epoch seconds, so retries
    and later runs with no newer slot don't duplicate alerts. With `fill_gaps`, an outage is
    treated as a drop to zero instead of a missing slot.
    """
    series = _build_recent_series(logs, now, fill_gaps)
    classified = materialize(classify_latest_points(series, band))

    alerts = with_alert_message(filter_breaches(classified, drops_only)).withColumn(
        "slot", F.unix_seconds("ts")
    )
    charts = build_chart_points(series, alerts, band).join(
        alerts.select("metric", "slot"), "metric"
    )
    # Write charts first so that readers never see an alert without its chart.
    for table_name, df in (("alert_charts", charts), ("alerts", alerts)):
        Table.like(df, f"{folder}/{table_name}", "slot").replace(df)
    return classified


def alert_charts(
    logs: Logs,
    now: datetime,
    band: BandConfig = BandConfig(),
    drops_only: bool = False,
    fill_gaps: bool = False,
) -> DataFrame:
    """Return the chart points of `alert_scan` by metric and time, without writing any tables."""
    series = _build_recent_series(logs, now, fill_gaps)
    return build_chart_points(
        series, filter_breaches(classify_latest_points(series, band), drops_only), band
    )


def _build_recent_series(logs: Logs, now: datetime, fill_gaps: bool) -> DataFrame:
    yesterday = as_utc(now).date() - timedelta(1)
    return metric_series(materialize(slot_metrics(*logs, now, yesterday, fill_gaps)))
