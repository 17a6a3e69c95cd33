"""Format the report as a daily digest: message lines and chart series."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.labels import (
    format_number_label,
    format_percent_label,
    format_thousands_label,
)
from feedscope.operators.report import day_over_day
from feedscope.operators.reshape import explode_records


class Headline(NamedTuple):
    """The definition of one metric line in the digest message."""

    section: str
    metric: str
    label: str
    is_ratio: bool = False
    compared: bool = True


HEADLINES = (
    Headline("feed", "dau", "Active users"),
    Headline("feed", "views", "Views"),
    Headline("feed", "likes", "Likes"),
    Headline("feed", "likes_user", "Likes per user", is_ratio=True),
    Headline("feed", "reactions", "Reactions"),
    Headline("feed", "posts", "Posts"),
    Headline("feed", "ctr", "Likes per hundred views", is_ratio=True),
    Headline("messages", "dau_messages", "Active senders"),
    Headline("messages", "messages", "Messages"),
    Headline("messages", "messages_per_user", "Messages per sender", is_ratio=True),
    Headline("overall", "events", "Events", compared=False),
    Headline("overall", "users", "Active users"),
    Headline("overall", "users_ios", "Active users on iOS"),
    Headline("overall", "users_android", "Active users on Android"),
    Headline("overall", "new_users", "New users"),
    Headline("overall", "new_users_ads", "New users from ads"),
    Headline("overall", "new_users_organic", "New organic users"),
)
COMPARED_METRICS = tuple(headline.metric for headline in HEADLINES if headline.compared)

SECTION_TITLES = {"feed": "News feed", "messages": "Messenger", "overall": "Whole app"}
TREND_MARKERS = {"up": "▲", "down": "▼", "flat": "="}

# Chart -> panel -> the report columns plotted in it.
CHARTS = {
    "feed": {metric: [metric] for metric in ("dau", "views", "likes", "ctr")},
    "messages": {
        metric: [metric] for metric in ("dau_messages", "messages", "messages_per_user")
    },
    "overall": {
        "os": ["users", "users_ios", "users_android"],
        "gender": ["users", "gender_0", "gender_1"],
        "new_users": ["new_users", "new_users_ads", "new_users_organic"],
        "channel": ["users", "ads", "organic"],
    },
}


def digest_lines(report: DataFrame, day: date) -> DataFrame:
    """Return the numbered headline metrics for `day`, each with its change and a formatted `line`."""
    metrics_df = report.withColumn("events", F.col("reactions") + F.col("messages"))
    metrics = [headline.metric for headline in HEADLINES]
    numbered_df = (
        day_over_day(metrics_df, metrics)
        .filter(F.col("date") == day)
        .withColumn(
            "line_no", F.array_position(F.lit(metrics), F.col("metric")).cast("int")
        )
    )
    return numbered_df.select(
        "date",
        "line_no",
        _headline_field("section").alias("section"),
        "metric",
        "value",
        F.when(_headline_field("compared"), F.col("change")).alias("change"),
        F.when(_headline_field("compared"), F.col("trend")).alias("trend"),
    ).withColumn("line", _format_line())


def build_digest_message(lines: DataFrame) -> DataFrame:
    """Build one `message` per date from `digest_lines`: a heading and three titled sections."""
    blocks = [F.concat(F.lit("Report for "), F.col("date").cast("string"))]
    for section, title in SECTION_TITLES.items():
        section_lines = (
            F.max(F.when(F.col("metric") == headline.metric, F.col("line")))
            for headline in HEADLINES
            if headline.section == section
        )
        blocks.append(F.concat_ws("\n", F.lit(title), *section_lines))
    return lines.groupBy("date").agg(F.concat_ws("\n\n", *blocks).alias("message"))


def build_chart_series(report: DataFrame) -> DataFrame:
    """Unpivot the report to one row per chart, panel, metric and date."""
    points = explode_records(
        {
            "chart": chart,
            "panel": panel,
            "metric": metric,
            "value": F.col(metric).cast("double"),
        }
        for chart, panels in CHARTS.items()
        for panel, metrics in panels.items()
        for metric in metrics
    )
    return report.select("date", points).select(
        "chart", "panel", "metric", "date", "value"
    )


def with_axis_labels(series: DataFrame) -> DataFrame:
    """Add a short `date_label` and `value_label` to `build_chart_series` output."""
    value = F.col("value")
    value_label = F.when(value >= 1000, format_thousands_label(value)).otherwise(
        format_number_label(value, 1)
    )
    return series.withColumns(
        {"date_label": F.date_format("date", "MM-dd"), "value_label": value_label}
    )


def _headline_field(field: str) -> Column:
    """Look up a headline field by the row's `line_no`."""
    values = F.lit([getattr(headline, field) for headline in HEADLINES])
    return F.element_at(values, F.col("line_no"))


def _format_line() -> Column:
    value = F.col("value")
    value_label = F.when(
        _headline_field("is_ratio"), format_number_label(value, 1)
    ).otherwise(format_number_label(value))
    markers = F.map_from_arrays(
        F.lit(list(TREND_MARKERS)), F.lit(list(TREND_MARKERS.values()))
    )
    marker = F.try_element_at(markers, F.col("trend"))
    change_label = F.concat_ws(
        " ", format_percent_label(F.col("change"), signed=True), marker
    )
    return F.concat_ws(
        " ",
        F.concat(_headline_field("label"), F.lit(":")),
        F.coalesce(value_label, F.lit("n/a")),
        F.when(marker.isNotNull(), F.format_string("(%s)", change_label)),
    )
