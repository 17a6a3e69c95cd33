"""Test that every query expressible in SQL matches its reference SQL."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.checks import assert_matches_sql

TOPICS = (
    "summary",
    "ingest",
    "reports",
    "alerts",
    "experiments",
    "distributions",
    "streams",
)


def collect_query_cases(*topics: str) -> list:
    """Pair each SQL statement in `<topic>_sql` with the query of the same name in `<topic>`."""
    return [
        pytest.param(getattr(import_module(module), name.lower()), sql, id=name.lower())
        for module in (f"feedscope.queries.{topic}" for topic in topics)
        for name, sql in vars(import_module(f"{module}_sql")).items()
        if name.isupper()
        and callable(getattr(import_module(module), name.lower(), None))
    ]


@pytest.mark.parametrize("tables", ["sf0.01", "tricky"])
@pytest.mark.parametrize(("query", "sql"), collect_query_cases(*TOPICS))
def test_query_matches_sql(spark, data_dirs, query, sql, tables):
    data_dir = data_dirs[tables]
    assert assert_matches_sql(query(spark, data_dir), sql, data_dir) > 0


@pytest.mark.parametrize(("query", "sql"), collect_query_cases(*TOPICS))
def test_query_matches_sql_without_events(spark, data_dirs, query, sql):
    assert_matches_sql(query(spark, data_dirs["empty"]), sql, data_dirs["empty"])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        *collect_query_cases("experiments", "distributions"),
        *(
            case
            for case in collect_query_cases("summary")
            if case.id == "daily_summary_late_merge"
        ),
        *(case for case in collect_query_cases("alerts") if case.id == "alert_causes"),
        *(
            case
            for case in collect_query_cases("reports")
            if case.id == "top_posts_daily"
        ),
    ],
)
def test_plan_for_large_data_matches_sql(spark, data_dirs, query, sql):
    assert_matches_sql(query(spark, data_dirs["tricky"]), sql, data_dirs["tricky"])
