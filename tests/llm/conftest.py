"""Fixture that captures an operator's intermediate query plans."""

from __future__ import annotations

import pytest

from tests.llm.corpus import get_query_plan


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame checkpointed or written during the test."""
    df_class = type(spark.range(0))
    captured_plans = []

    def capture_plan(method):
        return lambda df: captured_plans.append(get_query_plan(df)) or method(df)

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return captured_plans
