"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedscope.session import build_session, temporary_settings
from tests.tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # The same query plans run on several datasets, each with many tiny partitions.
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # A large, fractional UTC offset with DST exposes any dependence on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class DataDirs(dict):
    """Dataset directories by name. Only sample datasets, such as "sf0.01", need TEST_DATA_DIR."""

    def __missing__(self, scale: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> DataDirs:
    return DataDirs(
        tricky=write_edge_case_tables(tmp_path_factory.mktemp("tricky")),
        empty=write_empty_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-data code paths: many partitions, no broadcasts, no inlined value lists."""
    monkeypatch.setattr("feedscope.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("feedscope.operators.experiments.MAX_LISTED_EXPERIMENTS", 0)
    monkeypatch.setattr("feedscope.operators.filters.MAX_PERIODS", 1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "13",
    }
    with temporary_settings(spark, settings):
        yield
