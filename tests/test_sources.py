"""Tests for reading logs from different sources and loading them into tables."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedscope import workspace
from feedscope.operators.filters import filter_by_date
from feedscope.plans import ingest
from feedscope.sources.logs import conform_feed, read_feed, read_messages, stream_feed
from feedscope.sources.schemas import FEED_SCHEMA, SchemaError
from feedscope.sources.sql import sql_query
from tests.checks import assert_rows
from tests.tables import make_event, make_logs, message, parse_utc

FEED = [
    make_event(1, "2022-03-13 02:30"),
    *[make_event(2, "2022-07-02", None, os=None, age=-1)] * 2,
]
MESSAGES = [message(1, None, "2022-07-02"), message(2, 1, "2022-07-03")]


@pytest.mark.parametrize("read", [read_feed, stream_feed])
def test_schema_error_reports_all_mismatches(spark, tmp_path, read):
    feed = make_logs(spark, FEED).feed
    feed.drop("os").withColumn("time", F.lit("noon")).write.parquet(
        str(tmp_path / "feed")
    )
    with pytest.raises(
        SchemaError, match="feed: column time is string.*; column os is missing"
    ):
        read(spark, str(tmp_path / "feed"))


def test_compatible_types_are_cast_to_feed_schema(spark, tmp_path):
    feed = make_logs(spark, FEED[:1]).feed
    source_df = feed.withColumns(
        {
            "user_id": F.col("user_id").cast("decimal(20,0)"),
            "gender": F.col("gender").cast("tinyint"),
            "time": F.lit("2022-03-13 02:30").cast("timestamp_ntz"),
            "unused": F.lit(0),
        }
    )
    assert conform_feed(source_df).schema.simpleString() == FEED_SCHEMA.simpleString()
    assert_rows(conform_feed(source_df), feed)
    source_df.write.parquet(str(tmp_path / "feed"))
    assert_rows(
        filter_by_date(read_feed(spark, str(tmp_path / "feed")), date(2022, 3, 13)),
        feed,
    )


def test_parameter_binding_prevents_sql_injection(spark):
    logs = make_logs(spark, FEED, MESSAGES)
    sql = "SELECT count(*) FROM feed_actions WHERE os = :os AND time < :before"
    # The second value simulates a SQL injection attempt.
    for os, expected_count in (("iOS", 1), ("' OR true --", 0)):
        assert_rows(
            sql_query(logs, sql, {"os": os, "before": parse_utc("2022-08-01")}),
            [(expected_count,)],
        )
    aliases_df = sql_query(
        logs, "SELECT max(receiver_id), max(reciever_id) FROM message_actions"
    )
    assert_rows(aliases_df, [(1, 1)])


@pytest.mark.parametrize("in_catalog", [False, True])
def test_event_store_load_is_idempotent(spark, tmp_path, in_catalog):
    logs = make_logs(spark, FEED, MESSAGES)
    location = "table:store" if in_catalog else str(tmp_path)
    for _ in range(2):
        ingest.load_event_store(logs, location)
    for stored_df, source_df in zip(ingest.read_event_store(spark, location), logs):
        assert_rows(stored_df.drop("event_date"), source_df)


def test_ingest_export_loads_valid_rows_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # Synthetic lines; the second is intentionally truncated.
    lines = ["1\t1\tview\t2022-03-13 02:30:00\t0\t20\tiOS\tads\t1", "1\t1\tvi"]
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line_id long, line_text string"
    )
    for export in ("monday", "tuesday", "monday"):
        result = ingest.ingest_export(lines_df, str(tmp_path), export)

    assert_rows(result.select("line_id", "status"), [(0, "ok"), (1, "field_count")])
    stored_df = read_feed(spark, ingest.feed_location(str(tmp_path)))
    assert_rows(stored_df.drop("event_date"), make_logs(spark, FEED[:1] * 2).feed)
    quarantine_df = spark.read.parquet(ingest.quarantine_location(str(tmp_path)))
    expected = [(export, lines[1], "field_count") for export in ("monday", "tuesday")]
    assert_rows(quarantine_df.select("export", "line_text", "status"), expected)


def test_scratch_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_scratch_path(spark, "job").startswith(f"{checkpoint_dir}/job-")
    materialized_df = workspace.materialize(spark.range(3))
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert workspace.materialize(materialized_df) is materialized_df


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )
