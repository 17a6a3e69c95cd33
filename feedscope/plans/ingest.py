"""Jobs that ingest raw events into date-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.clock import event_date
from feedscope.functions.events import FEED, MESSAGES
from feedscope.operators.reshape import union_logs
from feedscope.sources.export import STATUS_OK, parse_feed_export
from feedscope.sources.logs import Logs, conform_feed, conform_messages
from feedscope.sources.schemas import FEED_SCHEMA
from feedscope.sources.tables import Table, read_location


def load_event_store(logs: Logs, location: str) -> DataFrame:
    """Write both logs to one activity table, overwriting the matching date partitions.

    Returns a summary with the row count, distinct users, distinct targets (posts or recipients)
    and time range for each product and stored date.
    """
    activity = union_logs(*logs).withColumn("event_date", event_date())
    table = Table.like(activity, location, "event_date", bulky=True)
    table.create().replace(activity)
    return (
        table.read()
        .groupBy("product", "event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("user_id").alias("users"),
            F.countDistinct(F.coalesce("post_id", "receiver_id")).alias("targets"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def read_event_store(spark: SparkSession, location: str) -> Logs:
    """Read the activity table as feed and message logs that support partition pruning by date."""
    activity = read_location(spark, location)
    feed, messages = (
        activity.filter(F.col("product") == product) for product in (FEED, MESSAGES)
    )
    return Logs(conform_feed(feed, location), conform_messages(messages, location))


def ingest_export(lines: DataFrame, folder: str, export: str) -> DataFrame:
    """Parse and store a text export; return each `line_id` with its stored status and values.

    Writes two tables in one pass: the typed feed at `feed_location(folder)`, and invalid lines
    with their text and status at `quarantine_location(folder)`. Rows are partitioned by the
    `export` name, so re-ingesting the same lines is idempotent.
    """
    is_valid = F.col("status") == STATUS_OK
    routed = parse_feed_export(lines).withColumns(
        {
            "line_text": F.when(~is_valid, F.col("line_text")),
            "table": F.when(is_valid, "feed").otherwise("quarantine"),
            "event_date": event_date(),
            "export": F.lit(export),
        }
    )
    tables = Table.like(routed, folder, "table", "event_date", "export", bulky=True)
    tables.replace(routed)
    stored = tables.read().filter(F.col("export") == export)
    return stored.select("line_id", "status", *FEED_SCHEMA.names)


def feed_location(folder: str) -> str:
    """Return the path where `ingest_export` writes valid rows, for use with `read_feed`."""
    return f"{folder}/table=feed"


def quarantine_location(folder: str) -> str:
    """Return the path where `ingest_export` writes invalid lines."""
    return f"{folder}/table=quarantine"
