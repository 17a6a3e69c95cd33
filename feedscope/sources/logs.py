"""Readers for the feed log, the message log and related tables.

A location is either a Parquet path or "table:" followed by a catalog table name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from feedscope.sources.schemas import (
    EXPERIMENT_SCHEMA,
    EXPORT_SCHEMA,
    FEED_SCHEMA,
    MEASUREMENT_SCHEMA,
    MESSAGE_SCHEMA,
    conform_to_schema,
)
from feedscope.sources.tables import catalog_name, is_file, read_location

# The raw message log misspells receiver_id.
RAW_RECEIVER_COLUMN = "reciever_id"

_RAW_MESSAGE_SCHEMA = StructType(
    [
        StructField(f.name.replace("receiver_id", RAW_RECEIVER_COLUMN), f.dataType)
        for f in MESSAGE_SCHEMA
    ]
)


class Logs(NamedTuple):
    """The feed and message logs, as batch or streaming DataFrames."""

    feed: DataFrame
    messages: DataFrame


def conform_feed(df: DataFrame, location: str = "feed") -> DataFrame:
    """Validate and cast feed data from any source. Each row is one view or like."""
    return conform_to_schema(df, FEED_SCHEMA, location, *_date_partition_columns(df))


def conform_messages(df: DataFrame, location: str = "messages") -> DataFrame:
    """Validate and cast message data from any source, accepting either spelling of receiver_id."""
    renamed_df = df.withColumnRenamed(RAW_RECEIVER_COLUMN, "receiver_id")
    return conform_to_schema(
        renamed_df, MESSAGE_SCHEMA, location, *_date_partition_columns(df)
    )


def read_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read the feed log."""
    return conform_feed(read_location(spark, location), location)


def read_messages(spark: SparkSession, location: str) -> DataFrame:
    """Read the message log."""
    return conform_messages(read_location(spark, location), location)


def read_logs(spark: SparkSession, feed: str, messages: str) -> Logs:
    """Read the feed and message logs."""
    return Logs(read_feed(spark, feed), read_messages(spark, messages))


def read_experiments(spark: SparkSession, location: str) -> DataFrame:
    """Read experiment definitions, each with a date range and control and treatment groups."""
    return conform_to_schema(
        read_location(spark, location), EXPERIMENT_SCHEMA, location
    )


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the feed export as numbered TSV lines."""
    return conform_to_schema(read_location(spark, location), EXPORT_SCHEMA, location)


def read_measurements(spark: SparkSession, location: str) -> DataFrame:
    """Read measurement events, each with a timestamp, event type and value."""
    return conform_to_schema(
        read_location(spark, location), MEASUREMENT_SCHEMA, location
    )


def stream_feed(spark: SparkSession, location: str, **options: object) -> DataFrame:
    """Read the feed log as a file stream. `options` are passed to Spark's file source."""
    return conform_feed(_read_stream(spark, location, FEED_SCHEMA, options), location)


def stream_messages(spark: SparkSession, location: str, **options: object) -> DataFrame:
    """Read the message log as a file stream."""
    return conform_messages(
        _read_stream(spark, location, _RAW_MESSAGE_SCHEMA, options), location
    )


def stream_logs(
    spark: SparkSession, feed: str, messages: str, **options: object
) -> Logs:
    """Read the feed and message logs as streams."""
    return Logs(
        stream_feed(spark, feed, **options), stream_messages(spark, messages, **options)
    )


def _date_partition_columns(df: DataFrame) -> list[str]:
    """Keep `event_date` if the log is partitioned by date, so filters can prune partitions."""
    return ["event_date"] if ("event_date", "date") in df.dtypes else []


def _read_stream(
    spark: SparkSession, location: str, fallback_schema: StructType, options: dict
) -> DataFrame:
    # By default, Spark silently skips files more than a week older than the newest file.
    reader = spark.readStream.options(**{"maxFileAge": "36500d", **options})
    if name := catalog_name(location):
        return reader.table(name)
    try:
        existing_df = spark.read.parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return reader.schema(fallback_schema).parquet(location)
    if is_file(spark, location):
        # The streaming file source only accepts directories and glob patterns.
        parent_dir, separator, name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{name}}}"
    return reader.schema(existing_df.schema).parquet(location)
