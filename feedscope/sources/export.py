"""Parse the event database's TSV export into typed feed rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampType

from feedscope.sources.schemas import FEED_SCHEMA

STATUS_OK = "ok"
NULL_MARKER = r"\N"

# Spark's casts accept padding, signs and partial dates, so validate the exact format first.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_feed_export(lines_df: DataFrame) -> DataFrame:
    """Parse `line_text`, adding a `status` column and the nine feed columns to each row.

    The status is the first matching error out of "field_count", "missing_key" (null user_id or
    time), "bad_number" and "bad_time", or "ok" if none match. Feed columns are null for invalid
    lines. Fields are not trimmed or unquoted, and malformed lines never fail the job.
    """
    split_df = lines_df.withColumn("fields", F.split("line_text", "\t", -1))
    raw_cols = {
        name: F.nullif(F.get("fields", index), F.lit(NULL_MARKER))
        for index, name in enumerate(FEED_SCHEMA.names)
    }
    parsed_df = split_df.withColumns(
        {f.name: _parse_field(raw_cols[f.name], f.dataType) for f in FEED_SCHEMA}
    )

    invalid_number_conditions = (
        raw_cols[field.name].isNotNull() & F.col(field.name).isNull()
        for field in FEED_SCHEMA
        if isinstance(field.dataType, IntegralType)
    )
    status = (
        F.when(~F.array_size("fields").eqNullSafe(len(FEED_SCHEMA)), "field_count")
        .when(raw_cols["user_id"].isNull() | raw_cols["time"].isNull(), "missing_key")
        .when(reduce(or_, invalid_number_conditions), "bad_number")
        .when(F.col("time").isNull(), "bad_time")
        .otherwise(STATUS_OK)
    )
    feed_cols = (
        F.when(F.col("status") == STATUS_OK, F.col(name)).alias(name)
        for name in FEED_SCHEMA.names
    )
    return parsed_df.withColumn("status", status).select(
        *lines_df.columns, "status", *feed_cols
    )


def _parse_field(raw_col: Column, data_type: DataType) -> Column:
    """Parse a string column as `data_type`, returning null for invalid values."""
    if isinstance(data_type, IntegralType):
        return F.when(raw_col.rlike(_INTEGER_PATTERN), raw_col.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        return F.when(
            raw_col.rlike(_TIMESTAMP_PATTERN),
            F.concat(raw_col, F.lit("Z")).try_cast(data_type),
        )
    return raw_col
