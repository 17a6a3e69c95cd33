"""Ad hoc SQL queries over the event logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.sources.logs import RAW_RECEIVER_COLUMN, Logs


def sql_query(
    logs: Logs, text: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run Spark SQL against the temporary views `feed_actions` and `message_actions`.

    Values in `parameters` are bound to `:name` markers, never interpolated into the SQL text.
    The recipient is available as both `receiver_id` and the raw log's `reciever_id`.
    """
    logs.feed.createOrReplaceTempView("feed_actions")
    messages_df = logs.messages.withColumn(RAW_RECEIVER_COLUMN, F.col("receiver_id"))
    messages_df.createOrReplaceTempView("message_actions")
    return logs.feed.sparkSession.sql(text, args=dict(parameters or {}))
