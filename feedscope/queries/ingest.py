"""Raw log ingestion, data quality checks and ad hoc SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscope.operators import profiling, quality
from feedscope.plans import ingest
from feedscope.queries import dataset
from feedscope.sources.logs import read_export
from feedscope.sources.sql import sql_query
from feedscope.workspace import new_scratch_path

# An ad hoc Spark SQL query. A null bound leaves that end of the time range unbounded.
PRODUCT_OVERLAP = """
WITH uses AS (
    SELECT time, user_id, true AS is_feed FROM feed_actions
    UNION ALL
    SELECT time, user_id, false FROM message_actions
), user_days AS (
    SELECT date_from_unix_date(int(floor(unix_seconds(time) / 86400))) AS date, user_id,
           bool_or(is_feed) AS reads, bool_or(NOT is_feed) AS writes
    FROM uses
    WHERE (:since IS NULL OR time >= :since) AND (:before IS NULL OR time < :before)
    GROUP BY ALL
)
SELECT date,
       count_if(NOT writes) AS feed_only,
       count_if(NOT reads) AS messages_only,
       count_if(reads AND writes) AS both_products
FROM user_days
GROUP BY date
"""


def event_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both logs to one activity table partitioned by day and summarize its contents."""
    return ingest.load_event_store(
        dataset.logs(spark, data_dir), new_scratch_path(spark, "activity")
    )


def feed_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported text into typed feed rows, quarantining malformed lines with a reason."""
    lines_df = read_export(spark, dataset.table_path(data_dir, "feed_export"))
    return ingest.ingest_export(
        lines_df, new_scratch_path(spark, "export"), export="feed_export"
    )


def sql_product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users of the feed only, messages only or both products, using Spark SQL."""
    unbounded_range = {"since": None, "before": None}
    return sql_query(dataset.logs(spark, data_dir), PRODUCT_OVERLAP, unbounded_range)


def event_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unexpected values per log, day and column."""
    return quality.event_quality_daily(*dataset.logs(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows per log and day, excluding first occurrences."""
    return quality.duplicates_daily(*dataset.logs(spark, data_dir))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the feed log."""
    return profiling.profile_table(dataset.feed(spark, data_dir))
