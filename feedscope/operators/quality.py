"""Daily data quality checks on the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.clock import event_date
from feedscope.functions.events import FEED, MESSAGES
from feedscope.operators.profiling import count_duplicate_rows
from feedscope.operators.reshape import union_logs, explode_records, union_by_name

# Accepted values per report dimension. Rows with other values are omitted from its breakdown.
EXPECTED_VALUES = {
    "gender": [0, 1],
    "os": ["iOS", "Android"],
    "source": ["ads", "organic"],
    "action": ["view", "like"],
}


def event_quality_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count null and unexpected values per product, day and checked column."""
    checks = explode_records(
        {
            "column_name": name,
            "missing": F.col(name).isNull(),
            "unexpected": F.when(
                ~F.col(name).isin(expected), F.col(name).cast("string")
            ),
        }
        for name, expected in EXPECTED_VALUES.items()
    )
    row_count = F.col("count")
    unexpected = F.col("unexpected")
    return (
        union_logs(feed, messages)
        .groupBy("product", event_date().alias("date"), *EXPECTED_VALUES)
        .count()
        .select("product", "date", "count", checks)
        .filter((F.col("product") == FEED) | (F.col("column_name") != "action"))
        .groupBy("product", "date", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.col("missing"), row_count).otherwise(0)).alias("null_count"),
            F.sum(F.when(unexpected.isNotNull(), row_count).otherwise(0)).alias(
                "unexpected_count"
            ),
            F.countDistinct(unexpected).alias("unexpected_values"),
        )
    )


def duplicates_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count exact duplicate rows per product and day."""
    return union_by_name(
        *(
            count_duplicate_rows(
                log, by=[F.lit(product).alias("product"), event_date().alias("date")]
            )
            for product, log in ((FEED, feed), (MESSAGES, messages))
        )
    )
