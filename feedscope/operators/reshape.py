"""DataFrame reshaping helpers: unions, unpivoting and date spines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.events import FEED, MESSAGES


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the feed and message logs, tagging each row with its `product`."""
    return union_by_name(
        feed.select(F.lit(FEED).alias("product"), "*"),
        messages.select(F.lit(MESSAGES).alias("product"), "*"),
    )


def to_long(
    df: DataFrame, id_cols: Sequence[str], metrics: Iterable[str], name: str = "metric"
) -> DataFrame:
    """Unpivot `metrics` into rows holding the metric's name and its `value` as a double."""
    values = [F.col(metric).cast("double").alias(metric) for metric in metrics]
    return df.unpivot(list(id_cols), values, name, "value")


def explode_records(records: Iterable[dict[str, object]]) -> Column:
    """Return a generator column that emits one row per record; values are columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per `date` from the earliest to the latest in `df`, inclusive."""
    date_range = df.agg(F.sequence(F.min("date"), F.max("date")).alias("dates"))
    return date_range.select(F.explode("dates").alias("date"))


def preview(df: DataFrame, n: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows sorted on `by`, which defaults to all columns, left to right."""
    return df.orderBy(*(by or range(1, len(df.columns) + 1))).limit(n)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism by `keys`, which default to all columns.

    Intended for small inputs with expensive per-row work: Spark sizes tasks by input bytes and
    would otherwise process all rows in a single task.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions, *(keys or df.columns))
