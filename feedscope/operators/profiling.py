"""Data profiling for flat tables: counts, missing values, duplicates, min/max and mean."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from feedscope.functions.labels import timestamp_label
from feedscope.functions.ratios import ratio
from feedscope.operators.reshape import union_by_name
from feedscope.session import get_shuffle_partitions

Renderer = Callable[[Column, DataType], Column]

# Duplicates are counted over all rows. The sample is only used to choose the partitioning.
SAMPLE_SHARE = 0.001
MAX_FREQUENT_ROWS = 1000
MIN_TASK_BYTES = 32 * 2**20
# Roughly what a task can sort in memory with Spark's default 1 GB heap.
MAX_TASK_BYTES = 384 * 2**20

# Estimated sort memory: fixed overhead per row, and bytes per value.
_ROW_BYTES, _VALUE_BYTES = 64, 8


def as_text(value: Column, kind: DataType) -> Column:
    """Format a min or max value as a string, with timestamps in UTC."""
    return (
        timestamp_label(value)
        if isinstance(kind, TimestampType)
        else value.cast("string")
    )


def as_number(value: Column, kind: DataType) -> Column:
    """Cast a numeric value to double; return null for other types."""
    return (value if isinstance(kind, NumericType) else F.lit(None)).cast("double")


def count_duplicate_rows(
    table: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count exact duplicate rows per group, excluding first occurrences. Nulls compare equal.

    Eagerly scans `table` once to choose the number of partitions.
    """
    occurrences = _count_row_occurrences(table)
    row_count = F.zeroifnull(F.sum("_copies"))
    duplicate_count = row_count - F.count("*")
    return occurrences.groupBy(*by).agg(
        row_count.alias("row_count"),
        duplicate_count.alias("duplicated_count"),
        ratio(duplicate_count, row_count).alias("duplicated_pct"),
        F.max("_copies").alias("max_copies"),
    )


def profile_columns(
    table: DataFrame, by: Sequence[str] = (), show: Renderer = as_text
) -> DataFrame:
    """Return exact statistics per group and non-grouping column. NaN counts as missing.

    Columns of the same type are profiled together using value counts. This reads each column once
    and compares values in their native type, whereas a distinct count per column would replicate
    every row once per column.
    """
    names_by_type = defaultdict(list)
    for field in table.schema:
        if field.name not in by:
            names_by_type[field.dataType].append(field.name)
    return union_by_name(
        *(
            _profile_columns_of_type(table, by, *type_group, show)
            for type_group in names_by_type.items()
        )
    )


def profile_table(table: DataFrame) -> DataFrame:
    """Extend `profile_columns` with types, duplicate counts and a missing-value rank, `place`."""
    types = F.create_map(*(F.lit(text) for column in table.dtypes for text in column))
    columns = count_duplicate_rows(table).select(
        F.explode(types).alias("column_name", "column_type"),
        "duplicated_count",
        "duplicated_pct",
    )
    count_cols = ["row_count", "unique_count", "nan_count"]
    profiles = columns.join(profile_columns(table), "column_name", "left").fillna(
        0, count_cols
    )
    row = F.struct(
        (-F.col("nan_count")).alias("order"),
        "column_name",
        "column_type",
        *count_cols,
        "nan_pct",
        "duplicated_count",
        "duplicated_pct",
        "min_value",
        "max_value",
        "mean",
    )
    # The collected list stays small: one entry per column of the table.
    sorted_profiles = profiles.agg(F.sort_array(F.collect_list(row)).alias("rows"))
    ranked = sorted_profiles.select(F.posexplode("rows").alias("index", "row"))
    return ranked.select("row.*", (F.col("index") + 1).alias("place")).drop("order")


def _count_row_occurrences(table: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `_copies`.

    `groupBy` builds a map-side hash table for each input split. When most rows are distinct, that
    table spills without reducing the shuffle, so rows are shuffled unaggregated and counted in
    sorted order. Very frequent rows still use `groupBy` to avoid skewing a single task.
    """
    if not all(_is_hashable(field.dataType) for field in table.schema):
        return _count_by_grouping(table)
    row_hash = F.xxhash64(*map(_quoted_col, table.columns))
    size, frequent_hashes = _estimate(table, row_hash)
    is_frequent = row_hash.isin(frequent_hashes)
    infrequent_rows = table.filter(~is_frequent).repartition(
        _estimate_num_partitions(table.sparkSession, size), row_hash
    )
    return union_by_name(
        _count_by_sorting(infrequent_rows, row_hash),
        _count_by_grouping(table.filter(is_frequent)),
    )


def _count_by_grouping(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*map(_quoted_col, rows.columns)).agg(
        F.count("*").alias("_copies")
    )


def _count_by_sorting(rows: DataFrame, row_hash: Column) -> DataFrame:
    """Count row occurrences, sorting by hash for speed and by all columns to resolve collisions."""
    window = Window.partitionBy(row_hash, *map(_quoted_col, rows.columns)).orderBy(
        F.lit(0)
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    occurrences = F.when(
        F.row_number().over(window) == 1, F.count("*").over(unbounded_window)
    )
    return rows.withColumn("_copies", occurrences).filter(F.col("_copies").isNotNull())


def _estimate(table: DataFrame, row_hash: Column) -> tuple[int, list[int]]:
    """Estimate the in-memory bytes of `table` and find hashes of rows that would cause skew."""
    variable_width_cols = (
        f.name for f in table.schema if isinstance(f.dataType, (StringType, BinaryType))
    )
    fixed_bytes = F.lit(_ROW_BYTES + _VALUE_BYTES * len(table.columns))
    row_bytes = sum(
        (
            F.zeroifnull(F.octet_length(_quoted_col(name)))
            for name in variable_width_cols
        ),
        fixed_bytes,
    )
    largest_groups = (
        table.sample(SAMPLE_SHARE, seed=0)
        .select(row_hash.alias("hash"), row_bytes.alias("bytes"))
        .rollup("hash")
        .agg(F.ceil(F.sum("bytes") / SAMPLE_SHARE).alias("bytes"))
        .orderBy(F.desc("bytes"))
        .head(1 + MAX_FREQUENT_ROWS)
    )
    bytes_by_hash = dict(largest_groups)
    total_bytes = bytes_by_hash.pop(None, 0)
    return total_bytes, [
        hash_value
        for hash_value, size in bytes_by_hash.items()
        if size > MIN_TASK_BYTES
    ]


def _estimate_num_partitions(spark: SparkSession, size: int) -> int:
    """Choose a partition count for `size` bytes, within the per-task size limits.

    Above the bypass merge threshold, Spark buffers each input split during the shuffle write. The
    threshold is only exceeded if the session already exceeds it or partitions would be too large.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    preferred = max(bypass_threshold, get_shuffle_partitions(spark))
    min_partitions = size // MAX_TASK_BYTES + 1
    max_partitions = size // MIN_TASK_BYTES + 1
    return max(min_partitions, min(preferred, max_partitions))


def _is_hashable(kind: DataType) -> bool:
    """Return whether equal values always share a hash; false for collated or nested types."""
    return (
        kind == StringType()
        if isinstance(kind, StringType)
        else isinstance(kind, AtomicType)
    )


def _profile_columns_of_type(
    table: DataFrame,
    by: Sequence[str],
    kind: DataType,
    names: list[str],
    show: Renderer,
) -> DataFrame:
    unpivoted = table.select(
        *by, F.posexplode(F.array(*map(_quoted_col, names))).alias("_at", "_value")
    )
    value, row_count = F.col("_value"), F.col("_rows")
    if isinstance(kind, (FloatType, DoubleType)):
        unpivoted = unpivoted.withColumn("_value", F.when(~F.isnan(value), value))
    non_null_count = F.sum(F.when(value.isNotNull(), row_count).otherwise(0))
    null_count = F.sum(row_count) - non_null_count
    aggregations = {
        "row_count": non_null_count,
        "unique_count": F.count(value),
        "nan_count": null_count,
        "nan_pct": ratio(null_count, F.sum(row_count)),
        "min_value": show(F.min(value), kind),
        "max_value": show(F.max(value), kind),
        "mean": ratio(_weighted_sum(value, kind, row_count), non_null_count),
    }
    return (
        unpivoted.groupBy(*by, "_at", "_value")
        .agg(F.count("*").alias("_rows"))
        .groupBy(*by, "_at")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(*by, F.lit(names)[F.col("_at")].alias("column_name"), *aggregations)
    )


def _weighted_sum(value: Column, kind: DataType, rows: Column) -> Column:
    """Sum `value * rows`, using decimals for integers as doubles lose precision on 64-bit IDs."""
    if isinstance(kind, IntegralType):
        return F.sum(value.cast("decimal(19,0)") * rows.cast("decimal(18,0)")).cast(
            "double"
        )
    return F.sum(as_number(value, kind) * rows)


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so that the name may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")
