"""Join large DataFrames to lookup tables on keys that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from feedscope.session import get_shuffle_partitions
from feedscope.workspace import materialize

BROADCAST_BYTES = 64 * 2**20
SALT_BUCKETS = 32

# Estimated per-row overhead and per-value size in a broadcast table.
_ROW_BYTES, _VALUE_BYTES = 64, 8


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    lookup_rows: int | None = None,
) -> DataFrame:
    """Inner equi-join `rows` to `lookup` without shuffling a hot key to a single task.

    The lookup's size is estimated from its data unless the caller passes `lookup_rows`, an upper
    bound on the row count that is only valid for numeric lookups. A small lookup is broadcast. A
    large one is replicated once per salt, and `rows` is salted by source partition ID, which also
    spreads duplicate rows. There are at least SALT_BUCKETS salts; on a large cluster, as many as
    keep each task's portion of the lookup within BROADCAST_BYTES.
    """
    if lookup_rows is None:
        lookup = materialize(lookup)
        lookup_bytes = _estimate_lookup_bytes(lookup)
    else:
        lookup_bytes = lookup_rows * (_ROW_BYTES + _VALUE_BYTES * len(lookup.columns))
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(on))
    num_salts = max(
        SALT_BUCKETS,
        get_shuffle_partitions(rows.sparkSession)
        * BROADCAST_BYTES
        // max(lookup_bytes, 1),
    )
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"]).drop("_salt")


def join_group_stats(
    rows: DataFrame, stats: DataFrame, by: Sequence[str], max_groups: int | None = None
) -> DataFrame:
    """Join each row to its group's statistics using a null-safe join key.

    Rows without matching statistics are dropped. `max_groups` is `join_lookup`'s `lookup_rows`.
    """
    join_key = F.struct(*by)
    lookup = stats.withColumn("_group", join_key).drop(*by)
    joined = join_lookup(
        rows.withColumn("_group", join_key), lookup, ["_group"], max_groups
    )
    return joined.drop("_group")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup and add a broadcast hint if it is small. Assumes no join key skew."""
    lookup = materialize(lookup)
    return (
        F.broadcast(lookup)
        if _estimate_lookup_bytes(lookup) <= BROADCAST_BYTES
        else lookup
    )


def _estimate_lookup_bytes(lookup: DataFrame) -> int:
    """Estimate the lookup's broadcast size on each executor, in bytes."""
    row_bytes = _ROW_BYTES + _estimate_value_bytes(
        F.struct(*lookup.columns), lookup.schema
    )
    return lookup.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    fixed_bytes = F.lit(_VALUE_BYTES)
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            fixed_bytes,
        )
    if isinstance(kind, (StringType, BinaryType, ArrayType, MapType)):
        return fixed_bytes + F.zeroifnull(F.octet_length(value.cast("string")))
    return fixed_bytes
