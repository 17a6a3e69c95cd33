"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for bin packing with variable size and cost (Crainic et al. 2011).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedscope.workspace import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_POOL = 10_000

_PLACEMENT_COLUMNS = ("sequence_id", "capacity", "offset", "sequence_tokens")


def estimate_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_parity: int = 65_536,
) -> dict[int, float]:
    """Estimate the cost, in tokens, of one sequence of each length.

    The cost is a fixed overhead, plus a linear per-token term, plus a quadratic attention term
    that equals the linear term at a length of `attention_parity`.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def resolve_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    """Validate and return the costs by length, defaulting to `estimate_training_costs`."""
    costs = dict(estimate_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "sequence lengths must be positive, and there must be at least one"
        )
    return costs


def piece_starts(n_tokens: Column, max_length: int) -> Column:
    """Return the start offsets of a document's pieces. An empty document still has one piece."""
    return F.sequence(
        F.lit(0), F.greatest(n_tokens.cast("long") - 1, F.lit(0)), F.lit(max_length)
    )


def pack_documents(
    lengths_df: DataFrame,
    costs: Mapping[int, float] | None = None,
    separator_tokens: int = 1,
    pieces_per_pool: int = PIECES_PER_POOL,
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Pack `lengths_df` (`doc_id`, `n_tokens`) into sequences, returning one row per piece.

    `costs` maps each allowed sequence length to its cost. A document ends with `separator_tokens`,
    and is split only if it exceeds the maximum length. Each output row assigns `n_tokens` tokens
    of `doc_id`, starting at `token_start`, to `offset` in `sequence_id`. That sequence has length
    `capacity`, of which `sequence_tokens` are used. `identity` lists the document's key columns,
    if `doc_id` alone is not sufficient.

    Pieces are hash-partitioned into pools of about `pieces_per_pool`, each packed in one task, so
    the result is independent of input order and partitioning. Null or negative counts are treated
    as 0, and empty pieces are still assigned. Duplicate rows and null ids are all packed.
    """
    costs = resolve_costs(costs)
    pieces_df = materialize(
        _split_into_pieces(lengths_df, identity, max(costs), separator_tokens)
    )
    n_pools = max(
        1, -(-(pieces_df.agg(F.sum("copies")).first()[0] or 0) // pieces_per_pool)
    )
    exploded_df = pieces_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    pool_id = F.pmod(
        F.xxhash64(*identity, "token_start", "n_tokens", "copy"), F.lit(n_pools)
    )
    pooled_df = exploded_df.select(
        *identity, "token_start", "n_tokens", pool_id.alias("pool")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in (*identity, "token_start")]
        pool = pool.sort_by([("n_tokens", "descending"), *tie_breakers])
        bin_ids, *rest = pack_best_fit(pool["n_tokens"].to_pylist(), costs)
        placement = [(pool["pool"].to_numpy() << 32) + bin_ids, *rest]
        return pa.table(
            [*pool.columns[:-1], *placement],
            [*pool.column_names[:-1], *_PLACEMENT_COLUMNS],
        )

    new_fields = [StructField(name, LongType()) for name in _PLACEMENT_COLUMNS]
    return pooled_df.groupBy("pool").applyInArrow(
        pack_pool, StructType(pooled_df.schema.fields[:-1] + new_fields)
    )


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Return each item's bin id, bin capacity, offset and bin load, given descending `sizes`.

    Each item goes into the open bin, of any capacity, where it leaves the least free space. If
    none fits, a new bin is opened with the capacity that has the lowest cost per token. Finally,
    each bin is resized to the cheapest capacity that fits its load.
    """
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_bins: list[tuple[int, int]] = []
    loads, bin_ids, offsets = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(length for length in by_unit_cost if length >= size)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        insort(open_bins, (free_space - size, bin_id))
    capacities = [
        next(length for length in by_cost if length >= load) for load in loads
    ]
    return (
        np.array(bin_ids),
        np.take(capacities, bin_ids),
        np.array(offsets),
        np.take(loads, bin_ids),
    )


def _split_into_pieces(
    lengths_df: DataFrame,
    identity: Sequence[str],
    max_length: int,
    separator_tokens: int,
) -> DataFrame:
    """Split documents and return the distinct pieces, with each one's count in `copies`."""
    total_tokens = (
        F.greatest(F.col("n_tokens").cast("long"), F.lit(0)) + separator_tokens
    )
    starts = F.explode(piece_starts(total_tokens, max_length)).alias("token_start")
    pieces_df = lengths_df.select(*identity, total_tokens.alias("total"), starts)
    size = F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    by_piece = pieces_df.groupBy(*identity, "token_start", size.alias("n_tokens"))
    return by_piece.agg(F.count("*").alias("copies"))
