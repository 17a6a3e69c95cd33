"""Random sampling of users without replacement, and A/A tests built on it.

Seeds derive from logical keys, never from a row's physical position. Results are therefore
deterministic for a given seed and input, regardless of row order, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedscope.operators.distributions import value_counts
from feedscope.operators.experiments import ARM_KEY, EXPERIMENT_KEY
from feedscope.operators.joins import broadcast_if_small
from feedscope.operators.ranking import OrderedGroups, top_n_per_group
from feedscope.operators.reshape import explode_records, repartition_across_cores
from feedscope.operators.significance import (
    ALPHA,
    SIDES,
    sample_moments,
    side_value,
    welch_from_moments,
)
from feedscope.session import register_pickle_by_value
from feedscope.workspace import materialize

register_pickle_by_value(__name__)

SEED = 0
SAMPLE_SIZE = 500
AA_REPLICATES = 10_000
# Maximum pages (position bins) per arm, used to range join sampled positions to their values.
PAGES = 2**16

# Initializing an RNG costs more than sampling one replicate, so several replicates share one.
_REPLICATES_PER_STREAM = 100


def seeded_hash(seed: int, *identity: Column | str) -> Column:
    """Return a deterministic, well-distributed 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(seed).cast("long"), *identity)


def generator(*keys: int) -> np.random.Generator:
    """Create an independent random number generator seeded by the given 64-bit keys."""
    return np.random.default_rng(np.array(keys, dtype=np.int64).view(np.uint32))


def subsample(
    units: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    by: Sequence[str] = ARM_KEY,
) -> DataFrame:
    """Sample up to `size` users per arm, adding a `draw` number and the arm size, `arm_users`.

    Selects the users with the smallest seeded hashes, which makes every subset equally likely.
    """
    units = materialize(units)
    sampled = top_n_per_group(
        units, by, [seeded_hash(seed, *by, "user_id"), "user_id"], size
    )
    arm_sizes = units.groupBy(*by).agg(F.count("*").alias("arm_users"))
    return sampled.withColumnRenamed("place", "draw").join(arm_sizes, list(by))


def aa_design(
    units: DataFrame, size: int = SAMPLE_SIZE, value: str = "ctr"
) -> DataFrame:
    """Return each experiment's `sample_size`, along with each side's group, `users` and `mean`.

    The sample size is `size`, or half the smaller arm if that arm has fewer than `size` users.
    """
    aggregations = []
    for side in SIDES:
        aggregations += [
            F.max(side_value(side, "exp_group")).alias(f"group_{side}"),
            F.count(side_value(side, value)).alias(f"users_{side}"),
            F.avg(side_value(side, value)).alias(f"mean_{side}"),
        ]
    min_arm_size = F.least("users_control", "users_treatment")
    sample_size = (
        F.when(min_arm_size >= size, size)
        .otherwise(F.floor(min_arm_size / 2))
        .cast("int")
    )
    return (
        units.groupBy(*EXPERIMENT_KEY)
        .agg(*aggregations)
        .withColumn("sample_size", sample_size)
    )


def aa_pvalues(
    units: DataFrame,
    replicates: int = AA_REPLICATES,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    value: str = "ctr",
) -> DataFrame:
    """Run Welch's t-test on a new sample of both arms for each `rep` of each experiment.

    Each replicate samples positions in an arm's sorted values and looks up the value at each.
    The cost scales with the total sample size, plus one aggregation to count users by value.
    """
    units = materialize(units)
    sampled_positions = _draw_samples(aa_design(units, size, value), replicates, seed)
    value_ranges = broadcast_if_small(_value_ranges_by_page(units, value))
    position = F.col("position")
    samples = sampled_positions.join(value_ranges, "page").filter(
        position.between(F.col("first"), F.col("last"))
    )
    return welch_from_moments(
        sample_moments(samples, [*EXPERIMENT_KEY, "rep", "sample_size"])
    )


def aa_rejection_rate(
    design: DataFrame, pvalues: DataFrame, replicates: int, alpha: float = ALPHA
) -> DataFrame:
    """Add `rejection_rate` to the `aa_design` output; expect about `alpha` for a valid split."""
    rate = F.count_if(F.col("p_value") < alpha) / replicates
    rates = pvalues.groupBy(*EXPERIMENT_KEY).agg(rate.alias("rejection_rate"))
    return design.join(rates, list(EXPERIMENT_KEY), "left").fillna(
        0, ["rejection_rate"]
    )


def aa_uniformity(design: DataFrame, pvalues: DataFrame, replicates: int) -> DataFrame:
    """Return the share of replicates with a p-value below each level from 1% to 100%."""
    levels = F.explode(F.sequence(F.lit(1), F.lit(100)))
    by = [*EXPERIMENT_KEY, "level_pct"]
    share = F.count_if(F.col("p_value") < F.col("level_pct") / 100) / replicates
    shares = (
        pvalues.withColumn("level_pct", levels)
        .groupBy(*by)
        .agg(share.alias("share_below"))
    )
    level_grid = design.withColumn("level_pct", levels).select(*by, "sample_size")
    return level_grid.join(shares, by, "left").fillna(0, ["share_below"])


def _page_number(position: str, users: str) -> Column:
    return F.floor(F.col(position) / F.ceil(F.col(users) / PAGES))


def _page_key(page_number: Column) -> Column:
    """Build a 64-bit join key for an arm's page; several times faster than a three-column key."""
    return F.xxhash64(*ARM_KEY).bitwiseXOR(page_number)


def _value_ranges_by_page(units: DataFrame, value: str) -> DataFrame:
    """Return each distinct `value` with its `first` and `last` position, per `page` it spans."""
    sorted_counts = OrderedGroups(
        value_counts(units, value, ARM_KEY), ARM_KEY, ["value"]
    )
    page_numbers = F.sequence(
        _page_number("first", "count_total"), _page_number("last", "count_total")
    )
    return (
        sorted_counts.with_running_totals("count")
        .withColumnRenamed("count_before", "first")
        .withColumn("last", F.col("first") + F.col("count") - 1)
        .withColumn("number", F.explode(page_numbers))
        .select(_page_key(F.col("number")).alias("page"), "first", "last", "value")
    )


def _draw_samples(design: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Return one row per replicate, side and sampled `position`, with its `page` join key."""
    sides = explode_records(
        {
            "exp_group": F.col(f"group_{side}"),
            "users": F.col(f"users_{side}"),
            **{f"is_{role}": role == side for role in SIDES},
        }
        for side in SIDES
    )
    block_starts = F.sequence(
        F.lit(1), F.lit(replicates), F.lit(_REPLICATES_PER_STREAM)
    )
    block_end = F.least(
        F.col("first_rep") + _REPLICATES_PER_STREAM - 1, F.lit(replicates)
    )
    blocks = (
        design.filter(F.col("sample_size") >= 2)
        .withColumn("first_rep", F.explode(block_starts))
        .select(
            *EXPERIMENT_KEY,
            "first_rep",
            block_end.alias("last_rep"),
            "sample_size",
            sides,
        )
        .withColumn("key", seeded_hash(seed, *ARM_KEY, "is_control", "first_rep"))
    )
    output_schema = StructType(
        [*blocks.schema, *StructType.fromDDL("rep int, positions array<bigint>")]
    )
    return (
        repartition_across_cores(blocks, *EXPERIMENT_KEY, "first_rep")
        .mapInArrow(_draw_positions, output_schema)
        .withColumn("position", F.explode("positions"))
        .withColumn("page", _page_key(_page_number("position", "users")))
    )


def _draw_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sample `sample_size` distinct positions in [0, `users`) for each replicate of each block."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            rng, choice_args = generator(block["key"]), (
                block["users"],
                block["sample_size"],
            )
            reps = np.arange(block["first_rep"], block["last_rep"] + 1, dtype=np.int32)
            positions = [
                rng.choice(*choice_args, replace=False, shuffle=False) for _ in reps
            ]
            samples = batch.take([row_index] * len(reps)).append_column(
                "rep", pa.array(reps)
            )
            yield samples.append_column(
                "positions", pa.array(positions, pa.list_(pa.int64()))
            )
