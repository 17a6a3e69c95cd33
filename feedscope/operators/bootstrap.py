"""Bootstrap resampling over all users of an experiment arm.

Users with identical metric values are interchangeable, so only their combined draw count matters.
That count is sampled directly from its exact distribution. The cost is then replicates times
distinct values, which grow far more slowly than the number of users.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.events import sum_counters
from feedscope.functions.ratios import ratio
from feedscope.operators.distributions import value_counts
from feedscope.operators.experiments import ARM_KEY, EXPERIMENT_KEY, pooled_ctr
from feedscope.operators.ranking import OrderedGroups
from feedscope.operators.reshape import repartition_across_cores
from feedscope.operators.sampling import SEED, generator, seeded_hash
from feedscope.operators.significance import mean_and_variance
from feedscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

POISSON_REPLICATES = 2_000
MEAN_REPLICATES = 10_000
# Number of distinct values that one task resamples at a time.
BLOCK_VALUES = 128

_REPLICATE_FIELDS = "experiment_id bigint, exp_group int, rep int"


def poisson_bootstrap(
    units: DataFrame, replicates: int = POISSON_REPLICATES, seed: int = SEED
) -> DataFrame:
    """Bootstrap each arm's pooled click-through rate with independent Poisson(1) user weights.

    The combined weight of k users with the same like and view counts is Poisson(k).
    """
    user_counts = units.groupBy(*ARM_KEY, "likes", "views").count()
    keyed_df = user_counts.withColumn(
        "key", seeded_hash(seed, *ARM_KEY, "likes", "views")
    )
    partial_sums = repartition_across_cores(keyed_df, "key").mapInPandas(
        partial(_compute_poisson_sums, replicates=replicates),
        f"{_REPLICATE_FIELDS}, weight bigint, likes bigint, views bigint",
    )
    totals = partial_sums.groupBy(*ARM_KEY, "rep").agg(
        *sum_counters("weight", "likes", "views")
    )
    return totals.withColumn("ctr", ratio("likes", "views"))


def bootstrap_overlap(units: DataFrame, replicates: DataFrame) -> DataFrame:
    """Summarize each arm's `poisson_bootstrap` output and compare it with the other arm's, if any."""
    pooled_df = units.groupBy(*ARM_KEY).agg(pooled_ctr().alias("pooled_ctr")).dropna()
    mean, variance = mean_and_variance(F.col("ctr"))
    bootstrap_stats = replicates.groupBy(*ARM_KEY).agg(
        mean.alias("boot_mean"),
        F.sqrt(variance).alias("boot_sd"),
        F.min("ctr").alias("boot_min"),
        F.max("ctr").alias("boot_max"),
    )
    window = Window.partitionBy(*EXPERIMENT_KEY)
    has_both_arms = F.count("boot_mean").over(window) == 2
    ranges_overlap = F.max("boot_min").over(window) <= F.min("boot_max").over(window)
    is_higher = F.col("boot_mean") > F.min("boot_mean").over(window)
    comparison_cols = {
        "overlapping": F.when(has_both_arms, ranges_overlap),
        "higher": F.when(has_both_arms, is_higher),
    }
    return pooled_df.join(bootstrap_stats, list(ARM_KEY)).withColumns(comparison_cols)


def bootstrap_means(
    units: DataFrame,
    replicates: int = MEAN_REPLICATES,
    seed: int = SEED,
    value: str = "ctr",
) -> DataFrame:
    """Compute the `mean` of exactly `n` draws with replacement from each arm's n values, per `rep`.

    The sorted distinct values are split into blocks. Each block computes how many of a
    replicate's draws it receives, and allocates them to its values by multinomial sampling.
    """
    counts = value_counts(units, value, ARM_KEY).withColumn("values", F.lit(1))
    blocks = (
        OrderedGroups(counts, ARM_KEY, ["value"])
        .with_running_totals("count", "values")
        .withColumn("block", F.floor(F.col("values_before") / BLOCK_VALUES))
        .withColumn("key", seeded_hash(seed, *ARM_KEY))
    )
    contributions = (
        repartition_across_cores(blocks, *ARM_KEY, "block")
        .groupBy(*ARM_KEY, "block")
        .applyInPandas(
            lambda block: _resample_block(block, replicates),
            f"{_REPLICATE_FIELDS}, n bigint, share double, lo double, hi double",
        )
    )
    # Sum as decimals so the result does not depend on summation order.
    mean = F.sum(F.col("share").cast("decimal(38,22)")).cast("double")
    clamped_mean = F.least(F.greatest(mean, F.min("lo")), F.max("hi"))
    return contributions.groupBy(*ARM_KEY, "rep", "n").agg(clamped_mean.alias("mean"))


def _compute_poisson_sums(
    batches: Iterator[pd.DataFrame], replicates: int
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for arm, arm_pdf in batch.groupby(list(ARM_KEY)):
            sums = np.zeros((3, replicates), dtype=np.int64)
            for key, user_count, likes, views in arm_pdf[
                ["key", "count", "likes", "views"]
            ].to_numpy():
                sums += np.outer(
                    (1, likes, views), generator(key).poisson(user_count, replicates)
                )
            yield _build_replicate_rows(
                arm, replicates, weight=sums[0], likes=sums[1], views=sums[2]
            )


def _resample_block(block: pd.DataFrame, replicates: int) -> pd.DataFrame:
    """Compute the block's contribution (`share`) to each replicate's mean."""
    block = block.sort_values("value")
    values = block["value"].to_numpy()
    counts = block["count"].to_numpy()
    *arm, key, start, n = block[[*ARM_KEY, "key", "count_before", "count_total"]].iloc[
        0
    ]
    end = start + counts.sum()
    block_draws = _draws_before(end, n, key, replicates) - _draws_before(
        start, n, key, replicates
    )
    draws_per_value = generator(key, start, start).multinomial(
        block_draws, counts / counts.sum()
    )
    contribution = (draws_per_value * values).sum(axis=1) / n
    return _build_replicate_rows(
        arm, replicates, n=n, share=contribution, lo=values[0], hi=values[-1]
    )


def _draws_before(position: int, n: int, key: int, replicates: int) -> np.ndarray:
    """Count how many of each replicate's `n` draws select one of the first `position` of `n` users.

    The range is bisected until `position` is a boundary, and each half's draw count is binomial.
    Each split is seeded by its range, so all blocks compute the same splits without coordination.
    """
    low, high = 0, n
    prefix_draws = np.zeros(replicates, dtype=np.int64)
    range_draws = np.full(replicates, n)
    while low < position < high:
        middle = (low + high) // 2
        left_draws = generator(key, low, high).binomial(
            range_draws, (middle - low) / (high - low)
        )
        if position < middle:
            high, range_draws = middle, left_draws
        else:
            low = middle
            prefix_draws = prefix_draws + left_draws
            range_draws = range_draws - left_draws
    return prefix_draws if position == low else prefix_draws + range_draws


def _build_replicate_rows(arm, replicates: int, **columns: object) -> pd.DataFrame:
    replicate_ids = np.arange(1, replicates + 1, dtype=np.int32)
    return pd.DataFrame({**dict(zip(ARM_KEY, arm)), "rep": replicate_ids, **columns})
