"""Incrementally update experiment results from the feed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedscope.operators.experiments import (
    ARM_KEY,
    EXPERIMENT_KEY,
    ROLE_COLUMNS,
    aggregate_ctr,
    join_experiment_arms,
    add_placeholder_units,
)
from feedscope.operators.significance import ALPHA, welch_ttest
from feedscope.streaming.runner import StreamJob, create_empty_batch, for_each_batch
from feedscope.streaming.snapshots import IncrementalTable

_UNIT_KEYS = (*ARM_KEY, *ROLE_COLUMNS, "user_id")


def start_experiment_monitor(
    feed: DataFrame,
    experiments: DataFrame,
    folder: str,
    alpha: float = ALPHA,
    every: str | None = None,
) -> StreamJob:
    """Start a stream that maintains each experiment's CTR t-test in the `results` table.

    Cumulative likes and views per unit are partitioned by experiment, and each batch retests only
    the experiments it has rows for. `experiments` is read once; an experiment added later only
    counts events from the next restart onward.
    """

    def run_ttests(units_df: DataFrame) -> DataFrame:
        return welch_ttest(units_df, EXPERIMENT_KEY, "ctr", alpha)

    enrolled_df = join_experiment_arms(feed, experiments).select(
        *_UNIT_KEYS, "likes", "views"
    )
    template = _aggregate_units(create_empty_batch(enrolled_df))
    results = IncrementalTable(
        f"{folder}/results", *EXPERIMENT_KEY, template, _aggregate_units, run_ttests
    )

    # Seed placeholder results so every experiment appears before its first event arrives.
    new_experiments_df = experiments.join(
        results.table.read(), list(EXPERIMENT_KEY), "left_anti"
    )
    results.table.replace(
        run_ttests(add_placeholder_units(template, new_experiments_df))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        results.record(_aggregate_units(batch), batch_id)

    return StreamJob(
        for_each_batch(enrolled_df, process_batch, folder, every), results.table.read
    )


def _aggregate_units(rows: DataFrame) -> DataFrame:
    return aggregate_ctr(rows, _UNIT_KEYS)
