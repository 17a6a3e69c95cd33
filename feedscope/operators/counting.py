"""Compute any number of exact distinct counts and row counts per group in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.events import sum_counters


@dataclass(frozen=True)
class ExactCounts:
    """The counts to compute for each `by` group, keyed by output column name.

    `users` counts the distinct users with a row that matches a condition, and `rows` counts the
    rows that match one. `targets` counts the distinct non-null values of id columns, at most one
    of which may be non-null in a row.

    Spark would expand each event once per distinct count. Here it is copied once for all targets,
    and pre-aggregated per user or target before the shuffle. That mitigates skew by spreading a
    large group over all tasks and reducing a high-volume user to one row per task.
    """

    by: Sequence[str]
    users: Mapping[str, Column]
    rows: Mapping[str, Column] = field(default_factory=dict)
    targets: Mapping[str, str] = field(default_factory=dict)

    def of(self, events: DataFrame) -> DataFrame:
        """Return one row per group with all counts."""
        return self.total(self.tally(events))

    def tally(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate each group to one row per user, with flags and counters, and one per target."""
        user_keys = [*self.by, "user_id"]
        target_keys = [*self.by, *self.targets.values()]
        flags = (
            condition.alias(name)
            for name, condition in {**self.users, **self.rows}.items()
        )
        flagged_df = events.select(*self._keys, *flags)
        aggregates = {name: F.bool_or(name) for name in self.users}
        aggregates |= {name: F.count_if(name) for name in self.rows}
        if self.targets:
            grouped = flagged_df.groupingSets([user_keys, target_keys], *self._keys)
            is_user_row = F.grouping("user_id") == 0
            aggregates = {
                name: F.when(is_user_row, column) for name, column in aggregates.items()
            }
        else:
            grouped = flagged_df.groupBy(*user_keys)
        return grouped.agg(*(column.alias(name) for name, column in aggregates.items()))

    def merge(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge the partial aggregates of several batches of events."""
        flags = (F.bool_or(name).alias(name) for name in self.users)
        return partial_aggregates.groupBy(*self._keys).agg(
            *flags, *sum_counters(*self.rows)
        )

    def total(self, partial_aggregates: DataFrame) -> DataFrame:
        """Reduce partial aggregates to one row of final counts per group."""
        return partial_aggregates.groupBy(*self.by).agg(
            *(F.count_if(name).alias(name) for name in self.users),
            *sum_counters(*self.rows),
            *(F.count(column).alias(name) for name, column in self.targets.items()),
        )

    @property
    def _keys(self) -> list[str]:
        return [*self.by, "user_id", *self.targets.values()]
