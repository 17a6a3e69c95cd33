"""Row filters, written as comparisons with literals to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.clock import (
    as_utc,
    date_literal,
    event_date,
    midnight_literal,
    open_slot,
)
from feedscope.operators.joins import join_lookup

# Maximum number of separate date ranges in a single scan predicate.
MAX_PERIODS = 64

DateRange = tuple[date, date]


def filter_date_range(
    events: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    """Return events from UTC date `first` through `last`; None leaves that end unbounded."""
    return events.filter(_date_range_predicate(events, first, last))


def filter_by_date(events: DataFrame, day: date) -> DataFrame:
    """Return events on the given UTC date."""
    return filter_date_range(events, day, day)


def filter_closed_slots(
    events: DataFrame, now: datetime, since: date | None = None
) -> DataFrame:
    """Return events before the slot still open at `now`, optionally starting on date `since`."""
    return filter_date_range(events, since, as_utc(now).date()).filter(
        F.col("time") < open_slot(now)
    )


def filter_by_arms(events: DataFrame, groups: Iterable[int]) -> DataFrame:
    """Return events in the given experiment groups."""
    return events.filter(F.col("exp_group").isin(sorted(set(groups))))


def prune_to_date_ranges(events: DataFrame, periods: Iterable[DateRange]) -> DataFrame:
    """Prune a scan to the given date ranges, or to their overall span if there are too many.

    The result may be a superset of the matching events, so the caller must still filter exactly.
    """
    merged = _merge_date_ranges(periods)
    if len(merged) > MAX_PERIODS:
        merged = [(merged[0][0], merged[-1][1])]
    return events.filter(
        reduce(
            or_,
            (_date_range_predicate(events, *period) for period in merged),
            F.lit(False),
        )
    )


def filter_by_dates(events: DataFrame, days: DataFrame) -> DataFrame:
    """Return events on the dates in `days.event_date`, which must not contain duplicates."""
    collected_dates = [row.event_date for row in days.take(MAX_PERIODS + 1)]
    if len(collected_dates) <= MAX_PERIODS:
        return prune_to_date_ranges(events, ((day, day) for day in collected_dates))
    events_in_range = filter_date_range(
        events, *days.agg(F.min("event_date"), F.max("event_date")).first()
    )
    events_with_date = events_in_range.withColumn("event_date", event_date())
    return join_lookup(
        events_with_date, days.select("event_date"), ["event_date"]
    ).select(*events.columns)


def _date_range_predicate(
    events: DataFrame, first: date | None, last: date | None
) -> Column:
    has_date_partition = "event_date" in events.columns
    predicate = F.lit(True)
    if first is not None:
        predicate &= F.col("time") >= midnight_literal(first)
        if has_date_partition:
            predicate &= F.col("event_date") >= date_literal(first)
    if last is not None:
        predicate &= F.col("time") < midnight_literal(last, plus_days=1)
        if has_date_partition:
            predicate &= F.col("event_date") <= date_literal(last)
    return predicate


def _merge_date_ranges(periods: Iterable[DateRange]) -> list[DateRange]:
    """Sort date ranges, merging overlapping or adjacent ones and dropping empty ones."""
    merged: list[DateRange] = []
    for first, last in sorted(period for period in periods if period[0] <= period[1]):
        if merged and (first - merged[-1][1]).days <= 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged
