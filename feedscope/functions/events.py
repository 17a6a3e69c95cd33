"""Event log constants, predicates and counters. String comparisons are always exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED = "feed"
MESSAGES = "messages"

# Counter name -> the (column, value) pair that a feed row must match to be counted.
REACTION_SPLITS = {"views": ("action", "view"), "likes": ("action", "like")}

Splits = dict[str, tuple[str, object]]


def build_split_predicates(splits: Splits) -> dict[str, Column]:
    """Build an equality predicate for each named (column, value) pair."""
    return {name: F.col(column) == value for name, (column, value) in splits.items()}


def counts(splits: Splits) -> list[Column]:
    """Build a conditional count aggregate for each named (column, value) pair."""
    return [
        F.count_if(predicate).alias(name)
        for name, predicate in build_split_predicates(splits).items()
    ]


def sum_counters(*columns: str) -> list[Column]:
    """Sum each counter column, keeping its name and coalescing null sums to 0."""
    return [F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns]
