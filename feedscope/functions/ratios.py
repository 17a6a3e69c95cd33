"""Ratio and change expressions. Division by zero returns null, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 1) -> Column:
    """Return `scale * numerator / denominator` as a double."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator if scale == 1 else numerator * scale, denominator)


def relative_change(previous: Column, current: Column) -> Column:
    """Return the signed change as a fraction of the previous value."""
    return ratio(current - previous, previous)


def absolute_change(previous: Column, current: Column) -> Column:
    """Return the magnitude of the change as a fraction of the previous value."""
    return F.abs(1 - ratio(current, previous))


def trend(previous: Column, current: Column) -> Column:
    """Classify the change as "up", "down" or "flat". Return null if either value is null."""
    return (
        F.when(current > previous, "up")
        .when(current < previous, "down")
        .when(current == previous, "flat")
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)
