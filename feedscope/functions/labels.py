"""Format numbers and timestamps as human-readable labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedscope.functions.clock import HOUR_SECONDS, event_date, second_of_day


def format_number_label(
    value: Column, decimals: int = 0, signed: bool = False
) -> Column:
    """Format `value` to `decimals` places, rounding half away from zero. Nulls are preserved."""
    pattern = f"%{'+' if signed else ''}.{decimals}f"
    return F.when(value.isNotNull(), F.format_string(pattern, value.cast("double")))


def format_percent_label(
    fraction: Column, decimals: int = 2, signed: bool = False
) -> Column:
    """Format a fraction as a percentage, e.g. 0.1234 as "12.34%"."""
    return F.concat(format_number_label(fraction * 100, decimals, signed), F.lit("%"))


def format_thousands_label(value: Column, decimals: int = 1) -> Column:
    """Format a number in thousands for chart axes, e.g. 12345 as "12.3k"."""
    return F.concat(format_number_label(value / 1000, decimals), F.lit("k"))


def clock_label(time: Column | str) -> Column:
    """Format the UTC time of day as 24-hour HH:MM."""
    seconds = second_of_day(time)
    return F.concat(
        _zero_pad(seconds / HOUR_SECONDS, 2),
        F.lit(":"),
        _zero_pad(seconds / 60 % 60, 2),
    )


def format_day_hour_label(time: Column | str) -> Column:
    """Format the UTC day of the month and hour for chart axes, e.g. "26-09"."""
    day = F.dayofmonth(event_date(time))
    hour = second_of_day(time) / HOUR_SECONDS
    return F.concat(_zero_pad(day, 2), F.lit("-"), _zero_pad(hour, 2))


def timestamp_label(time: Column | str) -> Column:
    """Format a timestamp as YYYY-MM-DD hh:mm:ss.ffffff in UTC."""
    return F.concat(
        event_date(time).cast("string"),
        F.lit(" "),
        clock_label(time),
        F.lit(":"),
        _zero_pad(second_of_day(time) % 60, 2),
        F.lit("."),
        _zero_pad(F.pmod(F.unix_micros(time), F.lit(1_000_000)), 6),
    )


def _zero_pad(value: Column, digits: int) -> Column:
    return F.lpad(F.floor(value).cast("string"), digits, "0")
