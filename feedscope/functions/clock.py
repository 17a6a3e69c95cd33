"""UTC date and time slot helpers. Epoch arithmetic keeps them independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SECONDS = 15 * 60
HOUR_SECONDS = 60 * 60
DAY_SECONDS = 24 * HOUR_SECONDS
SLOTS_PER_DAY = DAY_SECONDS // SLOT_SECONDS

_EPOCH = date(1970, 1, 1)


def event_date(time: Column | str = "time") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY_SECONDS).cast("int")
    )


def slot_start(time: Column | str = "time", seconds: int = SLOT_SECONDS) -> Column:
    """Truncate a timestamp to the start of its slot (15 minutes by default)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / seconds) * seconds)


def second_of_day(time: Column | str) -> Column:
    """Return the number of whole seconds since midnight UTC."""
    return F.pmod(F.unix_seconds(time), F.lit(DAY_SECONDS))


def week_start(day: Column, first_weekday: str) -> Column:
    """Return the latest `first_weekday`, such as "Wednesday", on or before `day`."""
    return F.next_day(F.date_sub(day, 7), first_weekday)


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike `lit`, this supports sentinel dates such as 0001-01-01."""
    return F.date_from_unix_date(F.lit((day - _EPOCH).days))


def midnight_literal(day: date, plus_days: int = 0) -> Column:
    """Return a timestamp literal for midnight UTC on `day`, offset by `plus_days`."""
    return F.timestamp_seconds(F.lit(((day - _EPOCH).days + plus_days) * DAY_SECONDS))


def as_utc(timestamp: datetime) -> datetime:
    """Convert `timestamp` to UTC. Naive datetimes are assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def open_slot(now: datetime) -> Column:
    """Return a constant timestamp for the start of the slot in progress at `now`."""
    return slot_start(F.lit(as_utc(now)))


def assume_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without a time zone as a UTC instant."""
    since_epoch = timestamp_ntz - F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(20,6)"))
