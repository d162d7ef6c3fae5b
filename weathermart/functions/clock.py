"""Date and time helpers. Timestamps are timezone-naive UTC, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

HOURS_PER_DAY = 24


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, defaulting to the current UTC time."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp or utc_now()}'")


def hours_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def is_valid_hour(hour: Column) -> Column:
    """Check whether ``hour`` is between 0 and 23, inclusive."""
    return hour.between(0, HOURS_PER_DAY - 1)


def hour_bit(hour: Column) -> Column:
    """Return a bitmask with only the bit for ``hour`` set, or 0 for an invalid hour."""
    return F.when(
        is_valid_hour(hour), F.call_function("shiftleft", F.lit(1), hour)
    ).otherwise(0)


def hour_start(date: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on ``date``."""
    return date.cast("timestamp_ntz") + hours_interval(hour)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def value_on_adjacent_date(value: Column | str, day_offset: int) -> Column:
    """Return the city's daily value for the next (1) or previous (-1) calendar date, or null if that row is missing."""
    city_window = Window.partitionBy("city").orderBy("date")
    is_adjacent = F.lead("date", day_offset).over(city_window) == F.date_add(
        "date", day_offset
    )
    return F.when(is_adjacent, F.lead(value, day_offset).over(city_window))
