"""Epoch conversion, time zones and period arithmetic for dates and ``timestamp_ntz`` values.

Spark's ``date_trunc``, ``timestamp_diff`` and ``unix_seconds`` interpret a ``timestamp_ntz`` in the
session time zone, which shifts it around daylight-saving transitions. These functions do not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions.core import Expression, as_column
from candleworks.functions.numbers import floor_divide

TimestampLike = dt.datetime | dt.date | str

TICKS_PER_SECOND = {"second": 1, "millisecond": 1_000, "microsecond": 1_000_000}
SECONDS_PER_PERIOD = {"second": 1, "minute": 60, "hour": 3_600}
MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
DATEPARTS = (*SECONDS_PER_PERIOD, "day", "week", *MONTHS_PER_PERIOD)

# 1 January 1970 was a Thursday, three days after the start of its ISO week.
_EPOCH_WEEKDAY = 3


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal from a date, datetime or ISO string, converting aware values to UTC."""
    parsed = dt.datetime.fromisoformat(str(value))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(parsed.isoformat()).cast("timestamp_ntz")


def now(zone: str = "UTC", as_of: TimestampLike | None = None) -> Column:
    """Return the local time in ``zone`` at the UTC time ``as_of``, which defaults to the current time."""
    if as_of is None:
        return convert_timezone(
            from_epoch(F.unix_micros(F.current_timestamp()), "microsecond"), zone
        )
    return convert_timezone(timestamp_literal(as_of), zone)


def today(zone: str = "UTC", as_of: TimestampLike | None = None) -> Column:
    """Return the local date in ``zone`` at the UTC time ``as_of``, which defaults to the current time."""
    return now(zone, as_of).cast("date")


def convert_timezone(time: Expression, target: str, source: str = "UTC") -> Column:
    """Convert ``time`` from the ``source`` time zone to the ``target`` time zone."""
    return F.convert_timezone(F.lit(source), F.lit(target), _to_timestamp_ntz(time))


def from_epoch(epoch_time: Expression, unit: str = "second") -> Column:
    """Convert epoch seconds, milliseconds or microseconds to a UTC timestamp."""
    _validate_unit(unit, TICKS_PER_SECOND)
    return F.timestamp_add(unit, as_column(epoch_time), _epoch())


def to_epoch(time: Expression, unit: str = "second") -> Column:
    """Convert a UTC timestamp to an integer epoch time in ``unit``, rounding down."""
    _validate_unit(unit, TICKS_PER_SECOND)
    seconds = (_to_timestamp_ntz(time) - _epoch()).cast("decimal(18,6)")
    return F.floor(seconds * TICKS_PER_SECOND[unit]).cast("long")


def nearest_midnight(time: Expression) -> Column:
    """Round to the nearest midnight; noon rounds up."""
    return _to_timestamp_ntz(add_periods(time, 12, "hour").cast("date"))


def add_periods(time: Expression, count: Column | int, datepart: str) -> Column:
    """Add ``count`` periods to a timestamp. Adding months clamps to the last day of a shorter month."""
    _validate_unit(datepart, DATEPARTS)
    return F.timestamp_add(datepart, F.lit(count), _to_timestamp_ntz(time))


def period_number(time: Expression, datepart: str) -> Column:
    """Return the index of the period containing ``time``, with the epoch in period 0. Weeks start on Monday."""
    _validate_unit(datepart, DATEPARTS)
    day = as_column(time).cast("date")
    if datepart in MONTHS_PER_PERIOD:
        return floor_divide(
            (F.year(day) - 1970) * 12 + F.month(day) - 1, MONTHS_PER_PERIOD[datepart]
        )
    if datepart == "week":
        return floor_divide(F.unix_date(day) + _EPOCH_WEEKDAY, 7)
    if datepart == "day":
        return F.unix_date(day).cast("long")
    return floor_divide(to_epoch(time), SECONDS_PER_PERIOD[datepart])


def period_start(period_index: Column, datepart: str) -> Column:
    """Return the start of the period with the given ``period_number``, cast to its ``period_type``."""
    origin = (
        add_periods(_epoch(), -_EPOCH_WEEKDAY, "day")
        if datepart == "week"
        else _epoch()
    )
    return add_periods(origin, period_index, datepart).cast(period_type(datepart))


def truncate_to_period(time: Expression, datepart: str) -> Column:
    """Truncate ``time`` to the start of its period, cast to its ``period_type``."""
    if datepart == "day":
        # The optimizer can simplify a plain cast, which avoids shuffling rows already partitioned by date.
        return as_column(time).cast("date")
    return period_start(period_number(time, datepart), datepart)


def periods_between(start: Expression, end: Expression, datepart: str) -> Column:
    """Count the period boundaries crossed; 31 January to 1 February counts as one month."""
    return period_number(end, datepart) - period_number(start, datepart)


def periods_since(
    time: Expression,
    datepart: str = "day",
    zone: str = "UTC",
    as_of: TimestampLike | None = None,
) -> Column:
    """Count the period boundaries crossed between ``time`` and ``now(zone, as_of)``."""
    return periods_between(time, now(zone, as_of), datepart)


def period_type(datepart: str) -> str:
    """Return the Spark type for a period: ``timestamp_ntz`` for sub-day periods, otherwise ``date``."""
    return "timestamp_ntz" if datepart in SECONDS_PER_PERIOD else "date"


def _epoch() -> Column:
    return timestamp_literal("1970-01-01")


def _to_timestamp_ntz(time: Expression) -> Column:
    return as_column(time).cast("timestamp_ntz")


def _validate_unit(unit: str, valid_units) -> None:
    if unit not in valid_units:
        raise ValueError(f"Expected one of {list(valid_units)}, not {unit!r}")
