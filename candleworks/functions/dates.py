"""Calendar fields and relative dates. Weeks start on Sunday by default; ISO weeks start on Monday.

Relative dates are computed from ``day``, which defaults to the current UTC date. Pass
``times.today(zone, as_of)`` for another time zone or a reproducible run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions.core import Expression, as_column
from candleworks.functions.times import today

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAYS_IN_52_WEEKS = 364


def day_of_week(day: Expression, iso: bool = False) -> Column:
    """Return the day of the week, from 1 (first day of the week) to 7."""
    return F.weekday(as_column(day)) + 1 if iso else F.dayofweek(as_column(day))


def day_name(day: Expression, short: bool = False) -> Column:
    """Return the English weekday name, abbreviated to three letters if ``short`` is set."""
    return _lookup_name(DAY_NAMES, day_of_week(day, iso=True), short)


def month_name(day: Expression, short: bool = False) -> Column:
    """Return the English month name, abbreviated to three letters if ``short`` is set."""
    return _lookup_name(MONTH_NAMES, F.month(as_column(day)), short)


def week_start(day: Expression, iso: bool = False) -> Column:
    """Return the first day of the week containing ``day``."""
    return F.date_sub(as_column(day), day_of_week(day, iso) - 1)


def week_end(day: Expression, iso: bool = False) -> Column:
    """Return the last day of the week containing ``day``."""
    return F.date_add(week_start(day, iso), 6)


def month_start(day: Expression) -> Column:
    """Return the first day of the month containing ``day``."""
    return F.trunc(as_column(day), "month")


def same_date_last_year(day: Expression) -> Column:
    """Return the date one calendar year earlier; 29 February maps to 28 February."""
    return F.add_months(as_column(day), -12)


def same_weekday_last_year(day: Expression) -> Column:
    """Return the date 52 weeks earlier."""
    return days_ago(DAYS_IN_52_WEEKS, day)


def days_away(n: int, day: Expression | None = None) -> Column:
    """Return the date ``n`` days later; 1 gives tomorrow."""
    return F.date_add(_day_or_today(day), n)


def days_ago(n: int, day: Expression | None = None) -> Column:
    """Return the date ``n`` days earlier; 1 gives yesterday."""
    return days_away(-n, day)


def weeks_away(n: int, day: Expression | None = None) -> Column:
    """Return the Monday of the week ``n`` weeks later; 1 gives next week."""
    return week_start(days_away(7 * n, day), iso=True)


def weeks_ago(n: int, day: Expression | None = None) -> Column:
    """Return the Monday of the week ``n`` weeks earlier; 1 gives last week."""
    return weeks_away(-n, day)


def months_away(n: int, day: Expression | None = None) -> Column:
    """Return the first day of the month ``n`` months later; 1 gives next month."""
    return F.add_months(month_start(_day_or_today(day)), n)


def months_ago(n: int, day: Expression | None = None) -> Column:
    """Return the first day of the month ``n`` months earlier; 1 gives last month."""
    return months_away(-n, day)


def _day_or_today(day: Expression | None) -> Column:
    return today() if day is None else as_column(day)


def _lookup_name(names: tuple[str, ...], position: Column, short: bool) -> Column:
    return F.get(F.lit([name[:3] if short else name for name in names]), position - 1)
