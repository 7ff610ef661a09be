"""A 52/53-week fiscal calendar with 4-5-4 periods.

All fields are computed from the date itself, so adding fiscal columns does not require a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions.core import Expression, as_column

WEEKS_PER_PERIOD = (4, 5, 4) * 4
_WEEKS_BEFORE_PERIOD = [0, *accumulate(WEEKS_PER_PERIOD[:-1])]
# Week 53 is assigned to the last period.
_PERIOD_OF_WEEK = [
    sum(offset < week for offset in _WEEKS_BEFORE_PERIOD) for week in range(1, 54)
]


@dataclass(frozen=True)
class FiscalCalendar:
    """A fiscal calendar whose years end on the week-ending date nearest the end of ``year_end_month``.

    ``week_start_day`` ranges from Sunday (1) to Saturday (7). The fiscal year number is the calendar
    year of the year-end month minus ``shift_year``.
    """

    year_end_month: int = 12
    week_start_day: int = 1
    shift_year: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.year_end_month <= 12 and 1 <= self.week_start_day <= 7):
            raise ValueError("year_end_month must be 1 to 12 and week_start_day 1 to 7")

    def week_start(self, day: Expression) -> Column:
        """Return the first day of the fiscal week."""
        day = as_column(day)
        return F.date_sub(day, F.pmod(F.dayofweek(day) - self.week_start_day, F.lit(7)))

    def closing_year(self, day: Expression) -> Column:
        """Return the calendar year whose ``year_end_month`` ends the fiscal year containing ``day``."""
        # A week that spans the month end is assigned to a fiscal year by its middle day.
        midweek = F.date_add(self.week_start(day), 3)
        return F.year(midweek) + (F.month(midweek) > self.year_end_month).cast("int")

    def year_number(self, day: Expression) -> Column:
        """Return the fiscal year number."""
        return self.closing_year(day) - self.shift_year

    def year_start(self, day: Expression) -> Column:
        """Return the first day of the fiscal year."""
        return self._day_after_closing(self.closing_year(day) - 1)

    def year_end(self, day: Expression) -> Column:
        """Return the last day of the fiscal year."""
        return F.date_sub(self._day_after_closing(self.closing_year(day)), 1)

    def week_of_year(self, day: Expression) -> Column:
        """Return the week of the fiscal year, from 1 to 53."""
        return (F.datediff(as_column(day), self.year_start(day)) / 7).cast("int") + 1

    def period(self, day: Expression) -> Column:
        """Return the period of the fiscal year, from 1 to 12."""
        return F.get(F.lit(_PERIOD_OF_WEEK), self.week_of_year(day) - 1)

    def period_start(self, day: Expression) -> Column:
        """Return the first day of the fiscal period."""
        return F.date_add(self.year_start(day), 7 * self._weeks_before_period(day))

    def week_of_period(self, day: Expression) -> Column:
        """Return the week of the fiscal period, from 1 to 5."""
        return self.week_of_year(day) - self._weeks_before_period(day)

    def _weeks_before_period(self, day: Expression) -> Column:
        return F.get(F.lit(_WEEKS_BEFORE_PERIOD), self.period(day) - 1)

    def _day_after_closing(self, year: Column) -> Column:
        month_end = F.last_day(F.make_date(year, F.lit(self.year_end_month), F.lit(1)))
        # The fiscal year ends within three days of the month end, so four days later is in the next year.
        return self.week_start(F.date_add(month_end, 4))
