"""Calendar attributes for date columns, and builders for the date and fiscal dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions import dates
from candleworks.functions.core import record
from candleworks.functions.fiscal import FiscalCalendar
from candleworks.operators.reshape import tag_rows

_PERIOD_STARTS = {
    "day": dates.days_away,
    "week": dates.weeks_away,
    "month": dates.months_away,
}


def with_date_attributes(df: DataFrame, column: str) -> DataFrame:
    """Add the calendar fields and the day and month names of a date column."""
    return df.withColumns(
        {
            "year_number": F.year(column),
            "quarter_of_year": F.quarter(column),
            "month_of_year": F.month(column),
            "day_of_month": F.dayofmonth(column),
            "day_of_year": F.dayofyear(column),
            "day_of_week": dates.day_of_week(column),
            "day_of_week_iso": dates.day_of_week(column, iso=True),
            "day_name": dates.day_name(column),
            "day_name_short": dates.day_name(column, short=True),
            "month_name": dates.month_name(column),
            "month_name_short": dates.month_name(column, short=True),
        }
    )


def with_week_attributes(df: DataFrame, column: str) -> DataFrame:
    """Add the start and end dates of the calendar week and the ISO week. Both use the date's ISO week number."""
    for prefix, iso in (("", False), ("iso_", True)):
        df = df.withColumns(
            {
                f"{prefix}week_start": dates.week_start(column, iso),
                f"{prefix}week_end": dates.week_end(column, iso),
                f"{prefix}week_of_year": F.weekofyear(column),
            }
        )
    return df


def with_day_label(df: DataFrame, column: str, today: Column) -> DataFrame:
    """Add ``day_label``: 'yesterday', 'today' or 'tomorrow', and null for all other dates."""
    offset = F.datediff(column, today)
    label = (
        F.when(offset == -1, "yesterday")
        .when(offset == 0, "today")
        .when(offset == 1, "tomorrow")
    )
    return df.withColumn("day_label", label)


def tag_relative_periods(
    df: DataFrame, column: str, periods: Mapping[str, tuple[str, int]], today: Column
) -> DataFrame:
    """Return one row for each input row and named period that contains its date.

    A period is a unit and an offset from today, such as ``("month", -1)`` for last month. Each row gets
    ``period_name``, ``period_start``, and the start date's ``month_number`` and short ``month_name``.
    """
    tags = []
    for name, (unit, offset) in periods.items():
        start, end = (_PERIOD_STARTS[unit](n, today) for n in (offset, offset + 1))
        fields = record(
            period_name=name,
            period_start=start,
            month_number=F.month(start),
            month_name=dates.month_name(start, short=True),
        )
        tags.append(((F.col(column) >= start) & (F.col(column) < end), fields))
    return tag_rows(df, tags)


def build_date_dimension(date_spine: DataFrame) -> DataFrame:
    """Add day, week, month, quarter, year and prior-year attributes for each ``date_day``.

    Prior-year weeks are offset by 52 weeks so that weekdays align; prior-year months are offset by one
    calendar year. All week numbers follow ISO 8601.
    """
    day = F.col("date_day")
    prior_year_date = dates.same_date_last_year(day)
    prior_year_weekday = dates.same_weekday_last_year(day)

    def get_week_bounds(
        prefix: str, date: Column, iso: bool = False
    ) -> dict[str, Column]:
        return {
            f"{prefix}_start_date": dates.week_start(date, iso),
            f"{prefix}_end_date": dates.week_end(date, iso),
        }

    def get_period_bounds(
        prefix: str, start: Column, num_months: int
    ) -> dict[str, Column]:
        return {
            f"{prefix}_start_date": start,
            f"{prefix}_end_date": F.date_sub(F.add_months(start, num_months), 1),
        }

    return date_spine.withColumns(
        {
            "prior_date_day": dates.days_ago(1, day),
            "next_date_day": dates.days_away(1, day),
            "prior_year_date_day": prior_year_date,
            "prior_year_over_year_date_day": prior_year_weekday,
            "day_of_week": dates.day_of_week(day),
            "day_of_week_iso": dates.day_of_week(day, iso=True),
            "day_of_week_name": dates.day_name(day),
            "day_of_week_name_short": dates.day_name(day, short=True),
            "day_of_month": F.dayofmonth(day),
            "day_of_year": F.dayofyear(day),
            **get_week_bounds("week", day),
            **get_week_bounds("prior_year_week", prior_year_weekday),
            "week_of_year": F.weekofyear(day),
            **get_week_bounds("iso_week", day, iso=True),
            **get_week_bounds("prior_year_iso_week", prior_year_weekday, iso=True),
            "iso_week_of_year": F.weekofyear(day),
            "prior_year_week_of_year": F.weekofyear(prior_year_weekday),
            "prior_year_iso_week_of_year": F.weekofyear(prior_year_weekday),
            "month_of_year": F.month(day),
            "month_name": dates.month_name(day),
            "month_name_short": dates.month_name(day, short=True),
            **get_period_bounds("month", dates.month_start(day), 1),
            **get_period_bounds(
                "prior_year_month", dates.month_start(prior_year_date), 1
            ),
            "quarter_of_year": F.quarter(day),
            **get_period_bounds("quarter", F.trunc(day, "quarter"), 3),
            "year_number": F.year(day),
            **get_period_bounds("year", F.trunc(day, "year"), 12),
        }
    )


def build_fiscal_year_dates(
    date_spine: DataFrame, calendar: FiscalCalendar
) -> DataFrame:
    """Return the fiscal year and week of each ``date_day``.

    A fiscal year is included only if its closing year and that of the previous fiscal year both fall
    within the input's range of years.
    """
    day = F.col("date_day")
    first_year, last_year = map(
        F.lit, date_spine.agg(F.year(F.min(day)), F.year(F.max(day))).first()
    )
    is_in_range = calendar.closing_year(day).between(first_year + 1, last_year)
    return date_spine.where(is_in_range).select(
        day,
        calendar.year_number(day).alias("fiscal_year_number"),
        calendar.year_start(day).alias("fiscal_year_start_date"),
        calendar.year_end(day).alias("fiscal_year_end_date"),
        calendar.week_start(day).alias("week_start_date"),
        F.date_add(calendar.week_start(day), 6).alias("week_end_date"),
        calendar.week_of_year(day).alias("fiscal_week_of_year"),
    )


def build_fiscal_periods(date_spine: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Return the dates from ``build_fiscal_year_dates`` with their 4-5-4 period and quarter."""
    period = calendar.period("date_day")
    fiscal_dates = build_fiscal_year_dates(date_spine, calendar).drop(
        "fiscal_year_start_date", "fiscal_year_end_date"
    )
    return fiscal_dates.withColumns(
        {
            "fiscal_week_of_period": calendar.week_of_period("date_day"),
            "fiscal_period_number": period,
            "fiscal_quarter_number": F.ceil(period / 3).cast("int"),
            "fiscal_period_of_quarter": (period - 1) % 3 + 1,
        }
    )
