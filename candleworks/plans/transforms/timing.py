"""Timestamp normalization, calendar attributes and periods relative to an as-of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks.functions import dates, times
from candleworks.operators import calendars
from candleworks.schemas import CANDLE_KEY, VERSION_KEY
from candleworks.sources.inputs import read_input

LOCAL_ZONE = "America/Los_Angeles"
RELATIVE_PERIODS = {
    "four_weeks_ago": ("week", -4),
    "last_week": ("week", -1),
    "next_week": ("week", 1),
    "three_months_ago": ("month", -3),
    "last_month": ("month", -1),
    "next_month": ("month", 1),
}


def time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert feed event times to UTC, local time and the nearest midnight, and arrival times to epoch time."""
    event_time = times.from_epoch("event_ms", "millisecond")
    return read_input(spark, data_dir, "hourly_updates").select(
        "update_id",
        event_time.alias("event_time"),
        times.convert_timezone(event_time, LOCAL_ZONE).alias("local_time"),
        times.nearest_midnight(event_time).alias("nearest_midnight"),
        times.to_epoch("received_at").alias("received_epoch"),
    )


def row_age(
    spark: SparkSession, data_dir: str, as_of: times.TimestampLike = "2025-03-18 06:30"
) -> DataFrame:
    """Compute the calendar periods elapsed since each raw row's event date, and the hours since it was loaded."""
    age_columns = [
        times.periods_since("event_date", datepart, as_of=as_of)
        .cast("int")
        .alias(f"age_{datepart}s")
        for datepart in ("day", "week", "month", "quarter", "year")
    ]
    hours_since_load = times.periods_since("loaded_at", "hour", as_of=as_of).alias(
        "hours_since_load"
    )
    return read_input(spark, data_dir, "raw_ohlcv").select(
        *VERSION_KEY, *age_columns, hours_since_load
    )


def date_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar fields and names from each landing row's event date."""
    return calendars.with_date_attributes(
        _read_landing_version_keys(spark, data_dir), "event_date"
    )


def week_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar week and ISO week attributes from each landing row's event date."""
    return calendars.with_week_attributes(
        _read_landing_version_keys(spark, data_dir), "event_date"
    )


def relative_days(
    spark: SparkSession, data_dir: str, as_of: times.TimestampLike = "2025-03-11 03:00"
) -> DataFrame:
    """Add offset dates to each landing row and label event dates that are yesterday, today or tomorrow in local time."""
    with_offsets = _read_landing_version_keys(spark, data_dir).withColumns(
        {
            "previous_day": dates.days_ago(1, "event_date"),
            "next_day": dates.days_away(1, "event_date"),
            "days_ago_30": dates.days_ago(30, "event_date"),
            "days_away_7": dates.days_away(7, "event_date"),
        }
    )
    return calendars.with_day_label(
        with_offsets, "event_date", times.today(LOCAL_ZONE, as_of)
    )


def relative_periods(
    spark: SparkSession, data_dir: str, as_of: times.TimestampLike = "2025-01-31"
) -> DataFrame:
    """Return the current candles that fall within each period in ``RELATIVE_PERIODS``."""
    candle_keys = (
        _read_landing_version_keys(spark, data_dir)
        .select(*CANDLE_KEY)
        .dropna()
        .distinct()
    )
    tagged = calendars.tag_relative_periods(
        candle_keys, "event_date", RELATIVE_PERIODS, times.today(as_of=as_of)
    )
    return tagged.select(
        "period_name", *CANDLE_KEY, "period_start", "month_number", "month_name"
    )


def _read_landing_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landing_ohlcv").select(*VERSION_KEY)
