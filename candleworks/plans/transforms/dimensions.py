"""Number series, date spines and calendar dimensions covering the candle history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.fiscal import FiscalCalendar
from candleworks.operators import calendars, series
from candleworks.plans.common import union_with_labels
from candleworks.scratch import materialize
from candleworks.sources.inputs import read_input


def number_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the integers from 1 to the landing table's row count."""
    return series.number_series(
        spark, read_input(spark, data_dir, "landing_ohlcv").count()
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, weekly and monthly date spines over each symbol's date range."""
    by_symbol = read_input(spark, data_dir, "raw_ohlcv").groupBy("symbol")
    date_ranges = materialize(
        by_symbol.agg(
            F.min("event_date").alias("first"), F.max("event_date").alias("last")
        )
    )
    spines = {
        datepart: series.expand_periods(
            date_ranges, "first", "last", datepart, "spine_date"
        )
        for datepart in ("day", "week", "month")
    }
    return union_with_labels("datepart", spines).select(
        "symbol", "datepart", "spine_date"
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for all years in the raw history."""
    return calendars.build_date_dimension(
        _history_date_spine(spark, data_dir, margin_years=0)
    )


def fiscal_year_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fiscal year dates covering the raw history, with years ending in December."""
    spine = materialize(_history_date_spine(spark, data_dir, margin_years=1))
    return calendars.build_fiscal_year_dates(spine, FiscalCalendar(year_end_month=12))


def fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 4-5-4 fiscal calendar covering the raw history, with years ending in January."""
    spine = materialize(_history_date_spine(spark, data_dir, margin_years=1))
    return calendars.build_fiscal_periods(spine, FiscalCalendar(year_end_month=1))


def _history_date_spine(
    spark: SparkSession, data_dir: str, margin_years: int
) -> DataFrame:
    return series.covering_date_spine(
        read_input(spark, data_dir, "raw_ohlcv"), "event_date", margin_years
    )
