"""Reports on price history, market leaders, listings and the hourly feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks.analytics import audits, history, leaders, listings
from candleworks.functions.fiscal import FiscalCalendar
from candleworks.plans.common import read_candles
from candleworks.sources.inputs import read_input


def gap_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense daily price series per symbol, forward-filling the close on missing days."""
    return history.gap_filled_prices(read_candles(spark, data_dir, "close", "volume"))


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate candles by week, month and fiscal period, with fiscal years ending in January."""
    candles = read_candles(
        spark, data_dir, "open", "high", "low", "close", "volume", "number_of_trades"
    )
    return history.period_candles(candles, FiscalCalendar(year_end_month=1))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candle's quote volume with the value one year earlier."""
    return history.year_over_year(read_candles(spark, data_dir, "quote_asset_volume"))


def price_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily return, 30-day volatility and drawdown from its running maximum close."""
    return history.price_movements(read_candles(spark, data_dir, "high", "close"))


def trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily trend signal per symbol from its 12- and 26-day exponential moving averages."""
    return history.trend_signals(read_candles(spark, data_dir, "close"))


def monthly_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 10 symbols with their shares and previous-month ranks."""
    return leaders.monthly_dominance(
        read_candles(spark, data_dir, "quote_asset_volume")
    )


def top_symbol_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's streaks in the daily top 50 USDT pairs by quote volume."""
    return leaders.find_top_n_streaks(
        read_candles(spark, data_dir, "quote_asset_volume")
    )


def listing_status_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading activity by listing period to identify trades on paused, halted or unlisted pairs."""
    candles = read_candles(spark, data_dir, "number_of_trades")
    return listings.aggregate_activity_by_listing(
        candles, read_input(spark, data_dir, "pair_listings")
    )


def hourly_daily_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily aggregates of the hourly feed with the daily candles."""
    feed = read_input(spark, data_dir, "hourly_updates")
    return audits.reconcile_feed(feed, read_input(spark, data_dir, "landing_ohlcv"))
