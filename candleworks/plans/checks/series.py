"""Data quality checks for sequences and time series: continuity, gaps and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.dates import month_start
from candleworks.functions.times import TimestampLike
from candleworks.operators.candles import HOUR_KEY
from candleworks.plans.common import union_with_labels, read_candles
from candleworks.quality import distributions, sequences
from candleworks.quality.sequences import Trend
from candleworks.schemas import CANDLE_KEY
from candleworks.sources.inputs import read_input


def sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles that are not exactly one day after the symbol's previous candle, allowing duplicate dates."""
    landing = read_input(spark, data_dir, "landing_ohlcv").where("symbol IS NOT NULL")
    return sequences.sequence_breaks(
        landing, "event_date", datepart="day", group_by=["symbol"], allow_repeats=True
    )


def sequential_update_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaks in the feed's update ID sequence that indicate lost or duplicate messages."""
    return sequences.sequence_breaks(
        read_input(spark, data_dir, "hourly_updates"), "update_id"
    )


def exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing periods that are invalid, overlap the next period or leave a gap before it."""
    periods = read_input(spark, data_dir, "pair_listings").select(
        "listing_id", "symbol", "valid_from", "valid_to"
    )
    conflicts = sequences.range_conflicts(
        periods,
        "valid_from",
        "valid_to",
        ["symbol"],
        gaps=["allowed", "not_allowed"],
        tie_break=["listing_id"],
    )
    return conflicts.select("gaps", *periods.columns, "next_valid_from")


def monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates where an hourly candle's volume decreased or its low increased."""
    feed = read_input(spark, data_dir, "hourly_updates").dropna(
        subset=[*HOUR_KEY, "event_ms"]
    )
    trends = [
        Trend("volume", "increasing", strictly=False),
        Trend("low", "decreasing", strictly=False),
    ]
    violations = sequences.find_trend_violations(
        feed, trends, ["event_ms", "update_id"], HOUR_KEY
    )
    return violations.select(
        "update_id", "check_name", *HOUR_KEY, "value", "previous_value"
    )


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days and seven-day periods with no candles, market-wide and per symbol."""
    candle_keys = (
        read_input(spark, data_dir, "landing_ohlcv").select(*CANDLE_KEY).dropna()
    )
    # Duplicate each row with a null symbol so it also counts toward the market-wide series.
    series = candle_keys.withColumn("symbol", F.explode(F.array("symbol", F.lit(None))))
    gaps = {
        n: sequences.date_gaps(series, "event_date", interval=n, group_by=["symbol"])
        for n in (1, 7)
    }
    scope = (
        F.when(F.col("symbol").isNull(), "market").otherwise("symbol").alias("scope")
    )
    return union_with_labels("interval_days", gaps).select(
        scope, "symbol", "interval_days", "period_start"
    )


def moving_anomalies(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2025-03-12"
) -> DataFrame:
    """Find quote volume changes in the last 14 days that exceed three moving standard deviations."""
    candles = read_candles(spark, data_dir, "quote_asset_volume")
    anomalies = distributions.moving_anomalies(
        candles, "quote_asset_volume", "event_date", ["symbol"], as_of=as_of
    )
    return anomalies.withColumnRenamed("change", "log_change")


def sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (symbol, month) trade totals more than three standard deviations from the mean."""
    candles = read_candles(spark, data_dir, "number_of_trades").withColumn(
        "month_start", month_start("event_date")
    )
    outliers = distributions.sigma_outliers(
        candles, "number_of_trades", ["symbol", "month_start"]
    )
    return outliers.withColumnRenamed("number_of_trades", "total_trades")


def sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade count outliers per symbol by applying three-sigma clipping until convergence."""
    candles = read_candles(spark, data_dir, "number_of_trades")
    return distributions.find_outliers_iteratively(
        candles, "number_of_trades", ["symbol"]
    )
