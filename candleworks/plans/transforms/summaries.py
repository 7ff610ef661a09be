"""Exact and approximate distribution statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.dates import month_start
from candleworks.functions.numbers import safe_divide
from candleworks.operators import quantiles, ranking, sketches
from candleworks.plans.common import union_with_labels, read_candles
from candleworks.schemas import CANDLE_KEY
from candleworks.scratch import materialize
from candleworks.sources.inputs import read_input

REPORTED_QUANTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p99": 0.99}


def percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of daily quote volume, per symbol and market-wide."""
    candles = read_candles(spark, data_dir, "quote_asset_volume")
    quote_volumes = materialize(
        candles.select("symbol", "quote_asset_volume").where(
            "quote_asset_volume IS NOT NULL"
        )
    )
    per_symbol = quantiles.small_group_quantiles(
        quote_volumes, "quote_asset_volume", REPORTED_QUANTILES, ["symbol"]
    )
    market_wide = quantiles.exact_quantiles(
        quote_volumes, "quote_asset_volume", REPORTED_QUANTILES
    )
    return union_with_labels(
        "scope",
        {"symbol": per_symbol, "market": market_wide.withColumn("symbol", F.lit(None))},
    )


def volume_vs_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw row's volume with the exact median for its symbol."""
    volumes = read_input(spark, data_dir, "raw_ohlcv").select(
        *CANDLE_KEY, "batch_id", "volume"
    )
    with_median = quantiles.with_quantiles(
        volumes, "volume", {"median_volume": 0.5}, ["symbol"]
    )
    return with_median.withColumn("ratio", safe_divide("volume", "median_volume"))


def trade_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the current candles' trade counts with a bucket width of 2000."""
    buckets = quantiles.histogram(
        read_candles(spark, data_dir, "number_of_trades"),
        "number_of_trades",
        0,
        50_000,
        25,
    )
    return buckets.toDF("bucket", "candles", "min_trades", "max_trades")


def column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 symbols by number of landing rows with positive volume."""
    traded_candles = read_input(spark, data_dir, "landing_ohlcv").where("volume > 0")
    return ranking.column_values(traded_candles, "symbol", limit=100).select(
        "place", "symbol", "row_count"
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quote volume percentiles over all landing rows."""
    landing = _read_landing_with_month(spark, data_dir)
    estimates = sketches.estimate_percentiles(
        landing, "quote_asset_volume", [5, 50, 95, 99], ["month_start"]
    )
    return estimates.select("month_start", "percentile", "n", "estimate")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and candle counts, per month and overall."""
    landing = _read_landing_with_month(spark, data_dir).where(
        F.col("symbol").isNotNull()
    )
    count_specs = {"symbols_estimate": ["symbol"], "candles_estimate": CANDLE_KEY}
    scope = F.when(F.col("is_total"), "all").otherwise("month").alias("scope")
    return sketches.estimate_distinct(landing, count_specs, ["month_start"]).select(
        scope, "month_start", "row_count", *count_specs
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols and dates that occur in approximately 1% or more of the landing rows."""
    return sketches.estimate_frequent_values(
        read_input(spark, data_dir, "landing_ohlcv"), CANDLE_KEY, share=0.01
    )


def _read_landing_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = read_input(spark, data_dir, "landing_ohlcv").where(
        F.col("event_date").isNotNull()
    )
    return landing.withColumn("month_start", month_start("event_date"))
