"""Queries that train machine learning models on the current candles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candleworks.analytics.faults import score_candles
from candleworks.analytics.forecast import forecast_traded_value
from candleworks.analytics.segments import segment_symbols
from candleworks.plans.common import read_candles


def volume_forecast(
    spark: SparkSession, data_dir: str, start_date: dt.date = dt.date(2025, 2, 1)
) -> DataFrame:
    """Forecast next-day quote volume from ``start_date`` onward, training on earlier dates."""
    return forecast_traded_value(
        read_candles(spark, data_dir, "quote_asset_volume"), start_date
    ).predictions


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four segments."""
    return segment_symbols(
        read_candles(
            spark, data_dir, "high", "low", "quote_asset_volume", "number_of_trades"
        )
    )


def learned_candle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each current candle based on inconsistencies between its measures."""
    return score_candles(read_candles(spark, data_dir))
