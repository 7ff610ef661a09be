"""Queries for the market dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.analytics import visuals
from candleworks.analytics.visuals import Slicer
from candleworks.functions.core import record
from candleworks.jobs.dashboard import refresh_dashboard
from candleworks.operators.reshape import tag_rows, unpivot
from candleworks.plans.common import union_with_labels, read_candles
from candleworks.scratch import new_scratch_path

DASHBOARD_MEASURES = ("close", "volume", "quote_asset_volume", "number_of_trades")

_SLICER_DATE_RANGE = {"start": dt.date(2024, 2, 15), "end": dt.date(2024, 3, 15)}
SLICERS = {
    "year": Slicer(years=[2024]),
    "month": Slicer(months=[2]),
    "symbol": Slicer(symbols=["ZORVEKUSDT"]),
    "range": Slicer(**_SLICER_DATE_RANGE),
    "all": Slicer(
        years=[2024], months=[2], symbols=["ZORVEKUSDT"], **_SLICER_DATE_RANGE
    ),
}

# Maps each visual to its axis column and metric expressions.
VISUAL_COLUMNS = {
    "volume_vs_price": ("event_date", ["total_volume", "mean_close"]),
    "trade_count_trend": ("event_date", ["total_trades"]),
    "market_share": ("symbol", ["quote_volume", "share_of_top AS share"]),
    "top_tokens": ("symbol", ["total_volume"]),
}


def volume_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total volume and mean close price per day."""
    return visuals.volume_vs_price(read_candles(spark, data_dir, "close", "volume"))


def trade_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily trade count across all symbols."""
    return visuals.trade_count_trend(read_candles(spark, data_dir, "number_of_trades"))


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 symbols by quote volume, with their shares."""
    return visuals.market_share(read_candles(spark, data_dir, "quote_asset_volume"))


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 symbols by base asset volume."""
    return visuals.top_tokens(read_candles(spark, data_dir, "volume"))


def dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles matching each filter in ``SLICERS``, tagged with the filter name."""
    candles = read_candles(spark, data_dir, *DASHBOARD_MEASURES)
    tags = [
        (slicer.condition(), record(slice_name=name))
        for name, slicer in SLICERS.items()
    ]
    return tag_rows(candles, tags).select("slice_name", *candles.columns)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, slicer: Slicer = Slicer(years=[2025])
) -> DataFrame:
    """Refresh the dashboard and return the stored data for all four visuals in long format."""
    candles = read_candles(spark, data_dir, *DASHBOARD_MEASURES)
    stored_visuals = refresh_dashboard(
        candles, new_scratch_path(spark, "dashboard"), slicer
    )
    points_by_visual = {}
    for name, (axis, metrics) in VISUAL_COLUMNS.items():
        wide_df = stored_visuals[name].select(
            F.col(axis).cast("string").alias("label"), *map(F.expr, metrics)
        )
        points_by_visual[name] = unpivot(
            wide_df, ["label"], cast_to="double", field_name="metric"
        )
    return union_with_labels("visual", points_by_visual)
