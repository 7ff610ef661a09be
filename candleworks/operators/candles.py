"""Deduplicate candle versions and roll candles up to longer intervals.

Collectors fetch the same days repeatedly, so the version from the latest batch is kept. Ties within
a batch are broken by the measures in schema order, with nulls ranked lowest, so that the result never
depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.operators.ranking import deduplicate
from candleworks.schemas import CANDLE_KEY, MEASURES

VERSION_ORDER = ("batch_id", *MEASURES)
HOUR_KEY = ("symbol", "open_time")


def version() -> Column:
    """Return a candle's version as a sortable struct. The maximum per key is the current version."""
    return F.struct(*VERSION_ORDER)


def with_event_date(candles: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of each candle's ``open_time``."""
    return candles.withColumn("event_date", F.col("open_time").cast("date"))


def get_current_candles(history: DataFrame, *measures: str) -> DataFrame:
    """Return the current candle for each non-null symbol and date, with the given measures (default: all).

    Each symbol has at most one row per day, however often it was fetched. Measures that come after the
    last requested one in ``VERSION_ORDER`` cannot affect the result, so they are neither read nor shuffled.
    """
    measures = measures or MEASURES
    order_columns = VERSION_ORDER[: max(map(VERSION_ORDER.index, measures)) + 1]
    valid_candles = history.where(
        F.col("symbol").isNotNull() & F.col("event_date").isNotNull()
    )
    current_candles = deduplicate(
        valid_candles, CANDLE_KEY, [F.desc(name) for name in order_columns]
    )
    return current_candles.select(*CANDLE_KEY, *measures)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each hourly candle by event time, breaking ties by latest arrival."""
    return deduplicate(updates, HOUR_KEY, [F.desc("event_ms"), F.desc("update_id")])


def rollup_aggregates(time_column: str, *sum_columns: str) -> list[Column]:
    """Return the aggregate expressions for a candle rollup: OHLC prices and the totals of ``sum_columns``."""
    return [
        F.min_by("open", time_column).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", time_column).alias("close"),
        *[F.sum(name).alias(name) for name in sum_columns],
    ]
