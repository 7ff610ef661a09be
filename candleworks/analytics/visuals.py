"""Filters and datasets for the market dashboard's four visuals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.core import all_of, any_of
from candleworks.functions.numbers import stable_sum
from candleworks.operators.ranking import top_n_rows
from candleworks.scratch import materialize

MARKET_SHARE_SYMBOLS = 10
TOP_TOKENS = 50


@dataclass(frozen=True)
class Slicer:
    """A filter on years, months (1 to 12), symbols and an inclusive date range. Empty fields match all values."""

    years: Sequence[int] = ()
    months: Sequence[int] = ()
    symbols: Sequence[str] = ()
    start: dt.date | None = None
    end: dt.date | None = None

    def condition(self) -> Column:
        """Build the filter predicate. Candles with a null symbol or date never match."""
        event_date = F.col("event_date")
        symbol = F.col("symbol")
        matches_symbol = (
            symbol.isin(*self.symbols) if self.symbols else symbol.isNotNull()
        )
        matches_month = (
            F.month(event_date).isin(*self.months)
            if self.months
            else event_date.isNotNull()
        )
        return matches_symbol & matches_month & self._overlaps(event_date, event_date)

    def apply(self, candles: DataFrame) -> DataFrame:
        """Filter the candles, pruning year partitions when reading from the stored fact table."""
        if "event_year" in candles.columns:
            candles = candles.where(
                self._overlaps(
                    F.col("event_year"), F.last_day(F.add_months("event_year", 11))
                )
            )
        return candles.where(self.condition())

    def _overlaps(self, min_date: Column, max_date: Column) -> Column:
        # Express years as date ranges so that Parquet statistics can be used for data skipping.
        year_filters = [
            (max_date >= dt.date(year, 1, 1)) & (min_date <= dt.date(year, 12, 31))
            for year in self.years
        ]
        conditions = [any_of(year_filters)] if year_filters else []
        if self.start:
            conditions.append(max_date >= self.start)
        if self.end:
            conditions.append(min_date <= self.end)
        return all_of(conditions)


def volume_vs_price(candles: DataFrame) -> DataFrame:
    """Return the number of ``symbols``, the ``total_volume`` and the unweighted ``mean_close`` per day."""
    return _volume_vs_price(
        candles.groupBy("event_date").agg(*_build_aggregates(candles))
    )


def trade_count_trend(candles: DataFrame) -> DataFrame:
    """Return the ``total_trades`` and the number of ``reporting_symbols`` per day."""
    return _trade_count_trend(
        candles.groupBy("event_date").agg(*_build_aggregates(candles))
    )


def market_share(candles: DataFrame, n: int = MARKET_SHARE_SYMBOLS) -> DataFrame:
    """Return the top ``n`` symbols by traded value, with their shares of the top ``n`` and of the market."""
    return _market_share(candles.groupBy("symbol").agg(*_build_aggregates(candles)), n)


def top_tokens(candles: DataFrame, n: int = TOP_TOKENS) -> DataFrame:
    """Return the top ``n`` symbols by units traded, with their ``trading_days``."""
    return _top_tokens(candles.groupBy("symbol").agg(*_build_aggregates(candles)), n)


def build_visuals(candles: DataFrame) -> dict[str, DataFrame]:
    """Build the datasets for all four visuals, keyed by name, in a single pass over the candles."""
    grouped = candles.groupingSets([["event_date"], ["symbol"]], "event_date", "symbol")
    totals = materialize(
        grouped.agg(
            (F.grouping("symbol") == 1).alias("is_day"), *_build_aggregates(candles)
        )
    )
    daily_totals = totals.where("is_day")
    symbol_totals = totals.where("NOT is_day")
    return {
        "volume_vs_price": _volume_vs_price(daily_totals),
        "trade_count_trend": _trade_count_trend(daily_totals),
        "market_share": _market_share(symbol_totals, MARKET_SHARE_SYMBOLS),
        "top_tokens": _top_tokens(symbol_totals, TOP_TOKENS),
    }


def _build_aggregates(candles: DataFrame) -> list[Column]:
    """Build the aggregates for all visuals, skipping absent measures. Spark prunes the unused ones."""
    agg_specs = [
        ("volume", stable_sum, "total_volume"),
        ("close", F.avg, "mean_close"),
        ("quote_asset_volume", stable_sum, "quote_volume"),
        ("number_of_trades", F.sum, "total_trades"),
        ("number_of_trades", F.count, "reporting_symbols"),
    ]
    aggregates = [
        agg_fn(measure).alias(name)
        for measure, agg_fn, name in agg_specs
        if measure in candles.columns
    ]
    return [F.count("*").alias("candles"), *aggregates]


def _volume_vs_price(daily_totals: DataFrame) -> DataFrame:
    return daily_totals.select(
        "event_date", F.col("candles").alias("symbols"), "total_volume", "mean_close"
    )


def _trade_count_trend(daily_totals: DataFrame) -> DataFrame:
    return daily_totals.select("event_date", "total_trades", "reporting_symbols")


def _market_share(symbol_totals: DataFrame, n: int) -> DataFrame:
    volume = F.col("quote_volume")
    market_total = symbol_totals.agg(F.sum(volume)).scalar()
    return _top_symbols(symbol_totals, "quote_volume", n).select(
        "symbol",
        "place",
        volume,
        F.try_divide(volume, F.sum(volume).over(Window.partitionBy())).alias(
            "share_of_top"
        ),
        F.try_divide(volume, market_total).alias("share_of_market"),
    )


def _top_tokens(symbol_totals: DataFrame, n: int) -> DataFrame:
    ranked = _top_symbols(symbol_totals, "total_volume", n)
    return ranked.select(
        "symbol", "place", "total_volume", F.col("candles").alias("trading_days")
    )


def _top_symbols(symbol_totals: DataFrame, metric_col: str, n: int) -> DataFrame:
    return top_n_rows(
        symbol_totals.where(F.col(metric_col).isNotNull()),
        [F.desc(metric_col), "symbol"],
        n,
    )
