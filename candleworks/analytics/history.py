"""Per-symbol time series. Each has at most one row per day, so window partitions cannot be skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import dates
from candleworks.functions.core import record
from candleworks.functions.fiscal import FiscalCalendar
from candleworks.operators.candles import rollup_aggregates
from candleworks.operators.smoothing import with_exponential_averages


def gap_filled_prices(candles: DataFrame) -> DataFrame:
    """Return one row per symbol and day, from the symbol's first candle to its last.

    ``close`` is forward-filled over missing days and nulls, and ``days_stale`` is its age in days.
    Days without a candle have a ``volume`` of 0.
    """
    window = Window.partitionBy("symbol").orderBy("event_date")
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    price_date = F.when(F.col("close").isNotNull(), F.col("event_date"))
    spans = candles.select(
        "symbol",
        "event_date",
        "volume",
        F.last("close", ignorenulls=True).over(running_frame).alias("close"),
        F.datediff("event_date", F.max(price_date).over(running_frame)).alias("_age"),
        F.coalesce(
            F.datediff(F.lead("event_date").over(window), "event_date"), F.lit(1)
        ).alias("_days"),
    )
    offset = F.col("_offset")
    return spans.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.col("_days") - 1))
    ).select(
        "symbol",
        F.date_add("event_date", offset).alias("event_date"),
        (offset == 0).alias("has_candle"),
        "close",
        (F.col("_age") + offset).alias("days_stale"),
        F.when(offset == 0, F.col("volume")).otherwise(0.0).alias("volume"),
    )


def period_candles(candles: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Roll up daily candles to each ``grain``: 'week' (starting Monday), 'month' and 'fiscal_period'."""
    period_starts = {
        "week": dates.week_start("event_date", iso=True),
        "month": dates.month_start("event_date"),
        "fiscal_period": calendar.period_start("event_date"),
    }
    grains = F.array(
        *[record(grain=grain, period_start=F.col(grain)) for grain in period_starts]
    )
    # Repartition before exploding into three grains so that each candle is shuffled only once.
    exploded = (
        candles.repartition("symbol")
        .withColumns(period_starts)
        .select("*", F.inline(grains))
    )
    return exploded.groupBy("symbol", "grain", "period_start").agg(
        F.count("*").alias("days"),
        *rollup_aggregates("event_date", "volume", "number_of_trades"),
    )


def year_over_year(candles: DataFrame) -> DataFrame:
    """Compare each candle's traded value with the same date and the same weekday one year earlier."""
    window = Window.partitionBy("symbol").orderBy("_day")

    def lag_volume(days: int) -> Column:
        return F.max("quote_asset_volume").over(window.rangeBetween(-days, -days))

    spans_leap_day = (
        F.datediff("event_date", dates.same_date_last_year("event_date")) == 366
    )
    with_prior_year = candles.withColumn("_day", F.unix_date("event_date")).select(
        "symbol",
        "event_date",
        "quote_asset_volume",
        F.when(spans_leap_day, lag_volume(366))
        .otherwise(lag_volume(365))
        .alias("same_date_volume"),
        lag_volume(dates.DAYS_IN_52_WEEKS).alias("same_weekday_volume"),
    )
    return with_prior_year.withColumn(
        "weekday_ratio", F.try_divide("quote_asset_volume", "same_weekday_volume")
    )


def price_movements(candles: DataFrame, volatility_days: int = 30) -> DataFrame:
    """Compute the daily return, rolling volatility and drawdown for each candle with a valid close.

    A close is valid if it is positive and does not exceed the high. ``daily_return`` requires a valid
    close on the previous day. ``volatility`` is the sample standard deviation of returns over the last
    ``volatility_days`` calendar days, and ``drawdown`` is the loss from the running ``peak_close``.
    """
    window = Window.partitionBy("symbol").orderBy("_day")
    close = F.col("close")
    previous_close = F.when(
        F.lag("_day").over(window) == F.col("_day") - 1, F.lag(close).over(window)
    )
    returns = (
        candles.where((close > 0) & (close <= F.col("high")))
        .withColumn("_day", F.unix_date("event_date"))
        .withColumns(
            {
                "daily_return": close / previous_close - 1,
                "peak_close": F.max(close).over(window),
            }
        )
    )
    return returns.select(
        "symbol",
        "event_date",
        "daily_return",
        F.stddev_samp("daily_return")
        .over(window.rangeBetween(1 - volatility_days, 0))
        .alias("volatility"),
        "peak_close",
        (close / F.col("peak_close") - 1).alias("drawdown"),
    )


def trend_signals(
    candles: DataFrame,
    fast_span: int = 12,
    slow_span: int = 26,
    dead_band: float = 0.001,
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) of positive closes, and a trend ``signal``.

    The signal is 'up' or 'down' when the fast EMA differs from the slow EMA by more than the
    fraction ``dead_band``, and 'flat' otherwise.
    """
    spans = {"fast_average": fast_span, "slow_average": slow_span}
    valid_candles = candles.where(F.col("close") > 0)
    smoothed = with_exponential_averages(
        valid_candles, ["symbol"], "event_date", "close", spans
    )
    fast, slow = map(F.col, spans)
    signal = F.when(fast > (1 + dead_band) * slow, "up").when(
        fast < (1 - dead_band) * slow, "down"
    )
    return smoothed.select(
        "symbol", "event_date", fast, slow, signal.otherwise("flat").alias("signal")
    )
