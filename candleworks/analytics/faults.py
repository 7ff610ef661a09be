"""Multivariate anomaly detection for candles whose measures are individually plausible but inconsistent.

Each candle is described by scale-invariant signals, such as its mean traded price relative to its
high and low. The model estimates their market-wide centre and covariance, trimming outliers so
that anomalies do not distort the fit. A candle's score is its Mahalanobis distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.core import all_of, record
from candleworks.functions.numbers import is_finite, zero_if_null
from candleworks.scratch import materialize

SIGNALS = (
    "close_vs_open",
    "high_vs_body",
    "low_vs_body",
    "mean_price_vs_range",
    "taker_price_vs_mean",
    "taker_share",
    "trade_size_vs_usual",
    "turnover_vs_usual",
)
# Sentinel for an undefined log ratio, such as one whose operands have opposite signs.
IMPOSSIBLE_LOG_RATIO = 20.0
# Differences below 0.5% are rounding noise, however low a signal's variance is.
MIN_SCALE = 0.005
RESOLUTION = MIN_SCALE / 10
# Quantiles of a normal distribution at -1, 0 and +1 standard deviations.
ONE_SIGMA_QUANTILES = (0.1587, 0.5, 0.8413)
# Candles with a standardized signal of at least this magnitude are excluded from the covariance.
TRIM_THRESHOLD = 6.0
RIDGE = 0.1
DEFAULT_THRESHOLD = 12.0


@dataclass(frozen=True)
class AnomalyModel:
    """Each signal's centre and scale, and the whitening matrix for the standardized signals."""

    centres: tuple[float, ...]
    scales: tuple[float, ...]
    whitening: np.ndarray

    @classmethod
    def fit(cls, signals: DataFrame) -> AnomalyModel:
        """Fit on the output of ``compute_candle_signals`` in two scans, collecting only summary statistics."""
        quantiles = _compute_one_sigma_quantiles(signals)
        lows, centres, highs = zip(
            *[quantiles.get(name) or (0.0, 0.0, 0.0) for name in SIGNALS], strict=True
        )
        scales = tuple(
            max((high - low) / 2, MIN_SCALE)
            for low, high in zip(lows, highs, strict=True)
        )

        standardized = _standardize_signals(signals, centres, scales)
        inliers = standardized.where(
            all_of(F.abs(name) < TRIM_THRESHOLD for name in SIGNALS)
        )
        index_pairs = list(combinations_with_replacement(range(len(SIGNALS)), 2))
        moments = inliers.agg(
            *[F.avg(F.col(SIGNALS[i]) * F.col(SIGNALS[j])) for i, j in index_pairs]
        ).first()
        covariance = np.zeros((len(SIGNALS), len(SIGNALS)))
        for (i, j), moment in zip(index_pairs, moments, strict=True):
            covariance[i, j] = covariance[j, i] = moment or 0.0
        np.fill_diagonal(covariance, np.maximum(covariance.diagonal(), 1.0) + RIDGE)
        return cls(centres, scales, np.linalg.inv(np.linalg.cholesky(covariance)))

    def score(
        self, signals: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return each candle's ``score``, ``is_anomaly`` flag and most extreme signal (``main_signal``)."""
        components = [
            sum(
                F.col(name) * float(weight)
                for name, weight in zip(SIGNALS, row, strict=True)
            )
            for row in self.whitening
        ]
        distance = F.sqrt(sum(F.pow(component, 2) for component in components))
        max_deviation = F.greatest(
            *[record(size=F.abs(name), signal=name) for name in SIGNALS]
        )
        scored = _standardize_signals(signals, self.centres, self.scales).withColumn(
            "score", distance
        )
        return scored.select(
            "symbol",
            "event_date",
            "score",
            (F.col("score") > threshold).alias("is_anomaly"),
            max_deviation["signal"].alias("main_signal"),
        )


def score_candles(
    candles: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Fit an anomaly model on the candles and score each of them."""
    signals = materialize(compute_candle_signals(candles))
    return AnomalyModel.fit(signals).score(signals, threshold)


def compute_candle_signals(candles: DataFrame) -> DataFrame:
    """Compute the ``SIGNALS`` for each candle. A signal is null if a required measure is missing."""
    open_, high, low, close = map(F.col, ("open", "high", "low", "close"))
    traded_value = F.col("quote_asset_volume")
    volume = F.col("volume")
    taker_value = F.col("taker_buy_quote")
    taker_volume = F.col("taker_buy_base")

    def subtract_symbol_median(signal: Column) -> Column:
        return signal - F.median(signal).over(Window.partitionBy("symbol"))

    signals = (
        _log_ratio(close, open_),
        _log_ratio(high, F.greatest(open_, close)),
        _log_ratio(F.least(open_, close), low),
        _log_ratio(traded_value, volume * (high + low) / 2),
        _log_ratio(taker_value * volume, taker_volume * traded_value),
        _log_ratio(taker_volume, volume),
        subtract_symbol_median(_log_ratio(traded_value, F.col("number_of_trades"))),
        subtract_symbol_median(F.when(is_finite(traded_value), F.ln(traded_value))),
    )
    return candles.select("symbol", "event_date", *signals).toDF(
        "symbol", "event_date", *SIGNALS
    )


def _log_ratio(numerator: Column, denominator: Column) -> Column:
    log_ratio = F.ln(numerator) - F.ln(denominator)
    is_missing = (
        numerator.isNull()
        | denominator.isNull()
        | ((numerator == 0) & (denominator == 0))
    )
    return F.when(is_finite(log_ratio), log_ratio).when(
        ~is_missing, IMPOSSIBLE_LOG_RATIO
    )


def _compute_one_sigma_quantiles(signals: DataFrame) -> dict[str, list[float] | None]:
    """Compute quantiles from per-signal histograms, which are small as rounded logs have low cardinality."""
    unpivoted = signals.unpivot([], list(SIGNALS), "signal", "value")
    histograms = unpivoted.groupBy(
        "signal", F.rint(F.col("value") / RESOLUTION).alias("steps")
    ).count()
    quantiles = F.percentile(
        F.col("steps") * RESOLUTION, ONE_SIGMA_QUANTILES, F.col("count")
    )
    return dict(histograms.groupBy("signal").agg(quantiles).collect())


def _standardize_signals(
    signals: DataFrame, centres: tuple[float, ...], scales: tuple[float, ...]
) -> DataFrame:
    """Centre and scale each signal. Nulls are imputed as 0 because the rule-based checks report them."""
    return signals.withColumns(
        {
            name: zero_if_null((F.col(name) - centre) / scale)
            for name, centre, scale in zip(SIGNALS, centres, scales, strict=True)
        }
    )
