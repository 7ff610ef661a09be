"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

import datetime as dt
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.analytics import faults, segments
from candleworks.analytics.forecast import forecast_traded_value
from candleworks.plans.common import read_candles
from candleworks.plans.market import learning
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows

SPLIT_DATE = dt.date(2025, 2, 1)


@pytest.fixture(scope="module")
def candles(spark, large_sample_dir):
    return read_candles(spark, large_sample_dir).checkpoint()


def make_market_candles(spark, traded_values):
    """Build one candle per ``(symbol, day offset from SPLIT_DATE, traded value)`` tuple."""
    rows = [
        dict.fromkeys(schemas.MEASURES, 1)
        | {
            "symbol": symbol,
            "event_date": SPLIT_DATE + dt.timedelta(day_offset),
            "quote_asset_volume": value,
        }
        for symbol, day_offset, value in traded_values
    ]
    return make_dataframe(spark, schemas.struct(**schemas.CANDLE_TYPES), rows)


def test_forecast_outperforms_previous_day_baseline(candles):
    forecast = forecast_traded_value(candles, SPLIT_DATE)
    held_out = forecast.predictions.toPandas()
    rmses = [
        np.sqrt(((held_out[name] - held_out.actual) ** 2).mean())
        for name in ("predicted", "baseline")
    ]
    assert len(held_out) > 500 and held_out.event_date.min() == SPLIT_DATE
    assert [forecast.model_error, forecast.baseline_error] == pytest.approx(rmses)
    assert forecast.model_error < 0.95 * forecast.baseline_error


def test_forecast_has_no_target_leakage(candles):
    day = dt.date(2025, 2, 10)
    perturbed_volume = F.col("quote_asset_volume") * F.when(
        F.col("event_date") >= day, 1000
    ).otherwise(1)
    original_df, perturbed_df = (
        forecast_traded_value(df, SPLIT_DATE)
        .predictions.where(F.col("event_date") <= day)
        .drop("actual")
        for df in (candles, candles.withColumn("quote_asset_volume", perturbed_volume))
    )
    assert_rows_equal(perturbed_df, collect_sorted_rows(original_df))


def test_forecast_is_finite_without_history_and_after_nan(spark):
    values = [1.0, float("nan"), 1.0, 0.0, 1.0]
    market_df = make_market_candles(
        spark, [("A", day, value) for day, value in enumerate(values)]
    )
    assert_rows_equal(
        forecast_traded_value(market_df, SPLIT_DATE).predictions.select("predicted"),
        [(0.0,), (0.0,)],
    )


@pytest.mark.parametrize("folder", ["dirty_dir", "sample_dir", "large_sample_dir"])
def test_symbols_are_assigned_to_nearest_centroid(spark, request, folder):
    result = learning.symbol_segments(spark, request.getfixturevalue(folder)).toPandas()
    features = result[list(segments.FEATURES)]
    features = (features / features.std()).to_numpy()
    assert result.symbol.is_unique and set(result.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == result.segment).mean() >= 0.99


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], 0),
        ([5.0] * 3, 1),
        ([1.0, 2.0, 2.0], 2),
        ([1.0] * 200 + [1.001, 1e3, 1e200], 4),
    ],
)
def test_low_cardinality_input_has_one_segment_per_distinct_profile(
    spark, values, expected
):
    market_df = make_market_candles(
        spark, [(f"S{n}", 0, value) for n, value in enumerate(values)]
    )
    assert (
        segments.segment_symbols(market_df).select("segment").distinct().count()
        == expected
    )


def test_segmentation_converges_from_poor_initial_centroids(spark, monkeypatch):
    initial_model = Mock(
        **{"clusterCenters.return_value": [np.array([100.0 + n]) for n in range(4)]}
    )
    monkeypatch.setattr(segments.KMeans, "fit", lambda *_: initial_model)
    market_df = make_market_candles(spark, [(f"S{n}", 0, 1.5**n) for n in range(24)])
    result = segments.segment_symbols(market_df).toPandas()
    centroids = result.groupby("segment").log_turnover.mean()
    distances = np.abs(result.log_turnover.to_numpy()[:, None] - centroids.to_numpy())
    assert list(centroids.index) == [0, 1, 2, 3]
    assert distances[np.arange(24), result.segment] == pytest.approx(
        distances.min(axis=1)
    )


@pytest.fixture(scope="module")
def fault_model(candles):
    return faults.AnomalyModel.fit(
        faults.compute_candle_signals(candles.where(F.col("event_date") < SPLIT_DATE))
    )


@pytest.mark.parametrize(
    ("measure", "factor"),
    [
        ("close", 100),
        ("volume", 2),
        ("taker_buy_quote", 0.5),
        ("number_of_trades", 1000),
    ],
)
def test_injected_anomalies_are_flagged(candles, fault_model, measure, factor):
    # Inject anomalies by corrupting one day's candles.
    is_injected = F.col("event_date") == dt.date(2025, 2, 20)
    corrupted_df = candles.withColumn(
        measure, F.col(measure) * F.when(is_injected, factor).otherwise(1)
    )
    signals_df = faults.compute_candle_signals(
        corrupted_df.dropna().where("volume > 0")
    )
    scored_df = fault_model.score(signals_df).where(F.col("event_date") >= SPLIT_DATE)
    anomaly_rates = dict(
        collect_sorted_rows(
            scored_df.groupBy(is_injected).agg(F.avg(F.col("is_anomaly").cast("int")))
        )
    )
    assert anomaly_rates[True] > 0.95
    assert anomaly_rates[False] < 0.03


def test_every_dirty_candle_gets_a_finite_score(spark, dirty_dir):
    scored = learning.learned_candle_anomalies(spark, dirty_dir).toArrow()
    assert_rows_equal(
        scored.select(schemas.CANDLE_KEY),
        collect_sorted_rows(read_candles(spark, dirty_dir).select(*schemas.CANDLE_KEY)),
    )
    assert np.isfinite(scored["score"].to_numpy()).all()
