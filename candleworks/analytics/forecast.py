"""Next-day forecast of each symbol's traded value, used as a baseline for volume monitoring.

A single linear model is shared by all symbols. It predicts the change in log traded value from
the previous day's deviation from its trailing averages, and from the day of the week.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.numbers import is_finite, zero_if_null
from candleworks.scratch import materialize

log = logging.getLogger(__name__)

TRAILING_CANDLES = (2, 7, 28)
RIDGE = 1e-4


@dataclass(frozen=True)
class Forecast:
    """Held-out predictions, with the RMSE of the model and of a naive previous-day baseline."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def forecast_traded_value(candles: DataFrame, first_test_date: dt.date) -> Forecast:
    """Train on the candles before ``first_test_date`` and predict those on or after it.

    ``actual``, ``baseline`` and ``predicted`` are natural logarithms. A candle is predicted if its
    symbol traded on the previous day, and its features use only earlier candles.
    """
    examples, feature_cols = _build_examples(candles)
    examples = materialize(examples)
    is_test = F.col("event_date") >= first_test_date
    predicted_change = _fit_change_model(
        examples.where(~is_test & is_finite("actual")), feature_cols
    )
    predictions = examples.where(is_test).select(
        "symbol",
        "event_date",
        "actual",
        "baseline",
        (F.col("anchor") + predicted_change).alias("predicted"),
    )
    rmse_exprs = [
        F.sqrt(F.avg(F.pow(F.col(name) - F.col("actual"), 2)))
        for name in ("predicted", "baseline")
    ]
    evaluation_set = predictions.where(is_finite("actual") & is_finite("baseline"))
    forecast = Forecast(predictions, *evaluation_set.agg(*rmse_exprs).first())
    log.info(
        "Forecast error %s against a baseline error of %s",
        forecast.model_error,
        forecast.baseline_error,
    )
    return forecast


def _build_examples(candles: DataFrame) -> tuple[DataFrame, list[str]]:
    window = Window.partitionBy("symbol").orderBy("event_date")
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    log_value = F.when(is_finite("actual"), F.col("actual"))
    anchor = zero_if_null(F.last(log_value, ignorenulls=True).over(preceding_frame))

    frames = {
        "ever": preceding_frame,
        **{str(n): window.rowsBetween(-n, -1) for n in TRAILING_CANDLES},
    }
    features = {
        f"pull_{name}": zero_if_null(F.avg(log_value).over(frame) - anchor)
        for name, frame in frames.items()
    }
    features |= {
        f"weekday_{day}": (F.weekday("event_date") == day).cast("double")
        for day in range(1, 7)
    }
    examples = (
        candles.where(F.col("quote_asset_volume") > 0)
        .select("symbol", "event_date", F.ln("quote_asset_volume").alias("actual"))
        .withColumns(
            {
                "baseline": F.lag("actual").over(window),
                "days_since_last": F.datediff(
                    "event_date", F.lag("event_date").over(window)
                ),
                "anchor": anchor,
                **features,
            }
        )
        .where(F.col("days_since_last") == 1)
    )
    return examples, list(features)


def _fit_change_model(training_set: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return it as a column expression. Predict no change if the training set is empty."""
    if training_set.isEmpty():
        return F.lit(0.0)
    labelled = training_set.withColumn("label", F.col("actual") - F.col("anchor"))
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        labelled
    )
    model = LinearRegression(solver="normal", regParam=RIDGE).fit(assembled)
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients, strict=True)
    ]
    return sum(terms, F.lit(model.intercept))
