"""Drift detection since the last audit, and reconciliation of hourly against daily candles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.operators import candles
from candleworks.schemas import CANDLE_KEY, MEASURES
from candleworks.scratch import materialize

HOURS_PER_DAY = 24


def drift(audited: DataFrame, appended: DataFrame) -> DataFrame:
    """Return the candles 'added' or 'restated' by rows appended since the audit.

    A newer version with identical measures does not count as a change. The audited and current
    states are computed in a single aggregation.
    """
    combined = audited.withColumn("_audited", F.lit(True)).unionByName(
        appended.withColumn("_audited", F.lit(False))
    )
    states = combined.groupBy(*CANDLE_KEY).agg(
        F.max(F.when(F.col("_audited"), candles.version())).alias("audit"),
        F.max(candles.version()).alias("current"),
    )
    audit, current = F.col("audit"), F.col("current")
    changed_count = sum(
        (~audit[name].eqNullSafe(current[name])).cast("int") for name in MEASURES
    )
    return states.where(audit.isNull() | (changed_count > 0)).select(
        *CANDLE_KEY,
        F.when(audit.isNull(), "added").otherwise("restated").alias("change_kind"),
        F.when(audit.isNotNull(), changed_count).alias("changed_measures"),
        *[
            F.col(state)[name].alias(f"{state}_{name}")
            for name in ("close", "volume")
            for state in ("audit", "current")
        ],
    )


def filter_to_date_range(history: DataFrame, reference: DataFrame) -> DataFrame:
    """Filter ``history`` to the inclusive ``event_date`` range of ``reference``.

    The bounds are collected first so that the filter can be pushed down to the scan.
    """
    min_date, max_date = reference.agg(F.min("event_date"), F.max("event_date")).first()
    return history.where(F.col("event_date").between(F.lit(min_date), F.lit(max_date)))


def reconcile_feed(
    feed: DataFrame, history: DataFrame, tolerance_percent: int = 1
) -> DataFrame:
    """Reconcile the hourly feed's trade counts against the daily candles, per symbol and day.

    ``verdict`` is 'no_daily', 'incomplete' (hours are missing), 'mismatch' or 'ok'.
    """
    hourly = candles.with_event_date(
        candles.get_latest_updates(feed.dropna(subset=candles.HOUR_KEY))
    )
    feed_totals = materialize(
        hourly.groupBy(*CANDLE_KEY).agg(
            F.count("*").alias("hours"), F.sum("number_of_trades").alias("feed_trades")
        )
    )
    daily = candles.get_current_candles(
        filter_to_date_range(history, feed_totals), "number_of_trades"
    )
    feed_trades = F.col("feed_trades")
    daily_trades = F.col("daily_trades")
    verdict = (
        F.when(daily_trades.isNull(), "no_daily")
        .when((F.col("hours") != HOURS_PER_DAY) | feed_trades.isNull(), "incomplete")
        .when(
            100 * F.abs(feed_trades - daily_trades)
            > tolerance_percent * F.abs(daily_trades),
            "mismatch",
        )
        .otherwise("ok")
    )
    joined = feed_totals.join(
        daily.withColumnRenamed("number_of_trades", "daily_trades"),
        list(CANDLE_KEY),
        "left",
    )
    return joined.withColumn("verdict", verdict)
