"""Data quality checks on aggregates by symbol, day and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.dates import month_start
from candleworks.functions.numbers import safe_divide
from candleworks.functions.times import TimestampLike
from candleworks.operators.candles import HOUR_KEY, with_event_date
from candleworks.operators.quantiles import rank_values, ranked_quantile
from candleworks.plans.common import union_with_labels, read_candles
from candleworks.quality import aggregates, rules
from candleworks.quality.aggregates import find_failing_groups
from candleworks.schemas import CANDLE_KEY, MEASURES
from candleworks.sources.inputs import read_input


def at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures that are entirely null for each symbol."""
    landing_df = read_input(spark, data_dir, "landing_ohlcv")
    failing = find_failing_groups(
        landing_df, map(aggregates.at_least_one, MEASURES), ["symbol"]
    )
    return failing.select("symbol", "column_name", "row_count")


def not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols whose close price is constant."""
    landing_df = read_input(spark, data_dir, "landing_ohlcv")
    failing = find_failing_groups(
        landing_df, [aggregates.not_constant("close")], ["symbol"]
    )
    return failing.select(
        "symbol", F.col("observed").alias("constant_value"), "row_count"
    )


def not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols whose taker buy volume is null in more than 5% of rows."""
    rule = aggregates.not_null_proportion("taker_buy_base", at_least=0.95)
    failing = find_failing_groups(
        read_input(spark, data_dir, "landing_ohlcv"), [rule], ["symbol"]
    )
    return failing.select(
        "symbol", "row_count", F.col("observed").alias("not_null_proportion")
    )


def expression_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a symbol's taker buy share of quote volume is out of bounds."""
    traded = read_candles(spark, data_dir).where("quote_asset_volume > 0")
    rule = rules.between(
        safe_divide("sum(taker_buy_quote)", "sum(quote_asset_volume)"), 0.42, 0.58
    )
    group_by = ["symbol", "month_start"]
    failing = find_failing_groups(
        traded.withColumn("month_start", month_start("event_date")), [rule], group_by
    )
    return failing.select(*group_by, F.col("observed").alias("taker_share"))


def row_count_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols whose history length is out of bounds and the feed days without exactly 24 final updates."""
    symbol_days = (
        read_input(spark, data_dir, "landing_ohlcv")
        .select(*CANDLE_KEY)
        .dropna()
        .distinct()
    )
    final_updates = (
        read_input(spark, data_dir, "hourly_updates")
        .where("is_final")
        .dropna(subset=HOUR_KEY)
    )
    history_failures = find_failing_groups(
        symbol_days, [aggregates.row_count(min_value=30, max_value=730)], ["symbol"]
    )
    failing = {
        "history_between": history_failures.withColumn("event_date", F.lit(None)),
        "hours_equal": find_failing_groups(
            with_event_date(final_updates),
            [aggregates.row_count(equals=24)],
            CANDLE_KEY,
        ),
    }
    return union_with_labels(
        "check_name",
        {name: df.select(*CANDLE_KEY, "row_count") for name, df in failing.items()},
    )


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each trading day's exact distinct counts of batches, symbols and close prices against their bounds."""
    checks = [
        aggregates.distinct_count("batch_id", equals=1).named("equal"),
        aggregates.distinct_count("symbol", min_value=5, strictly=True).named(
            "greater_than"
        ),
        aggregates.distinct_count("symbol", max_value=5000, strictly=True).named(
            "less_than"
        ),
        aggregates.distinct_count("close", min_value=10, max_value=100_000).named(
            "between"
        ),
        aggregates.unique_proportion("symbol", min_value=0.4, max_value=1).named(
            "proportion"
        ),
    ]
    landing_df = read_input(spark, data_dir, "landing_ohlcv").where(
        "event_date IS NOT NULL"
    )
    return aggregates.evaluate_rules(landing_df, checks, ["event_date"]).drop(
        "row_count", "column_name"
    )


def statistic_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trade count statistics that are out of bounds for each symbol."""
    trades = "number_of_trades"
    zero_trade_volumes = [
        F.when(F.col(trades) == 0, F.col(name))
        for name in ("volume", "quote_asset_volume")
    ]
    checks = [
        aggregates.statistic(trades, "mean", min_value=100, max_value=200_000),
        rules.between(ranked_quantile(0.5), 100, 200_000).named("median"),
        rules.between(ranked_quantile(0.95), max_value=300_000).named("quantile"),
        aggregates.statistic(trades, "stdev", min_value=1, max_value=100_000),
        aggregates.statistic(trades, "min", min_value=1),
        aggregates.statistic(trades, "max", max_value=1_000_000),
        aggregates.statistic(trades, "sum", min_value=10_000),
        aggregates.multicolumn_sum(zero_trade_volumes, equals=0),
    ]
    candles = rank_values(
        read_candles(spark, data_dir, "volume", "quote_asset_volume", trades),
        trades,
        ["symbol"],
    )
    return find_failing_groups(candles, checks, ["symbol"]).select(
        "symbol", "check_name", "observed"
    )


def recency(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2025-03-12"
) -> DataFrame:
    """Return the symbols whose latest candle is more than a day old."""
    age_limit = {"datepart": "day", "interval": 1, "as_of": as_of, "whole_days": True}
    rule = aggregates.recency("event_date", **age_limit)
    failing = find_failing_groups(
        read_input(spark, data_dir, "landing_ohlcv"), [rule], ["symbol"], "date"
    )
    threshold = aggregates.recency_threshold(**age_limit).alias("threshold")
    return failing.select("symbol", F.col("observed").alias("most_recent"), threshold)


def freshness(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2025-03-11 00:30"
) -> DataFrame:
    """Check whether each symbol, and the feed as a whole, received a final candle in the last two hours."""
    recent = aggregates.null_unless_recent(
        F.when(F.col("is_final"), F.col("received_at")), "hour", 2, as_of
    )
    feed = read_input(spark, data_dir, "hourly_updates")
    per_symbol = feed.groupBy("symbol").agg(
        F.count(recent).alias("recent_rows"), F.max(recent).alias("latest_received")
    )
    overall = per_symbol.agg(
        F.lit(None).alias("symbol"),
        F.coalesce(F.sum("recent_rows"), F.lit(0)).alias("recent_rows"),
        F.max("latest_received").alias("latest_received"),
    )
    return union_with_labels(
        "scope", {"symbol": per_symbol, "table": overall}
    ).withColumn("passed", F.col("recent_rows") > 0)
