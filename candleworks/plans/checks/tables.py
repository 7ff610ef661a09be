"""Data quality checks across the raw, landing, hourly feed and listings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks.analytics.audits import HOURS_PER_DAY, filter_to_date_range
from candleworks.operators.candles import HOUR_KEY, get_current_candles, with_event_date
from candleworks.quality import comparisons
from candleworks.quality.comparisons import Comparison
from candleworks.quality.suite import (
    run_grouped_checks,
    report_table,
    run_check,
    run_suite,
)
from candleworks.schemas import CANDLE_KEY, STAGING_SCHEMA, VERSION_KEY
from candleworks.scratch import new_scratch_path
from candleworks.sources.inputs import read_input

LANDING_SUITE = {
    "landing_ohlcv": [
        {"check": "not_null", "column": "close"},
        {"check": "is_positive", "column": "volume"},
        {"check": "not_empty_string", "column": "symbol"},
        {"check": "expression_is_true", "expression": "high >= low"},
        {"check": "relationships", "column": "symbol", "other": "pair_listings"},
        {"check": "unique_combination", "columns": VERSION_KEY},
        {"check": "equal_rowcount", "other": "raw_ohlcv"},
        {
            "check": "recency",
            "column": "event_date",
            "datepart": "day",
            "interval": 1,
            "as_of": "2025-03-12",
        },
    ]
}
BATCH_CHECKS = [
    {"name": "symbol_not_null", "check": "not_null", "column": "symbol"},
    {
        "name": "taker_not_null",
        "check": "not_null",
        "column": "taker_buy_base",
        "severity": "warn",
    },
    {
        "name": "close_not_null",
        "check": "not_null",
        "column": "close",
        "error_if": ">10",
    },
    {
        "name": "volume_is_positive",
        "check": "is_positive",
        "column": "volume",
        "warn_if": ">1",
        "error_if": ">4",
    },
    # Inverted check: violations are expected, since a batch should contain candles for its load date.
    {
        "name": "same_day_candles",
        "check": "expression_is_true",
        "expression": "event_date != date(loaded_at)",
        "warn_if": "<4",
        "error_if": "=0",
    },
]


def relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with positive volume whose symbol has no listing with TRADING status."""
    traded_candles = (
        read_input(spark, data_dir, "landing_ohlcv")
        .where("volume > 0")
        .select(*VERSION_KEY)
    )
    trading_listings = read_input(spark, data_dir, "pair_listings").where(
        "status = 'TRADING'"
    )
    return comparisons.orphans(traded_candles, trading_listings, "symbol")


def equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and landing row counts per batch and log the failure count."""
    return run_check(
        "equal_rowcount", *_read_raw_and_landing(spark, data_dir), group_by=["batch_id"]
    ).rows


def fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol has fewer fact rows than raw rows and log the failure count."""
    raw, landing = _read_raw_and_landing(spark, data_dir)
    result = run_check(
        "fewer_rows_than",
        landing.select(*CANDLE_KEY).distinct(),
        raw,
        group_by=["symbol"],
    )
    return result.rows.withColumnsRenamed(
        {"count_a": "count_model", "count_b": "count_comparison"}
    )


def table_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows present only in the raw (a) or only in the landing (b) table and log the failure count."""
    return run_check(
        "table_equality",
        *_read_raw_and_landing(spark, data_dir),
        columns=STAGING_SCHEMA.names,
    ).rows


def cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates whose row counts differ between the raw and landing tables."""
    raw, landing = _read_raw_and_landing(spark, data_dir)
    return comparisons.differing_frequencies(
        raw, landing, "event_date", labels=("raw", "landing")
    )


def equal_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates whose trade totals differ by more than 1% between the raw and landing tables."""
    raw, landing = (
        get_current_candles(df, "number_of_trades")
        for df in _read_raw_and_landing(spark, data_dir)
    )
    mismatches = comparisons.unequal_aggregates(
        raw,
        landing,
        ["event_date"],
        expression="sum(number_of_trades)",
        tolerance_percent=0.01,
    )
    return mismatches.withColumnsRenamed(
        {"value": "raw_trades", "other_value": "landing_trades"}
    )


def table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed symbol's hour count, day count and maximum price with the raw history for the same dates."""
    feed = with_event_date(
        read_input(spark, data_dir, "hourly_updates").dropna(subset=HOUR_KEY)
    )
    history = filter_to_date_range(read_input(spark, data_dir, "raw_ohlcv"), feed)
    day_count_expr = "count(DISTINCT event_date)"
    checks = [
        Comparison(
            "count(DISTINCT open_time)",
            day_count_expr,
            factor=HOURS_PER_DAY,
            name="row_count",
        ),
        Comparison(day_count_expr, name="distinct_count"),
        Comparison(
            "coalesce(max(high), 0)", tolerance_percent=0.01, name="aggregation"
        ),
    ]
    results = comparisons.reconcile(feed, history, checks, ["symbol"]).where("has_rows")
    return results.selectExpr(
        "symbol",
        "check_name",
        "value AS feed_value",
        "coalesce(other_value, 0) AS history_value",
        "passed",
    )


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``LANDING_SUITE`` and return the stored report."""
    tables = {
        name: read_input(spark, data_dir, name)
        for name in ("landing_ohlcv", "raw_ohlcv", "pair_listings")
    }
    result = run_suite(
        tables, LANDING_SUITE, report_table(spark, new_scratch_path(spark, "report"))
    )
    return result.rows.select("check_name", "failures", "passed")


def check_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``BATCH_CHECKS`` on each landing batch and return the stored results."""
    landing = read_input(spark, data_dir, "landing_ohlcv")
    result = run_grouped_checks(
        landing, ["batch_id"], BATCH_CHECKS, new_scratch_path(spark, "grades")
    )
    return result.rows.drop("column_name").withColumnRenamed(
        "group_passed", "batch_passed"
    )


def _read_raw_and_landing(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "raw_ohlcv"), read_input(
        spark, data_dir, "landing_ohlcv"
    )
