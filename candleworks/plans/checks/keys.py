"""Data quality checks for key uniqueness and distinct value sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks.plans.checks.rows import KNOWN_STATUSES, OPEN_ENDED
from candleworks.plans.common import union_with_labels
from candleworks.quality import rules, values
from candleworks.schemas import CANDLE_KEY
from candleworks.sources.inputs import read_input


def unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (symbol, date) keys in the landing table."""
    return values.repeated_keys(
        read_input(spark, data_dir, "landing_ohlcv"), CANDLE_KEY
    )


def uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that duplicate a symbol's open-ended period or start date, or repeat a name within the row."""
    listings = read_input(spark, data_dir, "pair_listings")
    distinct_names_rule = rules.unique_within_record(
        ["symbol", "base_asset", "quote_asset"]
    )
    violations_by_check = {
        "column": values.find_duplicate_rows(listings.where(OPEN_ENDED), ["symbol"]),
        "compound": values.find_duplicate_rows(listings, ["symbol", "valid_from"]),
        "within_record": listings.where(distinct_names_rule.broken),
    }
    return union_with_labels("check_name", violations_by_check).select(
        "listing_id", "check_name"
    )


def consistent_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with inconsistent casing in the landing table."""
    violations = values.inconsistent_casing(
        read_input(spark, data_dir, "landing_ohlcv"), "symbol"
    )
    return violations.withColumnRenamed("lower_value", "lower_symbol")


def not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forbidden status values in the listings."""
    listings = read_input(spark, data_dir, "pair_listings")
    violations = values.forbidden_values(
        listings, "status", ["UNKNOWN", "TEST", "REMOVED"]
    )
    return violations.select("status").toDF("value_field")


def distinct_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distinct listing statuses, and the two most frequent ones, against their expected sets."""
    listings = read_input(spark, data_dir, "pair_listings")
    expected = [*KNOWN_STATUSES, "DELISTED"]
    violations_by_check = {
        "in_set": values.unexpected_values(listings, "status", expected),
        "contain_set": values.absent_values(listings, "status", expected),
        "equal_set": values.set_differences(listings, "status", expected),
        "most_common": values.unexpected_leaders(
            listings, "status", ["TRADING", "AUCTION"], top_n=2
        ),
    }
    return union_with_labels("check_name", violations_by_check)
