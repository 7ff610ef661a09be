"""Derived columns: surrogate keys, metrics, distances and parsed strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions import numbers, text
from candleworks.plans.common import union_with_labels
from candleworks.schemas import VERSION_KEY
from candleworks.sources.inputs import read_input

TICKET_PATTERN = "REF-[0-9]{3,}"


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a hashed surrogate key per landing row, plus a legacy key that treats nulls as empty strings."""
    return read_input(spark, data_dir, "landing_ohlcv").select(
        *VERSION_KEY,
        text.surrogate_key(*VERSION_KEY).alias("surrogate_key"),
        text.surrogate_key(*VERSION_KEY, null_text="").alias("legacy_key"),
    )


def safe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading metrics for each landing row, handling nulls and division by zero."""
    return read_input(spark, data_dir, "landing_ohlcv").select(
        *VERSION_KEY,
        numbers.safe_add("high", "low", "close").alias("price_sum"),
        numbers.safe_subtract("volume", "taker_buy_base").alias("taker_sell_base"),
        numbers.safe_divide("quote_asset_volume", "volume").alias("mean_price"),
        numbers.safe_divide("quote_asset_volume", "number_of_trades").alias(
            "mean_trade_value"
        ),
    )


def measure_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each office's area in square metres, the log of its area in square feet and a uniform random value."""
    return read_input(spark, data_dir, "pair_listings").select(
        "listing_id",
        numbers.square_feet_to_square_metres("office.area_ft2").alias("area_m2"),
        numbers.natural_log("office.area_ft2").alias("log_area"),
        F.rand().alias("draw"),
    )


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance from each issuer's registered seat to its office."""
    coordinate_columns = ("seat.lat", "seat.lon", "office.lat", "office.lon")
    return read_input(spark, data_dir, "pair_listings").select(
        "listing_id",
        numbers.great_circle_distance(*coordinate_columns, unit="mi").alias("miles"),
        numbers.great_circle_distance(*coordinate_columns, unit="km").alias(
            "kilometres"
        ),
    )


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path and two query parameters from each issuer website and request URL."""
    websites = read_input(spark, data_dir, "pair_listings").select(
        "listing_id", "website"
    )
    requests = (
        read_input(spark, data_dir, "candle_responses")
        .select("response_id", "request_url")
        .distinct()
    )
    urls = union_with_labels(
        "origin",
        {
            "listing": websites.toDF("row_id", "url"),
            "request": requests.toDF("row_id", "url"),
        },
    )
    return urls.select(
        "origin",
        "row_id",
        text.url_host("url").alias("host"),
        text.url_path("url").alias("path"),
        text.url_parameter("url", "source").alias("source_param"),
        text.url_parameter("url", "limit").alias("limit_param"),
    )


def regex_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the first ticket reference in each listing's notes, and the second when searching from position 10."""
    return read_input(spark, data_dir, "pair_listings").select(
        "listing_id",
        text.regex_position("notes", TICKET_PATTERN).alias("first_at"),
        text.regex_position(
            "notes", TICKET_PATTERN, position=10, occurrence=2, flags="i"
        ).alias("second_at"),
    )
