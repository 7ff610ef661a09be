"""Readers for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks import schemas

INPUT_SCHEMAS = {
    "raw_ohlcv": schemas.HISTORY_SCHEMA,
    "landing_ohlcv": schemas.HISTORY_SCHEMA,
    "ticker_responses": schemas.TICKER_RESPONSES_SCHEMA,
    "candle_responses": schemas.CANDLE_RESPONSES_SCHEMA,
    "hourly_updates": schemas.HOURLY_UPDATES_SCHEMA,
    "pair_listings": schemas.PAIR_LISTINGS_SCHEMA,
    "valid_domains": schemas.VALID_DOMAINS_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw ticker and candle responses and return them in that order."""
    return read_input(spark, data_dir, "ticker_responses"), read_input(
        spark, data_dir, "candle_responses"
    )
