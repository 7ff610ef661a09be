"""Ingestion plans that parse landed API responses into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks import schemas
from candleworks.jobs import ingest
from candleworks.jobs.batches import raw_table
from candleworks.jobs.quarantine import quarantine_table, validate_responses
from candleworks.operators.candles import with_event_date
from candleworks.scratch import new_scratch_path
from candleworks.sources import payloads
from candleworks.sources.inputs import read_input, read_responses


def ticker_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid ticker responses into one typed row per entry."""
    return payloads.parse_ticker_history(
        read_input(spark, data_dir, "ticker_responses")
    )


def kline_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid candle responses into one row per candle (kline), casting all twelve fields."""
    return payloads.parse_candle_history(
        read_input(spark, data_dir, "candle_responses")
    )


def daily_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event date to the ``kline_ingest`` output and conform it to the staging schema."""
    return with_event_date(kline_ingest(spark, data_dir)).select(
        schemas.STAGING_SCHEMA.names
    )


def top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most traded USDT pairs in each batch."""
    return ingest.get_top_pairs(read_input(spark, data_dir, "ticker_responses"))


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each response and quarantine the rejected ones."""
    quarantine = quarantine_table(spark, new_scratch_path(spark, "quarantine"))
    return validate_responses(*read_responses(spark, data_dir), quarantine)


def market_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the top pairs of every batch into a new raw table and return its rows."""
    base_path = new_scratch_path(spark, "ingest")
    raw = raw_table(spark, f"{base_path}/raw")
    ingest.ingest_market(
        *read_responses(spark, data_dir),
        raw,
        quarantine_table(spark, f"{base_path}/quarantine"),
    )
    return raw.read().select(schemas.STAGING_SCHEMA.names)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the candles for the top pairs of every batch to CSV and read them back."""
    base_path = new_scratch_path(spark, "export")
    export = ingest.export_table(spark, f"{base_path}/candles")
    quarantine = quarantine_table(spark, f"{base_path}/quarantine")
    ingest.export_candles(*read_responses(spark, data_dir), export, quarantine)
    return export.read()
