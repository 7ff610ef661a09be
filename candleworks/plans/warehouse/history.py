"""Queries for the raw history table and its audit snapshot."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.analytics.audits import drift
from candleworks.functions.times import timestamp_literal
from candleworks.jobs.batches import raw_table, split_by_day
from candleworks.jobs.ingest import AUDIT_PIN
from candleworks.jobs.versions import update_versions, versions_table
from candleworks.plans.common import union_with_labels
from candleworks.scratch import new_scratch_path
from candleworks.sources.inputs import read_input

log = logging.getLogger(__name__)


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history to a new date-partitioned raw table and read back all rows."""
    raw = raw_table(spark, new_scratch_path(spark, "raw"))
    raw.append(read_input(spark, data_dir, "raw_ohlcv"))
    return raw.read().select(schemas.HISTORY_SCHEMA.names)


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a raw table in daily increments, compact it and return its current and pinned snapshots."""
    history = read_input(spark, data_dir, "raw_ohlcv")
    load_date = F.col("loaded_at").cast("date")
    raw = raw_table(spark, new_scratch_path(spark, "raw"))
    for daily_df, batches in split_by_day(history, load_date):
        raw.append(daily_df, batches=batches)
        raw.pin(AUDIT_PIN)
    log.info("%s leaves %d folders unused", raw.compact(), len(raw.unused_folders()))
    raw.append(raw.without_stored_batches(history))
    pinned_df = raw.read(AUDIT_PIN) if raw.snapshot().version else raw.read()
    return union_with_labels(
        "state", {"current": raw.read(), AUDIT_PIN: pinned_df}
    ).select("state", *schemas.HISTORY_SCHEMA.names)


def candle_versions(
    spark: SparkSession, data_dir: str, second_run_from: str = "2025-03-06"
) -> DataFrame:
    """Return every version of each candle after an initial load and an incremental update."""
    history = read_input(spark, data_dir, "raw_ohlcv")
    is_second_run = F.col("loaded_at") >= timestamp_literal(second_run_from)
    versions = versions_table(spark, new_scratch_path(spark, "versions"))
    update_versions(
        versions, history.where(~is_second_run), history.where(~is_second_run)
    )
    update_versions(versions, history.where(is_second_run), history)
    return (
        versions.read()
        .withColumnRenamed("version_number", "version")
        .drop("seen_batch_id")
    )


def audit_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and read the audit snapshot pinned after the first day's loads."""
    history = raw_table(spark, new_scratch_path(spark, "raw"), grain="month")
    for load_df in _split_by_first_load_date(read_input(spark, data_dir, "raw_ohlcv")):
        history.append(load_df)
        history.pin(AUDIT_PIN)
    return history.read(AUDIT_PIN).select(schemas.HISTORY_SCHEMA.names)


def audit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles that were added or restated after the first day's loads."""
    return drift(*_split_by_first_load_date(read_input(spark, data_dir, "raw_ohlcv")))


def _split_by_first_load_date(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    load_date = F.col("loaded_at").cast("date")
    first_load_date = F.lit(history.agg(F.min(load_date)).first()[0])
    return history.where(load_date == first_load_date), history.where(
        load_date > first_load_date
    )
