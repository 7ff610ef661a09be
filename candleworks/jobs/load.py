"""Incrementally load a candle history into the warehouse landing table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.jobs.batches import HistoryTable, get_batch_folders
from candleworks.operators.candles import with_event_date
from candleworks.operators.joins import lookup_join
from candleworks.quality.structure import has_columns
from candleworks.scratch import materialize

log = logging.getLogger(__name__)

# Progress key under which the landing table records the last raw version it loaded.
RAW_WRITER = "raw"


def to_landing_columns(source: DataFrame) -> DataFrame:
    """Select the landing table's columns, deriving ``event_date`` from ``open_time`` if it is missing."""
    source_columns = {name.lower() for name in source.columns}
    if "event_date" not in source_columns and "open_time" in source_columns:
        source = with_event_date(source)
    if schema_errors := has_columns(source, schemas.HISTORY_SCHEMA.names):
        raise ValueError(f"Cannot load the source: {', '.join(schema_errors)}")
    return source.select(schemas.HISTORY_SCHEMA.names)


def load_batches(source: DataFrame, landing: HistoryTable) -> int:
    """Append all new batches to the landing table unchanged and return the number of rows loaded."""
    row_count = landing.append(
        landing.without_stored_batches(to_landing_columns(source))
    )
    log.info("Loaded %d rows into %s", row_count, landing.path)
    return row_count


def load_from_raw(raw: HistoryTable, landing: HistoryTable) -> int:
    """Load new batches, and any rows streamed since the last load, from the raw table.

    Streamed rows are tracked by the raw version that added them, so a batch that arrives in several
    increments is loaded in full and exactly once. Only raw writes that contain new data are read.
    """
    snapshot = raw.snapshot()
    last_loaded_version = int(landing.snapshot().progress.get(RAW_WRITER, 0))
    is_newly_streamed = (
        F.col("streamed_in") > last_loaded_version
        if snapshot.progress
        else F.lit(False)
    )
    pending_entries, origins = _find_entries_to_load(
        raw.batches(snapshot), landing.batches(), is_newly_streamed
    )
    row_count = 0
    if origins:
        rows = raw.read_folders(get_batch_folders(snapshot, pending_entries))
        new_rows = rows.where(is_newly_streamed)
        if origins != {"stream"}:
            new_rows = landing.without_stored_batches(
                rows.where("streamed_in IS NULL")
            ).unionByName(new_rows)
        # The index entries identify the loaded batches, except that a mixed entry may contribute no rows.
        batches = None if "mixed" in origins else pending_entries.select("batch_id")
        row_count = landing.append(
            to_landing_columns(new_rows),
            f"{RAW_WRITER}/{snapshot.version}",
            batches=batches,
        )
    log.info("Loaded %d rows into %s", row_count, landing.path)
    return row_count


def load_into_catalog(source: DataFrame, table_name: str) -> int:
    """Append new batches to a catalog table, like ``load_batches``, creating the table if needed.

    Whether an interrupted load leaves a partial batch depends on the table format.
    """
    spark = source.sparkSession
    rows = to_landing_columns(source)
    if spark.catalog.tableExists(table_name):
        rows = lookup_join(
            rows,
            spark.table(table_name).select("batch_id").distinct(),
            ["batch_id"],
            "anti",
        )
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.saveAsTable(
        table_name, mode="append"
    )
    log.info("Loaded %d rows into %s", observation.get["rows"], table_name)
    return observation.get["rows"]


def _find_entries_to_load(
    raw_index: DataFrame, landing_index: DataFrame, is_newly_streamed: Column
) -> tuple[DataFrame, set[str]]:
    """Return the raw index entries for unloaded or newly streamed batches, and the set of their origins.

    The origin is 'batch' for rows from a batch job and 'stream' for a new streaming increment still in
    its original write. Any other entry, such as one after compaction, may contain both and is 'mixed'.
    """
    loaded_matches = landing_index.alias("landed").where(
        F.col("landed.batch_id").eqNullSafe(F.col("raw.batch_id").outer())
    )
    pending_entries = raw_index.alias("raw").where(
        is_newly_streamed | ~loaded_matches.exists()
    )
    origin = (
        F.when(F.isnull("streamed_in"), "batch")
        .when(is_newly_streamed & (F.col("streamed_in") == F.col("version")), "stream")
        .otherwise("mixed")
    )
    observation = Observation()
    entries = materialize(
        pending_entries.observe(observation, F.collect_set(origin).alias("origins"))
    )
    return entries, set(observation.get["origins"])
