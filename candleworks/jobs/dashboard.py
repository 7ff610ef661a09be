"""Refresh the dashboard by writing one table per visual from the same fact table snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candleworks.analytics import visuals
from candleworks.sources.tables import StagedWrite, Table, partition_of


def refresh_dashboard(
    candles: DataFrame, folder: str, dashboard_filter: visuals.Slicer = visuals.Slicer()
) -> dict[str, DataFrame]:
    """Overwrite the four tables in ``folder`` and return the stored tables, keyed by name.

    All four are committed atomically, so an interrupted refresh leaves the previous one intact.
    """
    dashboard_table = Table(candles.sparkSession, folder, StructType())
    snapshot = dashboard_table.snapshot()
    version = dashboard_table.next_version(snapshot)
    written_folders = []
    for name, df in visuals.build_visuals(dashboard_filter.apply(candles)).items():
        written_folders.append(f"version={version}/visual={name}")
        df.write.parquet(f"{dashboard_table.path}/{written_folders[-1]}")
    dashboard_table.commit(StagedWrite(snapshot.version, version, written_folders))
    return read_dashboard(candles.sparkSession, folder)


def read_dashboard(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the tables from the latest committed refresh, keyed by name."""
    snapshot = Table(spark, folder, StructType()).existing().snapshot()
    return {
        partition_of(subfolder)[0]: spark.read.parquet(f"{folder}/{subfolder}")
        for subfolder in snapshot.folders
    }
