"""Append-only candle history tables that ingest each collector batch at most once."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.operators.joins import lookup_join
from candleworks.scratch import materialize, new_scratch_path
from candleworks.session import setting
from candleworks.sources.tables import StagedWrite, Snapshot, Table, empty_dataframe

# Streams append a batch incrementally, so each row records its response and the version that added it.
_STREAM_TYPES = {"response_id": schemas.LONG, "streamed_in": schemas.INT}
_RAW_TYPES = {**schemas.HISTORY_TYPES, **_STREAM_TYPES}
RAW_LAYOUTS = {
    "day": {
        "schema": schemas.struct(**_RAW_TYPES),
        "partition_by": {"event_date": "event_date"},
    },
    "month": {
        "schema": schemas.struct(**_RAW_TYPES, event_month=schemas.DATE),
        "partition_by": {"event_month": schemas.EVENT_MONTH},
    },
}
# Append jobs compact a partition once it spans this many writes.
MAX_WRITES_PER_PARTITION = 16
# Splitting a history keeps one file open per day in the scan, and each file buffers one row group.
DAYS_PER_SCAN = 31
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 1024 * 1024,
    "parquet.page.size": 64 * 1024,
    "parquet.enable.dictionary": False,
}

_INDEX_FOLDER = "_index/batches"
_INDEX_SCHEMA = schemas.struct(
    batch_id=schemas.LONG, streamed_in=schemas.INT, version=schemas.INT
)


class HistoryTable(Table):
    """A table that stores a batch index alongside every write.

    Jobs use the index to find which batches are stored, and where, without scanning the full history.
    """

    def draft(
        self,
        rows: DataFrame,
        base: Snapshot | None = None,
        batches: DataFrame | None = None,
    ) -> StagedWrite:
        """Stage the rows and their batch index so that they are committed together.

        Pass ``batches``, if known, to avoid reading them back from the new files.
        """
        staged_write = super().draft(_with_stream_columns(rows), base)
        if not staged_write.row_count:
            return dataclasses.replace(staged_write, folders=[])
        batch_rows = _with_stream_columns(
            self.read_folders(staged_write.folders) if batches is None else batches
        )
        index = batch_rows.groupBy("batch_id").agg(
            F.max("streamed_in").alias("streamed_in")
        )
        index.write.parquet(
            f"{self.path}/{_INDEX_FOLDER}/version={staged_write.version}"
        )
        return staged_write

    def batches(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the batch index: one row per ``batch_id`` and ``version``, with its latest ``streamed_in``."""
        index_path = f"{self.path}/{_INDEX_FOLDER}"
        paths = {
            f"{index_path}/{_version_folder(folder)}"
            for folder in (snapshot or self.snapshot()).folders
        }
        if not paths:
            return empty_dataframe(self.spark, _INDEX_SCHEMA)
        return (
            self.spark.read.schema(_INDEX_SCHEMA)
            .option("basePath", index_path)
            .parquet(*paths)
        )

    def without_stored_batches(self, rows: DataFrame) -> DataFrame:
        """Filter out rows whose ``batch_id`` is already in the table."""
        if not self.snapshot().folders:
            return rows
        return lookup_join(
            rows, self.batches().select("batch_id").distinct(), ["batch_id"], "anti"
        )

    def replace_batches(
        self, batches: DataFrame, source: DataFrame, tokens: Iterable[str] = ()
    ) -> int:
        """Overwrite the distinct ``batches`` with their ``source`` rows, rewriting only the affected writes."""
        snapshot = self.snapshot()
        affected_folders = get_batch_folders(
            snapshot, self.batches(snapshot).join(batches, "batch_id", "semi")
        )
        new_rows = lookup_join(source, batches, ["batch_id"], "semi")

        def replace_rows(existing_rows: DataFrame) -> DataFrame:
            return lookup_join(
                existing_rows, batches, ["batch_id"], "anti"
            ).unionByName(new_rows)

        return self.rewrite(snapshot, affected_folders, replace_rows, tokens)


def raw_table(spark: SparkSession, path: str, grain: str = "day") -> HistoryTable:
    """Return the data lake's raw history table, which requires a symbol and a date in every row.

    It is partitioned by ``day``, or by ``month`` to avoid small files when there are few collectors.
    An existing table keeps the grain that it was created with.
    """
    existing_layout = Table(spark, path, schemas.HISTORY_SCHEMA).snapshot().layout
    layout = next(
        (
            spec
            for spec in RAW_LAYOUTS.values()
            if spec["partition_by"] == existing_layout
        ),
        RAW_LAYOUTS[grain],
    )
    return HistoryTable(spark, path, required=schemas.CANDLE_KEY, **layout)


def landing_table(spark: SparkSession, path: str) -> HistoryTable:
    """Return the warehouse landing table, a copy of the history with no row constraints."""
    return HistoryTable(spark, path, schemas.HISTORY_SCHEMA)


def split_by_day(
    history: DataFrame, date: Column
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the rows and batches for each ``date``, oldest first, for use with ``HistoryTable.append``.

    One scan lists the batches for all days. Each further scan writes up to ``DAYS_PER_SCAN`` daily
    partitions to the shared scratch folder, so reading a day scans only its own partition.
    Every row must have a non-null date.
    """
    dated_rows = history.withColumn("split_day", date)
    day_col = F.col("split_day")
    batches = materialize(
        _with_stream_columns(dated_rows)
        .select(day_col, "batch_id", "streamed_in")
        .distinct()
    )
    days = sorted(day for (day,) in batches.select(day_col).distinct().collect())
    for offset in range(0, len(days), DAYS_PER_SCAN):
        scan_days = days[offset : offset + DAYS_PER_SCAN]
        partitioned = _materialize_by_day(dated_rows.where(day_col.isin(scan_days)))
        for day in scan_days:
            yield partitioned.where(day_col == day).drop("split_day"), batches.where(
                day_col == day
            ).drop("split_day")


def get_batch_folders(snapshot: Snapshot, index_entries: DataFrame) -> list[str]:
    """Return the folders of the writes referenced by the given ``HistoryTable.batches`` entries."""
    version_folders = {
        f"version={row.version}"
        for row in index_entries.select("version").distinct().collect()
    }
    return [
        folder
        for folder in snapshot.folders
        if _version_folder(folder) in version_folders
    ]


def _materialize_by_day(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "days")
    # Below this limit, a task uses concurrent writers instead of sorting all its input by day.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", DAYS_PER_SCAN + 1):
        rows.write.options(**_SMALL_BUFFER_OPTIONS).parquet(
            folder, partitionBy="split_day"
        )
    return spark.read.schema(rows.schema).parquet(folder)


def _with_stream_columns(rows: DataFrame) -> DataFrame:
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _STREAM_TYPES.items()
        if name not in rows.columns
    }
    return rows.withColumns(missing)


def _version_folder(folder: str) -> str:
    return folder.partition("/")[0]
