"""Base class and deduplication store for the streaming jobs.

Data can arrive arbitrarily late, so the jobs cannot use watermarks to bound a state store. They keep
their history in tables instead, partitioned so that a micro-batch reads only the days and symbols it
affects. Each write carries the micro-batch's token, which makes replays after a restart idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candleworks import schemas
from candleworks.jobs.batches import MAX_WRITES_PER_PARTITION
from candleworks.sources.tables import Table

MAX_FILES_PER_TRIGGER = 1000


class StreamJob(ABC):
    """A streaming job that maintains ``table``. Its tables and checkpoint are stored under ``root``."""

    source_schema: StructType
    output_mode = "append"
    table: Table

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read_inbox(
        self, source_dir: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
    ) -> DataFrame:
        """Read the Parquet files in ``source_dir`` and its subdirectories as a stream."""
        reader = self.spark.readStream.schema(self.source_schema)
        return reader.options(
            maxFilesPerTrigger=max_files_per_trigger, recursiveFileLookup=True
        ).parquet(source_dir)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint. Without ``trigger_interval``, process all available data and then stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        checkpoint = f"{self.root}/checkpoints/{type(self).__name__}"
        return writer.foreachBatch(self._on_increment).start(
            checkpointLocation=checkpoint
        )

    def catch_up(
        self, source_dir: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
    ) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(
            self.read_inbox(source_dir, max_files_per_trigger)
        ).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, token: str) -> None:
        """Write one micro-batch of the prepared stream to the target tables."""

    def _on_increment(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, so include the query id to keep tokens unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.absorb(batch_df, f"{query_id}/{batch_id}")


class DeduplicationStore:
    """Stores the ids of processed messages to detect duplicates, however late they arrive.

    Duplicates match on every column, so ids are partitioned by the date of ``time_column`` and sorted by
    its hour. A micro-batch reads only the partitions for its dates and skips row groups for other hours.
    """

    def __init__(
        self, spark: SparkSession, path: str, id_column: str, time_column: str
    ):
        self._id = id_column
        self._day = F.col(time_column).cast("date").alias(time_column)
        self._hour = F.coalesce(F.hour(time_column), F.lit(0))
        schema = schemas.struct(**{id_column: schemas.LONG}, seen_hour=schemas.INT)
        self._table = Table(
            spark,
            path,
            schema,
            {"seen_on": f"date({time_column})"},
            sort_by=["seen_hour"],
        )

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate a micro-batch by id, adding ``copies`` (count in the batch) and ``is_new`` (not yet stored)."""
        value_columns = [
            F.any_value(name).alias(name)
            for name in batch_df.columns
            if name != self._id
        ]
        seen_df = self._seen_in_hours_of(batch_df)
        return (
            batch_df.groupBy(self._id)
            .agg(F.count("*").alias("copies"), *value_columns)
            .join(
                seen_df.select(self._id, F.lit(False).alias("is_new")), self._id, "left"
            )
            .fillna({"is_new": True})
        )

    def record(self, messages: DataFrame, token: str) -> None:
        """Store the new ids from ``look_up``. Call this last, so that a replay flags the same messages as new."""
        self._table.append(
            messages.where("is_new").withColumn("seen_hour", self._hour), token
        )
        self._table.gather(MAX_WRITES_PER_PARTITION)

    def _seen_in_hours_of(self, batch_df: DataFrame) -> DataFrame:
        if not self._table.snapshot().folders:
            return self._table.read()
        # Every scan of a micro-batch reads all its columns, so collect dates and hours in a single pass.
        date_hours_df = batch_df.select(
            self._day, self._hour.alias("seen_hour")
        ).distinct()
        arrow_table = date_hours_df.toArrow()
        seen_df = self._table.read_partitions_of(
            self._table.spark.createDataFrame(arrow_table, date_hours_df.schema)
        )
        return seen_df.where(
            F.col("seen_hour").isin(arrow_table["seen_hour"].unique().to_pylist())
        )
