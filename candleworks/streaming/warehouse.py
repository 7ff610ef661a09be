"""Streaming versions of the warehouse jobs. They can alternate with the batch jobs on the same directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.jobs import ingest, load, models
from candleworks.jobs.quarantine import quarantine_rejected
from candleworks.jobs.refresh import Warehouse
from candleworks.scratch import materialize
from candleworks.sources import payloads
from candleworks.streaming.base import DeduplicationStore, StreamJob


class CandleIngest(StreamJob):
    """Appends candles from accepted responses to the raw table exactly once and quarantines rejected responses.

    If this job creates the raw table, it partitions it by month, as each small micro-batch would otherwise
    add a file to every daily partition.
    """

    source_schema = schemas.CANDLE_RESPONSES_SCHEMA

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = schemas.SYMBOL_BUCKETS
    ):
        super().__init__(spark, root)
        self.warehouse = Warehouse(spark, root, "month", buckets)
        self.table, self.quarantine = self.warehouse.raw, self.warehouse.quarantine
        self.ledger = DeduplicationStore(
            spark, f"{root}/seen_responses", "response_id", "fetched_at"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("request_url")

    def absorb(self, batch_df: DataFrame, token: str) -> None:
        raw = self.warehouse.raw
        new_df = materialize(
            payloads.classify_candles(self.ledger.look_up(batch_df).where("is_new"))
        )
        accepted_df = new_df.where(payloads.is_accepted()).withColumn(
            "streamed_in", F.lit(raw.snapshot().version + 1)
        )
        ingest.append_responses(raw, accepted_df, token)
        quarantine_rejected(self.quarantine, new_df)
        self.ledger.record(new_df, token)


class WarehouseRefresh(CandleIngest):
    """Ingests each micro-batch, then propagates it through the landing table to the fact table.

    Each table tracks its progress against its upstream table, so a restart completes any interrupted
    work. Staging and the model tests require full table scans, so they are left to the batch build.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = schemas.SYMBOL_BUCKETS
    ):
        super().__init__(spark, root, buckets)
        self.table = self.warehouse.fact

    def absorb(self, batch_df: DataFrame, token: str) -> None:
        super().absorb(batch_df, token)
        load.load_from_raw(self.warehouse.raw, self.warehouse.landing)
        models.merge_landed(self.warehouse.landing, self.warehouse.fact)


class FactUpsert(StreamJob):
    """Upserts landing rows into the fact table. A late row never overwrites a newer version."""

    source_schema = schemas.HISTORY_SCHEMA

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = schemas.SYMBOL_BUCKETS
    ):
        super().__init__(spark, root)
        self.table = models.fact_table(spark, f"{root}/fact", buckets)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return models.build_staging(stream_df)

    def absorb(self, batch_df: DataFrame, token: str) -> None:
        models.merge_fact(self.table, batch_df, token=token)
