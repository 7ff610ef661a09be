"""Price aggregations over the hourly feed, which contains revised, duplicate and late updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks import schemas
from candleworks.operators import candles
from candleworks.operators.joins import upsert
from candleworks.scratch import materialize
from candleworks.session import setting, get_shuffle_partitions
from candleworks.sources.tables import Table
from candleworks.streaming.base import StreamJob

STATE_PARTITIONS = 32
LATEST_PRICES_SCHEMA = schemas.struct(
    symbol=schemas.STRING,
    update_id=schemas.LONG,
    event_ms=schemas.LONG,
    last_price=schemas.DOUBLE,
    highest_price=schemas.DOUBLE,
    lowest_price=schemas.DOUBLE,
)

_ADDITIVE_MEASURES = ("volume", "quote_asset_volume", "number_of_trades")
_MEASURE_TYPES = {
    name: schemas.MEASURE_TYPES[name]
    for name in ("open", "high", "low", "close", *_ADDITIVE_MEASURES)
}
HOURLY_CANDLES_SCHEMA = schemas.struct(
    symbol=schemas.STRING,
    open_time=schemas.TIMESTAMP,
    event_ms=schemas.LONG,
    update_id=schemas.LONG,
    is_final=schemas.BOOLEAN,
    **_MEASURE_TYPES,
    event_date=schemas.DATE,
)
DAILY_CANDLES_SCHEMA = schemas.struct(
    symbol=schemas.STRING,
    event_date=schemas.DATE,
    hours=schemas.LONG,
    final_hours=schemas.LONG,
    **_MEASURE_TYPES,
)


class LatestPrices(StreamJob):
    """Maintains the latest, highest and lowest price for each symbol.

    State is bounded at one row per symbol, so it is kept in Spark's state store.
    Each state partition writes a file per micro-batch, so their number is capped at ``state_partitions``;
    it cannot change after the first run.
    """

    source_schema = schemas.HOURLY_UPDATES_SCHEMA
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int = STATE_PARTITIONS
    ):
        super().__init__(spark, root)
        self.state_partitions = min(state_partitions, get_shuffle_partitions(spark))
        self.table = Table(spark, f"{root}/board", LATEST_PRICES_SCHEMA)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with setting(self.spark, "spark.sql.shuffle.partitions", self.state_partitions):
            return super().start(stream_df, trigger_interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(
            "symbol IS NOT NULL AND event_ms IS NOT NULL AND close IS NOT NULL"
        )
        prices_df = valid_df.groupBy("symbol").agg(
            F.max(
                F.struct("event_ms", "update_id", F.col("close").alias("last_price"))
            ).alias("latest"),
            F.max("close").alias("highest_price"),
            F.min("close").alias("lowest_price"),
        )
        return prices_df.select("*", "latest.*").select(LATEST_PRICES_SCHEMA.names)

    def absorb(self, batch_df: DataFrame, token: str) -> None:
        # Evaluating the micro-batch commits the state store, so it must be evaluated exactly once.
        self.table.merge(materialize(batch_df), partial(upsert, keys=["symbol"]), token)


class DailyCandles(StreamJob):
    """Keeps the latest update for each hourly candle and recomputes the affected daily candles.

    Both tables are partitioned by date and symbol bucket, so an update rewrites only its own partitions.
    """

    source_schema = schemas.HOURLY_UPDATES_SCHEMA

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = schemas.SYMBOL_BUCKETS
    ):
        super().__init__(spark, root)
        partition_by = {"event_date": "event_date", **schemas.symbol_bucket(buckets)}
        self.table = Table(spark, f"{root}/days", DAILY_CANDLES_SCHEMA, partition_by)
        self.hours = Table(spark, f"{root}/hours", HOURLY_CANDLES_SCHEMA, partition_by)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return candles.with_event_date(
            stream_df.dropna(subset=candles.HOUR_KEY)
        ).select(HOURLY_CANDLES_SCHEMA.names)

    def absorb(self, batch_df: DataFrame, token: str) -> None:
        self.hours.merge(
            batch_df,
            lambda existing, new: candles.get_latest_updates(existing.unionByName(new)),
            token,
        )
        self.table.merge(
            batch_df.select(*schemas.CANDLE_KEY), self._rebuild_days, token
        )

    def _rebuild_days(
        self, existing_df: DataFrame, changed_keys_df: DataFrame
    ) -> DataFrame:
        key_columns = list(schemas.CANDLE_KEY)
        distinct_keys_df = changed_keys_df.distinct()
        recomputed_df = (
            self.hours.read_partitions_of(changed_keys_df)
            .groupBy(*key_columns)
            .agg(
                F.count("*").alias("hours"),
                F.count_if("is_final").alias("final_hours"),
                *candles.rollup_aggregates("open_time", *_ADDITIVE_MEASURES),
            )
            .join(distinct_keys_df, key_columns, "semi")
        )
        return existing_df.join(distinct_keys_df, key_columns, "anti").unionByName(
            recomputed_df
        )
