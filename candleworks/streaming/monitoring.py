"""Data quality and outage monitoring for the hourly feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.functions import times
from candleworks.functions.numbers import floor_divide
from candleworks.scratch import materialize
from candleworks.sources.tables import Table
from candleworks.streaming.base import DeduplicationStore, StreamJob

ERROR_COUNT_COLUMNS = (
    "null_keys",
    "negative_volumes",
    "inverted_ranges",
    "late_messages",
)
COUNT_COLUMNS = ("row_count", "messages", *ERROR_COUNT_COLUMNS)
HOURLY_REPORT_SCHEMA = schemas.struct(
    hour_start=schemas.TIMESTAMP, **dict.fromkeys(COUNT_COLUMNS, schemas.LONG)
)
SESSIONS_SCHEMA = schemas.struct(
    symbol=schemas.STRING,
    session_start=schemas.TIMESTAMP,
    session_end=schemas.TIMESTAMP,
    messages=schemas.LONG,
)


class QualityMonitor(StreamJob):
    """Counts rows, distinct messages and failed quality checks per arrival hour."""

    source_schema = schemas.HOURLY_UPDATES_SCHEMA

    def __init__(self, spark: SparkSession, root: str, late_after_minutes: int = 10):
        super().__init__(spark, root)
        self.late_after_minutes = late_after_minutes
        self.table = Table(spark, f"{root}/report", HOURLY_REPORT_SCHEMA)
        self.ledger = DeduplicationStore(
            spark, f"{root}/seen_updates", "update_id", "received_at"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deadline = times.add_periods(
            times.from_epoch("event_ms", "millisecond"),
            self.late_after_minutes,
            "minute",
        )
        return stream_df.select(
            "update_id",
            "received_at",
            (F.col("symbol").isNull() | F.col("open_time").isNull()).alias("null_keys"),
            (F.col("volume") < 0).alias("negative_volumes"),
            (F.col("high") < F.col("low")).alias("inverted_ranges"),
            (F.col("received_at") > deadline).alias("late_messages"),
        )

    def absorb(self, batch_df: DataFrame, token: str) -> None:
        messages_df = materialize(self.ledger.look_up(batch_df))
        counts_df = messages_df.groupBy(
            times.truncate_to_period("received_at", "hour").alias("hour_start")
        ).agg(
            F.sum("copies").alias("row_count"),
            F.count_if("is_new").alias("messages"),
            *[
                F.count_if(F.col("is_new") & F.col(name)).alias(name)
                for name in ERROR_COUNT_COLUMNS
            ],
        )
        self.table.merge(counts_df, _merge_counts, token)
        self.ledger.record(messages_df, token)


class FeedSessions(StreamJob):
    """Sessionizes each symbol's updates, starting a new session after a gap longer than ``gap_minutes``.

    A late update can extend an existing session or merge two. Sessions are partitioned by symbol bucket
    and end date, so an update rewrites only the partitions in its bucket that it could affect.
    """

    source_schema = schemas.HOURLY_UPDATES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_minutes: int = 90,
        buckets: int = schemas.SYMBOL_BUCKETS,
    ):
        super().__init__(spark, root)
        self.gap_minutes = gap_minutes
        partition_by = {
            **schemas.symbol_bucket(buckets),
            "ends_on": "date(session_end)",
        }
        self.table = Table(spark, f"{root}/sessions", SESSIONS_SCHEMA, partition_by)
        self.ledger = DeduplicationStore(
            spark, f"{root}/seen_updates", "update_id", "received_at"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "update_id", "received_at", "symbol", "event_ms"
        ).dropna()

    def absorb(self, batch_df: DataFrame, token: str) -> None:
        messages_df = materialize(self.ledger.look_up(batch_df))
        # Updates within one gap interval always share a session, so pre-aggregate a high-volume
        # symbol's messages to one partial session per time bucket before sorting.
        time_bucket = floor_divide(F.col("event_ms"), self.gap_minutes * 60_000)
        new_sessions_df = (
            messages_df.where("is_new")
            .groupBy("symbol", time_bucket)
            .agg(
                times.from_epoch(F.min("event_ms"), "millisecond").alias(
                    "session_start"
                ),
                times.from_epoch(F.max("event_ms"), "millisecond").alias("session_end"),
                F.count("*").alias("messages"),
            )
        )
        earliest_end = times.add_periods(
            "session_start", -self.gap_minutes, "minute"
        ).alias("session_end")
        cutoffs_df = new_sessions_df.select("symbol", earliest_end)
        self.table.merge(
            new_sessions_df.select(SESSIONS_SCHEMA.names),
            self._connect,
            token,
            onward_from=cutoffs_df,
        )
        self.ledger.record(messages_df, token)

    def _connect(self, stored: DataFrame, new_sessions_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("symbol").orderBy("session_start", "session_end")
        max_previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = F.col("session_start") > times.add_periods(
            max_previous_end, self.gap_minutes, "minute"
        )
        return (
            stored.unionByName(new_sessions_df)
            .withColumn("_opens", is_session_start)
            .withColumn("_session", F.count_if("_opens").over(window))
            .groupBy("symbol", "_session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("messages").alias("messages"),
            )
        )


def _merge_counts(stored: DataFrame, additions: DataFrame) -> DataFrame:
    return (
        stored.unionByName(additions)
        .groupBy("hour_start")
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )
