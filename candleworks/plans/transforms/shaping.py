"""Projections, deduplication, pivots and unions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.core import record
from candleworks.functions.dates import DAY_NAMES, day_name
from candleworks.operators import columns, reshape
from candleworks.operators.candles import get_latest_updates
from candleworks.plans.common import read_candles
from candleworks.schemas import CANDLE_KEY
from candleworks.scratch import new_scratch_path
from candleworks.sources.inputs import read_input
from candleworks.sources.tables import Table, read_path

PIVOT_CELLS_TYPE = (
    "array<struct<place int, status string, column_name string, listings long>>"
)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all landing columns except load metadata, adding a prefix and suffix to each name."""
    landing = read_input(spark, data_dir, "landing_ohlcv")
    return columns.select_except(
        landing, ["BATCH_ID", "Loaded_At", "no_such_column"], "day_", "_src"
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings in the listings with null."""
    return columns.blank_to_null(read_input(spark, data_dir, "pair_listings"))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update for each hourly candle."""
    return get_latest_updates(read_input(spark, data_dir, "hourly_updates"))


def pivot_weekday_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each symbol's trade counts into one column per day of the week."""
    return reshape.pivot(
        read_candles(spark, data_dir, "number_of_trades"),
        ["symbol"],
        day_name("event_date"),
        DAY_NAMES,
        then_value=F.col("number_of_trades"),
        prefix="trades_",
    )


def pivot_discovered_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot listing counts per symbol on all distinct statuses, write the table and return it in long format."""
    listings = read_input(spark, data_dir, "pair_listings")
    wide_df, status_by_column = reshape.pivot_on_all_values(
        listings, ["symbol"], "status", prefix="status_"
    )
    table = Table(spark, new_scratch_path(spark, "pivot"), wide_df.schema)
    table.replace(wide_df)
    stored_df = read_path(spark, table.path)
    cells = [
        record(
            place=position,
            status=F.lit(status_by_column[name]).cast("string"),
            column_name=name,
            listings=F.col(name),
        )
        for position, name in enumerate(stored_df.columns[1:], start=1)
    ]
    return stored_df.select("symbol", F.inline(F.array(*cells).cast(PIVOT_CELLS_TYPE)))


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the current candles into one row per measure."""
    return reshape.unpivot(read_candles(spark, data_dir), CANDLE_KEY, cast_to="double")


def union_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily history and the hourly feed, excluding the taker volume columns."""
    return columns.union_tables(
        {
            name: read_input(spark, data_dir, name)
            for name in ("raw_ohlcv", "hourly_updates")
        },
        exclude=["TAKER_BUY_BASE", "Taker_Buy_Quote"],
        types={"number_of_trades": "double"},
    )
