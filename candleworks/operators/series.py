"""Gapless number series and date spines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions import times
from candleworks.functions.core import Expression
from candleworks.session import get_shuffle_partitions

CHUNK_ROWS = 10_000


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate the numbers from 1 to ``upper_bound`` inclusive as ``generated_number``."""
    if upper_bound <= 0:
        raise ValueError(f"The upper bound must be positive, not {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def repeat_rows(df: DataFrame, count: Column, index: str) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies from 0 in the column ``index``.

    Copies are generated in chunks that are repartitioned across the cluster, so one row can expand
    to any number of rows.
    """
    with_last_index = df.withColumn("_last", F.when(count > 0, count.cast("long") - 1))
    last_index = F.col("_last")
    chunks = with_last_index.withColumn(
        "_from", F.explode(F.sequence(F.lit(0), last_index, F.lit(CHUNK_ROWS)))
    )
    indices = F.sequence(
        "_from", F.least(F.col("_from") + (CHUNK_ROWS - 1), last_index)
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(df.sparkSession))
    return repartitioned.withColumn(index, F.explode(indices)).drop("_last", "_from")


def expand_periods(
    df: DataFrame, start: Expression, end: Expression, datepart: str, name: str
) -> DataFrame:
    """Expand each row to one row per period, stepping from ``start`` in the column ``name``.

    The period containing ``end`` is excluded.
    """
    steps = repeat_rows(df, times.periods_between(start, end, datepart), "_step")
    value = times.add_periods(start, F.col("_step"), datepart).cast(
        times.period_type(datepart)
    )
    return steps.withColumn(name, value).drop("_step")


def date_spine(
    spark: SparkSession,
    start: times.TimestampLike,
    end: times.TimestampLike,
    datepart: str = "day",
) -> DataFrame:
    """Generate one row per period from ``start`` (inclusive) to ``end`` (exclusive) as ``date_<datepart>``."""
    return _build_spine(
        spark, times.timestamp_literal(start), times.timestamp_literal(end), datepart
    )


def recent_spine(
    spark: SparkSession,
    periods: int,
    datepart: str = "day",
    zone: str = "UTC",
    as_of: times.TimestampLike | None = None,
) -> DataFrame:
    """Generate a ``date_spine`` from the given number of periods before today to tomorrow (exclusive)."""
    today = times.today(zone, as_of)
    start = times.add_periods(today, -periods, datepart)
    end = times.add_periods(today, 1, "day")
    return _build_spine(spark, start, end, datepart)


def covering_date_spine(df: DataFrame, column: str, margin_years: int = 0) -> DataFrame:
    """Generate every ``date_day`` in the calendar years a date column spans, plus ``margin_years`` on each side."""
    first_year = F.year(F.min(column)) - margin_years
    last_year = F.year(F.max(column)) + margin_years
    first_date = F.make_date(first_year, F.lit(1), F.lit(1))
    last_date = F.make_date(last_year, F.lit(12), F.lit(31))
    bounds = df.agg(
        F.unix_date(first_date).alias("first"), F.unix_date(last_date).alias("last")
    )
    epoch_days = bounds.select(F.explode(F.sequence("first", "last")).alias("number"))
    return epoch_days.select(F.date_from_unix_date("number").alias("date_day"))


def _build_spine(
    spark: SparkSession, start: Column, end: Column, datepart: str
) -> DataFrame:
    return expand_periods(
        spark.range(1), start, end, datepart, f"date_{datepart}"
    ).drop("id")
