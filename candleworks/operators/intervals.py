"""Resolve overlapping validity intervals to one value per key and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_DAYS = 32


def resolve_intervals_by_day(
    intervals: DataFrame, keys: Sequence[str], start: Column, end: Column, entry: Column
) -> DataFrame:
    """Return the maximum ``entry`` per key and ``day`` among the intervals that cover that day.

    Intervals are half-open, ``[start, end)``; those with a null bound are ignored. The result turns
    a range join into a one-to-one join on key and day. Intervals are first split into segments at
    fixed block boundaries, and segments covering the same days are reduced to their maximum entry,
    so even a heavily skewed key has at most a few hundred segments per block.
    """
    first, last = F.col("_first"), F.col("_last")
    day_ranges = intervals.select(
        *keys,
        F.unix_date(start).alias("_first"),
        (F.unix_date(end) - 1).alias("_last"),
        entry.alias("entry"),
    ).where(first <= last)
    block_starts = F.sequence(
        first - F.pmod(first, F.lit(BLOCK_DAYS)), last, F.lit(BLOCK_DAYS)
    )
    segments = day_ranges.withColumn("_block", F.explode(block_starts)).groupBy(
        *keys,
        F.greatest(first, "_block").alias("_first"),
        F.least(last, F.col("_block") + (BLOCK_DAYS - 1)).alias("_last"),
    )
    return (
        segments.agg(F.max("entry").alias("entry"))
        .withColumn("_day", F.explode(F.sequence(first, last)))
        .groupBy(*keys, F.date_from_unix_date("_day").alias("day"))
        .agg(F.max("entry").alias("entry"))
    )
