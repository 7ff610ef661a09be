"""Top-N selection over a table or within each group.

Each task applies the limit before the shuffle, so even a very large group shuffles only a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Ordering = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Ordering,
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit before the shuffle for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(place, F.row_number().over(window)).where(F.col(place) <= n)


def top_n_rows(df: DataFrame, order_by: Ordering, n: int) -> DataFrame:
    """Return the top ``n`` rows of the table, with their 1-based row number in ``place``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def deduplicate(
    df: DataFrame, keys: Sequence[Column | str], order_by: Ordering
) -> DataFrame:
    """Keep the first row per key by ``order_by``, preserving the schema. Null is treated as a regular key value."""
    return top_n_per_group(df, keys, order_by, 1, place="_place").drop("_place")


def column_values(
    df: DataFrame,
    column: str,
    limit: int | None = None,
    order_by: Ordering | None = None,
) -> DataFrame:
    """Return a column's distinct values, including null, with their ``row_count``.

    The default order is descending frequency, with ties broken by ascending value. With a ``limit``,
    the result also includes the row number in ``place``.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    order_by = order_by or [F.desc("row_count"), F.asc_nulls_last(column)]
    return (
        counts.orderBy(*order_by)
        if limit is None
        else top_n_rows(counts, order_by, limit)
    )
