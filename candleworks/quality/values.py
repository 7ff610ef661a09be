"""Checks on distinct column values. Row counts are partially aggregated per value before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.operators.joins import lookup_join
from candleworks.operators.ranking import column_values
from candleworks.quality import rules


def repeated_keys(
    df: DataFrame, columns: Sequence[str], ignore_missing: str | None = None
) -> DataFrame:
    """Return the duplicate keys over ``columns``, with their ``row_count``.

    Nulls compare as equal. Set ``ignore_missing`` to ``all`` or ``any`` to exclude rows where all or
    any of the key columns are null.
    """
    if ignore_missing:
        df = df.where(~rules.is_missing(columns, ignore_missing))
    return _count_rows_by(df, *columns).where(F.col("row_count") > 1)


def find_duplicate_rows(
    df: DataFrame, columns: Sequence[str], ignore_missing: str | None = "all"
) -> DataFrame:
    """Return all rows that have a duplicate key (see ``repeated_keys``)."""
    return lookup_join(
        df, repeated_keys(df, columns, ignore_missing).select(*columns), columns, "semi"
    )


def forbidden_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Return the disallowed ``values`` found in ``column``, with their ``row_count``."""
    return _count_rows_by(df.where(rules.not_in_set(column, values).broken), column)


def unexpected_values(
    df: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """Return the non-null values of ``column`` that are not in ``values``, with their ``row_count``."""
    return _count_rows_by(
        df.where(rules.in_set(column, values).broken & F.col(column).isNotNull()),
        column,
    )


def absent_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Return the expected ``values`` missing from ``column``, with a ``row_count`` of 0."""
    data_type = df.schema[column].dataType
    value_col = F.explode(
        F.array(
            *[F.lit(value).cast(data_type) for value in values if value is not None]
        )
    )
    expected_df = df.sparkSession.range(1, numPartitions=1).select(
        value_col.alias(column), F.lit(0).alias("_rows")
    )
    observed_df = df.where(rules.in_set(column, values).holds).select(
        column, F.lit(1).alias("_rows")
    )
    counts_df = (
        observed_df.union(expected_df)
        .groupBy(column)
        .agg(F.sum("_rows").alias("row_count"))
    )
    return counts_df.where(F.col("row_count") == 0)


def set_differences(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Return the symmetric difference: the union of ``unexpected_values`` and ``absent_values``."""
    return unexpected_values(df, column, values).union(
        absent_values(df, column, values)
    )


def unexpected_leaders(
    df: DataFrame, column: str, values: Sequence[object], top_n: int = 1
) -> DataFrame:
    """Return any of the ``top_n`` most frequent non-null values that are not in ``values``."""
    top_values_df = column_values(
        df.where(F.col(column).isNotNull()), column, limit=top_n
    )
    return top_values_df.where(rules.in_set(column, values).broken).drop("place")


def inconsistent_casing(df: DataFrame, column: str) -> DataFrame:
    """Return each ``lower_value`` with multiple case variants, its variant count (``spellings``) and ``row_count``."""
    # The Unicode collation keeps the result independent of the executors' locale.
    lower_value = F.lower(F.collate(F.col(column), "UNICODE")).cast("string")
    return (
        _count_rows_by(df.where(F.col(column).isNotNull()), column)
        .groupBy(lower_value.alias("lower_value"))
        .agg(F.count("*").alias("spellings"), F.sum("row_count").alias("row_count"))
        .where(F.col("spellings") > 1)
    )


def _count_rows_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))
