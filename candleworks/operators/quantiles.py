"""Exact quantiles and histograms."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.core import Expression, any_of, as_column
from candleworks.operators.joins import lookup_join, null_safe_join
from candleworks.operators.ordering import BUCKET_COLUMN, RangeBucketedOrder


def exact_quantiles(
    df: DataFrame,
    column: Expression,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the non-null count ``n`` and one column per named quantile for each group with values.

    Quantile q is the linearly interpolated value at 0-based position ``q * (n - 1)``. This matches
    Spark's ``percentile``, but avoids holding all values of a group in one task's memory. A large
    group is narrowed down to the few range buckets that contain the target positions, and each
    bucket is sorted independently.
    """
    values = df.select(*group_by, as_column(column).cast("double").alias("_value"))
    ranked = _with_bucketed_positions(
        values.where(F.col("_value").isNotNull()), group_by, quantiles.values()
    )
    return _aggregate_quantiles(ranked, quantiles, group_by)


def small_group_quantiles(
    df: DataFrame,
    column: Expression,
    quantiles: Mapping[str, float],
    group_by: Sequence[str],
) -> DataFrame:
    """Compute ``exact_quantiles`` in a single pass for groups of bounded size, such as one row per day."""
    return _aggregate_quantiles(rank_values(df, column, group_by), quantiles, group_by)


def rank_values(
    df: DataFrame, column: Expression, group_by: Sequence[str]
) -> DataFrame:
    """Rank the values in each group for use with ``ranked_quantile``. Groups must be of bounded size."""
    value = as_column(column).cast("double")
    weighted = df.withColumns({"_value": value, "_rows": value.isNotNull().cast("int")})
    return _with_positions(weighted, group_by, "_value")


def ranked_quantile(q: float) -> Column:
    """Return an exact quantile aggregate over the output of ``rank_values``, usable alongside other aggregates."""
    if not 0 <= q <= 1:
        raise ValueError(f"A quantile must be from 0 to 1, not {q}")
    lower, upper = (
        F.max(F.when(_contains_position(bound), F.col("_value")))
        for bound in _bounding_positions(q)
    )
    weight = F.max(_position(q)) % 1
    return F.when(lower == upper, lower).otherwise(
        (1 - weight) * lower + weight * upper
    )


def with_quantiles(
    df: DataFrame,
    column: Expression,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the group's exact quantiles to every row; null if the group has no values."""
    per_group = exact_quantiles(df, column, quantiles, group_by).drop("n")
    if not group_by:
        return df.withColumns(
            {name: per_group.select(name).scalar() for name in quantiles}
        )
    return lookup_join(df, per_group, group_by)


def histogram(
    df: DataFrame, column: Expression, low: float, high: float, buckets: int
) -> DataFrame:
    """Return the ``row_count``, ``least`` and ``greatest`` value of each non-empty, equal-width ``bucket``.

    Buckets are numbered from 1 and include their lower bound. Bucket 0 holds values below ``low``,
    bucket ``buckets + 1`` holds values at or above ``high``, and null values get a null bucket.
    """
    if buckets < 1 or low >= high:
        raise ValueError("A histogram needs at least one bucket and low below high")
    value = as_column(column)
    # width_bucket returns null for NaN, but NaN sorts above every number.
    bucket = F.when(value >= high, buckets + 1).otherwise(
        F.width_bucket(value, F.lit(low), F.lit(high), buckets)
    )
    return df.groupBy(bucket.cast("int").alias("bucket")).agg(
        F.count("*").alias("row_count"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )


def _with_bucketed_positions(
    values: DataFrame, group_by: Sequence[str], quantiles: Iterable[float]
) -> DataFrame:
    """Apply ``_with_positions`` to the distinct values in each bucket, then add the bucket's offset.

    In buckets that contain no quantile position, all values are replaced by the bucket minimum. This
    preserves the order and the value at every target position, while letting partial aggregation
    collapse the rows before the shuffle.
    """
    order = RangeBucketedOrder(values, group_by, ["_value"])
    row_count = F.count("*").alias("_rows")
    if order.fence_count < 2:
        return _with_positions(
            values.groupBy(*group_by, "_value").agg(row_count), group_by, "_value"
        )
    bucketed = order.with_slice(values)
    bucket_keys = [*group_by, BUCKET_COLUMN]
    sizes = _with_positions(
        bucketed.groupBy(*bucket_keys).agg(row_count, F.min("_value").alias("_floor")),
        group_by,
        BUCKET_COLUMN,
    )
    contains_quantile = any_of(
        _contains_position(bound) for q in quantiles for bound in _bounding_positions(q)
    )
    # Only one group can span each boundary, so at most two rows per boundary are broadcast.
    offsets = sizes.where("_rows < _total").select(
        *bucket_keys,
        F.when(~contains_quantile, F.col("_floor")).alias("_floor"),
        F.col("_first").alias("_before"),
        F.col("_total").alias("_whole"),
    )
    value_counts = (
        null_safe_join(bucketed, F.broadcast(offsets), bucket_keys, "left")
        .groupBy(
            *bucket_keys,
            "_before",
            "_whole",
            F.coalesce("_floor", "_value").alias("_value"),
        )
        .agg(row_count)
    )
    offset = F.coalesce("_before", F.lit(0))
    return _with_positions(value_counts, bucket_keys, "_value").withColumns(
        {
            "_first": offset + F.col("_first"),
            "_last": offset + F.col("_last"),
            "_total": F.coalesce("_whole", "_total"),
        }
    )


def _with_positions(
    counts: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Add each entry's 0-based ``_first`` and ``_last`` position and the group ``_total``, weighted by ``_rows``."""
    window = Window.partitionBy(*group_by).orderBy(order_by)
    running_total = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = counts.withColumns({"_last": running_total - 1, "_total": total})
    return ranked.withColumn("_first", F.col("_last") - F.col("_rows") + 1)


def _position(q: float) -> Column:
    return (F.col("_total") - 1) * float(q)


def _bounding_positions(q: float) -> tuple[Column, Column]:
    return F.floor(_position(q)), F.ceil(_position(q))


def _contains_position(position: Column) -> Column:
    return position.between(F.col("_first"), F.col("_last"))


def _aggregate_quantiles(
    ranked: DataFrame, quantiles: Mapping[str, float], group_by: Sequence[str]
) -> DataFrame:
    quantile_columns = [ranked_quantile(q).alias(name) for name, q in quantiles.items()]
    return (
        ranked.groupBy(*group_by)
        .agg(F.sum("_rows").alias("n"), *quantile_columns)
        .where(F.col("n") > 0)
    )
