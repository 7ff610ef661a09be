"""Approximate aggregates from fixed-size sketches. Data is scanned once and only the sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from candleworks.functions.core import named, record

# 2^14 registers give a standard error of 0.8%; small counts are nearly exact.
DISTINCT_SKETCH_BITS = 14
# The error of a frequent-items sketch with k counters is below FREQUENT_SKETCH_ERROR * rows / k.
FREQUENT_SKETCH_ERROR = 3.5
MERGE_FAN_IN = 1000


def estimate_percentiles(
    df: DataFrame,
    column: str,
    percentiles: Sequence[int],
    group_by: Sequence[str] = (),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return the exact non-null count ``n`` and an ``estimate`` for each group and ``percentile``.

    The estimate is a value whose rank is within ``rank_error * n`` of the true rank.
    """
    sketch = F.percentile_approx(
        column, [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    summary = df.where(F.col(column).isNotNull()).groupBy(*group_by)
    summary = summary.agg(F.count("*").alias("n"), sketch.alias("_estimates"))
    rows = [
        record(percentile=p, estimate=F.get("_estimates", i))
        for i, p in enumerate(percentiles)
    ]
    return summary.select(*group_by, "n", F.inline(F.array(*rows)))


def estimate_distinct(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]], group_by: Sequence[str]
) -> DataFrame:
    """Return the exact ``row_count`` and an approximate distinct count for each named set of columns.

    The result has one row per group and a grand total row flagged with ``is_total``. The total merges
    the groups' HyperLogLog sketches, so the rows are read and hashed only once.
    """
    sketches = [
        F.hll_sketch_agg(
            F.xxhash64(*columns, *map(F.isnull, columns)), DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, columns in column_sets.items()
    ]
    per_group = _group_for_partial_merge(df, group_by).agg(
        F.count("*").alias("row_count"), *sketches
    )
    return per_group.groupingSets([list(group_by), []], *group_by).agg(
        (F.grouping_id() > 0).alias("is_total"),
        F.sum("row_count").alias("row_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in column_sets
        ],
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return the ``column_name``, ``value`` (as a string) and ``count_estimate`` of frequent non-null values.

    Every value that occurs in at least ``share`` of the rows is returned, and none below 80% of that
    share. The estimation error is at most ``share / 10`` times the row count.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must be from 0.0001 to 1")
    error = share / 10
    threshold = share - error
    top_k = math.ceil(1 / (threshold - error)) + 1
    num_counters = math.ceil(FREQUENT_SKETCH_ERROR / error)
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", named(name).cast("string"), F.lit(num_counters)
        ).alias(name)
        for name in columns
    ]
    merged = F.call_function(
        "approx_top_k_combine", F.col("_sketch"), F.lit(num_counters)
    )
    top_values = F.call_function("approx_top_k_estimate", merged, F.lit(top_k))
    return (
        _group_for_partial_merge(df, [])
        .agg(F.count("*").alias("_rows"), *sketches)
        .unpivot("_rows", [named(name) for name in columns], "column_name", "_sketch")
        .groupBy("column_name")
        .agg(F.sum("_rows").alias("_rows"), top_values.alias("leaders"))
        .select(
            "_rows", "column_name", F.inline("leaders").alias("value", "count_estimate")
        )
        .where(
            F.col("value").isNotNull()
            & (F.col("count_estimate") >= threshold * F.col("_rows"))
        )
        .drop("_rows")
    )


def _group_for_partial_merge(df: DataFrame, group_by: Sequence[str]) -> GroupedData:
    """Group for the first stage of a two-stage merge, so no task receives a sketch from every input partition."""
    return df.withColumn(
        "_splits", F.floor(F.spark_partition_id() / MERGE_FAN_IN)
    ).groupBy(*group_by, "_splits")
