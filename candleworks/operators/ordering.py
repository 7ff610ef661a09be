"""Ordered window operations that avoid sorting a whole group in one task.

A window sends all rows of a group, or of an ungrouped table, to a single task. This module first
splits the sort order into range buckets (slices), using randomly sampled keys as boundaries
(fences). A large group spans many buckets, while a small one stays in one. The boundaries affect
only how work is distributed, never the result. A row's bucket depends only on its values, so bucket
assignment is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.functions.core import Expression, as_column
from candleworks.operators.joins import null_safe_join
from candleworks.scratch import materialize
from candleworks.session import get_shuffle_partitions

BUCKET_COLUMN = "_slice"
# Target rows per bucket. Buckets grow beyond this once a table reaches the maximum bucket count.
ROWS_PER_SLICE = 2_000
BUCKETS_PER_PARTITION = 32
MAX_BOUNDARIES = 32_767
SAMPLES_PER_BOUNDARY = 8


class RangeBucketedOrder:
    """An ascending, nulls-first ordering by ``order_by`` within each group, split into range buckets.

    Boundaries are sampled from ``df`` in one scan of the key columns. The methods accept any
    DataFrame with the same keys, such as a deduplicated ``df``. Rows with equal keys always share a
    bucket, so deduplicate or aggregate them first if there can be many.

    ``small_groups`` skips sampling: each group is one bucket, and all methods share one shuffle by
    group. With ``unique_keys`` there are no ties to break, so they can also share one sort.
    """

    def __init__(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[Expression],
        rows_per_slice: int | None = None,
        *,
        small_groups: bool = False,
        unique_keys: bool = False,
    ):
        self._small_groups = small_groups
        self._unique_keys = unique_keys
        self._group_by = list(group_by)
        self._order_by = [as_column(column) for column in order_by]
        key_columns = [*map(F.col, group_by), *self._order_by]
        self._key = F.struct(
            *[
                column.alias(f"part_{position}")
                for position, column in enumerate(key_columns)
            ]
        )

        self.fence_count = 0
        if not small_groups:
            boundaries = _sample_boundaries(
                df.select(self._key.alias("key")), rows_per_slice or ROWS_PER_SLICE
            )
            # Collect the boundaries so all later stages use the same ones. Arrow avoids converting the values.
            collected = boundaries.toArrow()
            self.fence_count = len(collected["fences"][0])
            self._fences = df.sparkSession.createDataFrame(
                collected, boundaries.schema
            ).scalar()

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add the bucket index ``_slice``: the number of boundaries below the row's key, found by binary search."""
        bucketed = df.withColumns({BUCKET_COLUMN: F.lit(0), "_key": self._key})
        for bit in reversed(range(self.fence_count.bit_length())):
            step = 1 << bit
            is_above = F.get(self._fences, F.col(BUCKET_COLUMN) + (step - 1)) < F.col(
                "_key"
            )
            bucketed = bucketed.withColumn(
                BUCKET_COLUMN,
                F.col(BUCKET_COLUMN) + F.when(is_above, step).otherwise(0),
            )
        return bucketed.drop("_key")

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number per group: the row number within the bucket plus the bucket's offset."""
        if self._small_groups:
            group_window = Window.partitionBy(*self._group_by).orderBy(*self._order_by)
            return df.withColumn(name, F.row_number().over(group_window))
        bucketed = self.with_slice(df)
        bucket_keys = [*self._group_by, BUCKET_COLUMN]
        prior = (
            Window.partitionBy(*self._group_by)
            .orderBy(BUCKET_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sizes = bucketed.groupBy(*bucket_keys).agg(F.count("*").alias("_rows"))
        # Only one group can span each boundary, so at most MAX_BOUNDARIES rows are broadcast.
        offsets = sizes.select(
            *bucket_keys, F.sum("_rows").over(prior).alias("_carried")
        ).where("_carried > 0")
        rank = F.row_number().over(
            Window.partitionBy(*bucket_keys).orderBy(*self._order_by)
        )
        joined = null_safe_join(bucketed, F.broadcast(offsets), bucket_keys, "left")
        return joined.withColumn(name, rank + F.coalesce("_carried", F.lit(0))).drop(
            BUCKET_COLUMN, "_carried"
        )

    def with_previous(
        self, df: DataFrame, columns: Mapping[str, Expression]
    ) -> DataFrame:
        """Add the previous row's values (lag) as new columns; null for the first row of a group."""
        return self._with_neighbour(df, columns, F.lag, speaking_copy=0)

    def with_next(self, df: DataFrame, columns: Mapping[str, Expression]) -> DataFrame:
        """Add the next row's values (lead) as new columns; null for the last row of a group."""
        return self._with_neighbour(df, columns, F.lead, speaking_copy=1)

    def _with_neighbour(
        self,
        df: DataFrame,
        columns: Mapping[str, Expression],
        shift: Callable[[Column], Column],
        speaking_copy: int,
    ) -> DataFrame:
        values = {name: as_column(column) for name, column in columns.items()}
        order_by = (
            self._order_by if self._unique_keys else [*self._order_by, *values.values()]
        )
        if self._small_groups:
            group_window = Window.partitionBy(*self._group_by).orderBy(*order_by)
            return df.withColumns(
                {
                    name: shift(value).over(group_window)
                    for name, value in values.items()
                }
            )

        # Duplicate each boundary row so it ends one bucket (copy 0) and starts the next (copy 1). Adjacent
        # rows then always share a bucket. Keep only speaking_copy, the copy next to the required neighbour.
        on_boundary = F.get(self._fences, F.col(BUCKET_COLUMN)).eqNullSafe(self._key)
        overlapping = (
            self.with_slice(df)
            .withColumn("_on_fence", on_boundary)
            .withColumn(
                "_copy",
                F.explode(
                    F.when(F.col("_on_fence"), F.lit([0, 1])).otherwise(F.lit([0]))
                ),
            )
            .withColumn(BUCKET_COLUMN, F.col(BUCKET_COLUMN) + F.col("_copy"))
        )
        window = Window.partitionBy(*self._group_by, BUCKET_COLUMN).orderBy(*order_by)
        return (
            overlapping.withColumns(
                {name: shift(value).over(window) for name, value in values.items()}
            )
            .where(~F.col("_on_fence") | (F.col("_copy") == speaking_copy))
            .drop(BUCKET_COLUMN, "_on_fence", "_copy")
        )


def split_by_group_size(
    df: DataFrame, group_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of small groups (up to about one bucket) and the rows of large groups.

    Group sizes are estimated from a sample, which only determines which output a whole group goes to.
    The number of large groups is capped at the maximum bucket count, so at most ``MAX_BOUNDARIES``
    keys are broadcast.
    """
    sampled = df.select(*group_by).sample(
        min(1.0, SAMPLES_PER_BOUNDARY / ROWS_PER_SLICE), seed=0
    )
    sizes = (
        sampled.groupBy(*group_by)
        .agg(F.count("*").alias("_draws"))
        .where(F.col("_draws") > SAMPLES_PER_BOUNDARY)
    )
    largest = sizes.orderBy(F.desc("_draws")).limit(_max_buckets(df.sparkSession))
    large_groups = F.broadcast(materialize(largest.drop("_draws")))
    return null_safe_join(df, large_groups, group_by, "anti"), null_safe_join(
        df, large_groups, group_by, "semi"
    )


def _max_buckets(spark: SparkSession) -> int:
    return min(MAX_BOUNDARIES, BUCKETS_PER_PARTITION * get_shuffle_partitions(spark))


def _sample_boundaries(keys: DataFrame, rows_per_slice: int) -> DataFrame:
    """Return one row with a sorted array of at most ``MAX_BOUNDARIES`` boundary keys.

    Sampled keys are hashed into a fixed number of slots, keeping one key per slot. This bounds the
    sample size without counting the table first. Only every ``SAMPLES_PER_BOUNDARY``-th key becomes
    a boundary, which balances the bucket sizes.
    """
    num_slots = SAMPLES_PER_BOUNDARY * _max_buckets(keys.sparkSession)
    sampled = (
        keys.sample(min(1.0, SAMPLES_PER_BOUNDARY / rows_per_slice), seed=0)
        .withColumn("ticket", F.xxhash64("key"))
        .groupBy(F.pmod("ticket", F.lit(num_slots)))
        .agg(F.max_by("key", "ticket").alias("key"))
    )
    sorted_keys = F.sort_array(F.collect_set("key"))
    return sampled.agg(
        F.filter(sorted_keys, lambda _, i: (i + 1) % SAMPLES_PER_BOUNDARY == 0).alias(
            "fences"
        )
    )
