"""Sequence checks that compare adjacent rows in a given sort order.

They use ``RangeBucketedOrder`` to preserve parallelism on ungrouped tables and skewed groups.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from candleworks.functions import times
from candleworks.functions.core import Expression, as_column, record
from candleworks.functions.numbers import floor_divide
from candleworks.operators.ordering import RangeBucketedOrder
from candleworks.operators.reshape import tag_rows
from candleworks.operators.series import repeat_rows

# Required comparison between a range's upper bound and the next lower bound, by gap policy.
GAP_POLICIES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


@dataclass(frozen=True)
class Trend:
    """A constraint that a column is ``increasing`` or ``decreasing``. Ties pass if ``strictly`` is false."""

    column: str
    direction: str = "increasing"
    strictly: bool = True

    def __post_init__(self) -> None:
        if self.direction not in ("increasing", "decreasing"):
            raise ValueError(
                f"direction must be 'increasing' or 'decreasing', not {self.direction!r}"
            )

    def holds(self, value: Column, previous: Column) -> Column:
        """Return whether the change from ``previous`` to ``value`` follows the trend."""
        high, low = (
            (value, previous) if self.direction == "increasing" else (previous, value)
        )
        return high > low if self.strictly else high >= low


def sequence_breaks(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    group_by: Sequence[str] = (),
    allow_repeats: bool = False,
) -> DataFrame:
    """Return the non-null values that are not ``interval`` units or periods after ``previous_<column>``.

    The first value in each group passes. Unless ``allow_repeats`` is set, each duplicate after the
    first occurrence is also reported, with itself as the previous value.
    """
    value = F.col(column)
    previous_column = f"previous_{column}"
    non_null_df = df.select(*group_by, column).where(value.isNotNull())
    counts_df = non_null_df.groupBy(*group_by, column).agg(
        F.count("*").alias("_copies")
    )
    if isinstance(non_null_df.schema[-1].dataType, DateType):
        # The number of distinct dates per group is bounded, so range bucketing is unnecessary.
        lagged_df = counts_df.withColumn(
            previous_column,
            F.lag(value).over(Window.partitionBy(*group_by).orderBy(value)),
        )
    else:
        lagged_df = RangeBucketedOrder(non_null_df, group_by, [value]).with_previous(
            counts_df, {previous_column: value}
        )

    previous = F.col(previous_column)
    expected = (
        times.add_periods(previous, interval, datepart)
        if datepart
        else previous + interval
    )
    if allow_repeats:
        return lagged_df.where(value != expected).drop("_copies")
    violation_tags = [
        (
            value != expected,
            record(**{previous_column: previous}, _breaks=F.lit(1).cast("long")),
        ),
        (
            F.col("_copies") > 1,
            record(**{previous_column: value}, _breaks=F.col("_copies") - 1),
        ),
    ]
    violations_df = tag_rows(lagged_df, violation_tags, [*group_by, column])
    return repeat_rows(violations_df, F.col("_breaks"), "_copy").drop(
        "_breaks", "_copy"
    )


def range_conflicts(
    df: DataFrame,
    lower: str,
    upper: str,
    group_by: Sequence[str] = (),
    gaps: str | Sequence[str] = "allowed",
    allow_empty: bool = False,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return the ranges that are invalid or conflict with the next range, once per violated policy in ``gaps``.

    Ranges are sorted by their bounds, nulls last, and the output adds ``gaps`` and ``next_<lower>``.
    Nulls fail this check: a null bound invalidates its range, and a null lower bound also
    conflicts with the preceding range.
    """
    policies = [gaps] if isinstance(gaps, str) else gaps
    if not set(policies) <= set(GAP_POLICIES):
        raise ValueError(f"gaps must be among {list(GAP_POLICIES)}, not {gaps!r}")
    start = F.col(lower)
    end = F.col(upper)
    next_column = f"next_{lower}"
    order = RangeBucketedOrder(
        df, group_by, [start.isNull(), start, end.isNull(), end, *tie_break]
    )
    with_next_df = order.with_next(df, {next_column: start, "_has_next": F.lit(True)})

    is_valid = start <= end if allow_empty else start < end
    conflict_tags = []
    for policy in policies:
        satisfies_policy = F.col("_has_next").isNull() | GAP_POLICIES[policy](
            end, F.col(next_column)
        )
        conflict_tags.append(
            (~(is_valid & satisfies_policy).eqNullSafe(True), record(gaps=policy))
        )
    return tag_rows(with_next_df, conflict_tags).drop("_has_next")


def find_trend_violations(
    df: DataFrame,
    trends: Sequence[Trend],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per trend violation, with ``check_name``, ``value`` and ``previous_value``.

    Rows are first deduplicated on the grouping, ordering and trend columns. Comparisons with null pass.
    """
    keys = list(dict.fromkeys([*group_by, *order_by]))
    lag_columns = {f"_previous_{trend.column}": trend.column for trend in trends}
    projected_df = df.select(*dict.fromkeys([*keys, *lag_columns.values()]))
    lagged_df = RangeBucketedOrder(projected_df, group_by, order_by).with_previous(
        projected_df.distinct(), lag_columns
    )
    violation_tags = []
    for trend in trends:
        value = F.col(trend.column)
        previous = F.col(f"_previous_{trend.column}")
        fields = record(
            check_name=f"{trend.column}_{trend.direction}",
            value=value,
            previous_value=previous,
        )
        violation_tags.append((~trend.holds(value, previous), fields))
    return tag_rows(lagged_df, violation_tags, keys)


def monotonic_breaks(
    df: DataFrame,
    order_by: Sequence[str] = (),
    group_by: Sequence[str] = (),
    **trend: object,
) -> DataFrame:
    """Run ``find_trend_violations`` for a single ``Trend`` built from the keyword arguments."""
    expected_trend = Trend(**trend)
    return find_trend_violations(
        df, [expected_trend], order_by or [expected_trend.column], group_by
    )


def date_gaps(
    df: DataFrame,
    column: str,
    datepart: str = "day",
    interval: int = 1,
    group_by: Sequence[str] = (),
    start: times.TimestampLike | None = None,
    end: times.TimestampLike | None = None,
    expected: Expression | None = None,
) -> DataFrame:
    """Return the ``period_start`` of each time bucket of ``interval`` periods in which a group has no rows.

    Buckets are contiguous from ``start`` and begin before ``end``, which default to the group's
    minimum and maximum. If given, ``expected`` is a filter on the output that selects which gaps to
    report. Rows are first deduplicated by period, so the date range bounds the size of each group.
    """
    period = F.col("_period")
    group_window = Window.partitionBy(*group_by)
    origin = (
        F.min(period).over(group_window)
        if start is None
        else times.period_number(times.timestamp_literal(start), datepart)
    )
    stop = (
        F.max(period).over(group_window)
        if end is None
        else times.period_number(times.timestamp_literal(end), datepart)
    )

    periods_df = df.select(
        *group_by, times.period_number(column, datepart).alias("_period")
    ).distinct()
    if not group_by:
        # Add a sentinel row so that an empty table still reports every period as missing.
        periods_df = periods_df.union(
            df.sparkSession.range(1, numPartitions=1).select(F.lit(None))
        )
    with_bounds_df = periods_df.withColumns({"_origin": origin, "_stop": stop})
    origin, stop = F.col("_origin"), F.col("_stop")

    is_in_range = (period >= origin) & (
        period <= stop if end is None else period < stop
    )
    bucket_index = F.when(
        is_in_range, floor_divide(period - origin, interval)
    ).otherwise(-1)
    num_buckets = floor_divide(stop - origin + (interval - 1), interval)
    bucket_window = group_window.orderBy("_slot")
    buckets_df = with_bounds_df.withColumn("_slot", bucket_index).withColumns(
        {
            "_before": F.lag("_slot").over(bucket_window),
            "_after": F.lead("_slot").over(bucket_window),
        }
    )
    gap_tags = [
        (
            F.col("_before").isNull(),
            record(_begin=F.lit(0).cast("long"), _end=F.col("_slot")),
        ),
        (
            F.lit(True),
            record(_begin=F.col("_slot") + 1, _end=F.coalesce("_after", num_buckets)),
        ),
    ]
    gap_ranges_df = tag_rows(buckets_df, gap_tags, [*group_by, "_origin"])
    bucket_start = origin + (F.col("_begin") + F.col("_step")) * interval
    gaps_df = repeat_rows(
        gap_ranges_df, F.col("_end") - F.col("_begin"), "_step"
    ).select(
        *group_by, times.period_start(bucket_start, datepart).alias("period_start")
    )
    return gaps_df if expected is None else gaps_df.where(as_column(expected))
