"""Cross-table reconciliation checks. Key matching is null-safe, and groups found in only one table are included."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.core import Expression, as_column, record
from candleworks.functions.numbers import zero_if_null
from candleworks.operators.joins import lookup_join
from candleworks.operators.reshape import tag_rows


@dataclass(frozen=True, eq=False)
class Comparison:
    """A check that an aggregate equals another table's aggregate multiplied by ``factor``.

    ``other_expression`` defaults to ``expression``. The values may differ by ``tolerance`` or, if set,
    by ``tolerance_percent`` (0.01 is 1%) of the first aggregate's absolute value. Nulls are treated
    as 0. When the first value is 0, a percentage tolerance allows no difference.
    """

    expression: Expression
    other_expression: Expression | None = None
    factor: float = 1
    tolerance: float = 0
    tolerance_percent: float | None = None
    name: str = "equal_expression"

    def other_aggregate(self) -> Column:
        """Return the aggregate expression for the other table, scaled by ``factor``."""
        expression = (
            self.expression if self.other_expression is None else self.other_expression
        )
        return as_column(expression) * self.factor

    def outcome(self, value: Column, other_value: Column) -> Column:
        """Return a struct with both values, their difference and whether it is within tolerance."""
        difference = F.abs(zero_if_null(value) - zero_if_null(other_value))
        if self.tolerance_percent is None:
            max_difference = F.lit(self.tolerance)
        else:
            max_difference = self.tolerance_percent * F.abs(zero_if_null(value))
        return record(
            check_name=self.name,
            value=value,
            other_value=other_value,
            difference=difference,
            relative_difference=F.try_divide(difference, F.abs(value)),
            passed=difference <= max_difference,
        )


def reconcile(
    df: DataFrame,
    other: DataFrame,
    comparisons: Sequence[Comparison],
    group_by: Sequence[str] = (),
    other_group_by: Sequence[Expression] | None = None,
) -> DataFrame:
    """Return one ``Comparison.outcome`` row per comparison and group found in either table.

    ``has_rows`` indicates whether the group has rows in ``df``.
    """
    indices = range(len(comparisons))
    other_keys = [
        as_column(key).alias(name)
        for key, name in zip(other_group_by or group_by, group_by, strict=True)
    ]
    left_df = df.groupBy(*group_by).agg(
        F.count("*").alias("_rows"),
        *[as_column(comparisons[i].expression).alias(f"_a{i}") for i in indices],
    )
    right_df = other.groupBy(*other_keys).agg(
        *[comparisons[i].other_aggregate().alias(f"_b{i}") for i in indices]
    )
    # Union and re-aggregate to emulate a full outer join that also supports null keys or no join keys.
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    results = F.array(
        *[comparisons[i].outcome(F.max(f"_a{i}"), F.max(f"_b{i}")) for i in indices]
    )
    has_rows = zero_if_null(F.max("_rows")) > 0
    reconciled_df = union_df.groupBy(*group_by).agg(
        has_rows.alias("has_rows"), results.alias("_outcomes")
    )
    return reconciled_df.select(*group_by, "has_rows", F.inline("_outcomes"))


def unequal_aggregates(
    df: DataFrame,
    other: DataFrame,
    group_by: Sequence[str] = (),
    other_group_by: Sequence[Expression] | None = None,
    **comparison: object,
) -> DataFrame:
    """Return the groups that fail a single ``Comparison`` built from the keyword arguments."""
    results_df = reconcile(
        df, other, [Comparison(**comparison)], group_by, other_group_by
    )
    return results_df.where(~F.col("passed")).drop("has_rows", "check_name", "passed")


def orphans(
    df: DataFrame, other: DataFrame, column: str, other_column: str | None = None
) -> DataFrame:
    """Return the rows whose non-null foreign key ``column`` has no match in ``other``."""
    parent_keys_df = other.select(
        F.col(other_column or column).alias(column)
    ).distinct()
    return lookup_join(
        df.where(F.col(column).isNotNull()), parent_keys_df, [column], "anti"
    )


def row_count_differences(
    df: DataFrame, other: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return per-group row counts for ``df`` (``count_a``) and ``other`` (``count_b``), plus ``diff_count``."""
    counts_df = _count_rows_by_source(df, other, group_by)
    return counts_df.withColumn(
        "diff_count", F.abs(F.col("count_a") - F.col("count_b"))
    )


def row_count_excess(
    df: DataFrame, other: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return both row counts and ``row_count_delta`` for each group.

    The delta is 0 if ``df`` has fewer rows, 1 if the counts are equal, and otherwise the number of extra rows.
    """
    excess = F.col("count_a") - F.col("count_b")
    delta = F.when(excess < 0, 0).otherwise(F.greatest(excess, F.lit(1)))
    return _count_rows_by_source(df, other, group_by).withColumn(
        "row_count_delta", delta
    )


def differing_rows(
    df: DataFrame, other: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct rows found in only one table; ``which_diff`` is 'a_minus_b' or 'b_minus_a'.

    Both sides of the symmetric difference are computed with a single shuffle of each table.
    """
    columns = columns or df.columns
    direction = F.when(F.col("count_b") == 0, "a_minus_b").when(
        F.col("count_a") == 0, "b_minus_a"
    )
    labeled_df = _count_rows_by_source(df, other, columns).select(
        direction.alias("which_diff"), *columns
    )
    return labeled_df.where(F.col("which_diff").isNotNull())


def differing_frequencies(
    df: DataFrame,
    other: DataFrame,
    column: str,
    other_column: str | None = None,
    labels: Sequence[str] = ("a", "b"),
) -> DataFrame:
    """Return the (value, ``num_rows``) pairs found in only one table, with that table's label as ``side``."""
    counts_df = _count_rows_by_source(
        df, other.select(F.col(other_column or column).alias(column)), [column]
    )
    side_tags = [
        (F.col(count_column) > 0, record(side=label, num_rows=F.col(count_column)))
        for count_column, label in zip(("count_a", "count_b"), labels, strict=True)
    ]
    mismatched_df = counts_df.where(F.col("count_a") != F.col("count_b"))
    return tag_rows(mismatched_df, side_tags, [column]).select(
        "side", column, "num_rows"
    )


def _count_rows_by_source(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    union_df = df.select(*keys, F.lit(True).alias("_ours")).union(
        other.select(*keys, F.lit(False))
    )
    is_left = F.col("_ours")
    return union_df.groupBy(*keys).agg(
        F.count_if(is_left).alias("count_a"), F.count_if(~is_left).alias("count_b")
    )
