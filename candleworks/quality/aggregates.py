"""Aggregate validation rules, evaluated per group or over a whole table.

All rules for a grouping run in a single aggregation. The builders in ``rules`` also accept
aggregate expressions, for example ``rules.between("sum(a) / sum(b)", 0, 1)``.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions import times
from candleworks.functions.core import Expression, as_column
from candleworks.quality.rules import Rule, between

STATISTICS = {
    "mean": F.avg,
    "stdev": F.stddev_samp,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
}


def evaluate_rules(
    df: DataFrame,
    rules: Iterable[Rule],
    group_by: Sequence[str] = (),
    observed_type: str = "double",
) -> DataFrame:
    """Return one row per group and rule, with ``row_count``, the rule's description and ``passed``."""
    results = [
        rule.describe(observed_type, passed=F.coalesce(rule.holds, F.lit(True)))
        for rule in rules
    ]
    aggregated_df = df.groupBy(*group_by).agg(
        F.count("*").alias("row_count"), F.array(*results).alias("_outcomes")
    )
    return aggregated_df.select(*group_by, "row_count", F.inline("_outcomes"))


def find_failing_groups(
    df: DataFrame,
    rules: Iterable[Rule],
    group_by: Sequence[str] = (),
    observed_type: str = "double",
) -> DataFrame:
    """Return the failing rows from ``evaluate_rules``."""
    return (
        evaluate_rules(df, rules, group_by, observed_type)
        .where(~F.col("passed"))
        .drop("passed")
    )


def at_least_one(column: Expression) -> Rule:
    """Require at least one non-null value."""
    return _build_bounds_rule(
        "at_least_one", column, F.count(as_column(column)), min_value=1
    )


def not_constant(column: Expression) -> Rule:
    """Require more than one distinct non-null value. Empty or all-null input passes."""
    min_value = F.min(as_column(column))
    max_value = F.max(as_column(column))
    return Rule("not_constant", min_value != max_value, column, min_value)


def not_null_proportion(
    column: Expression, at_least: float, at_most: float = 1
) -> Rule:
    """Require the proportion of non-null values to be within the bounds."""
    proportion = F.try_divide(F.count(as_column(column)), F.count("*"))
    return _build_bounds_rule(
        "not_null_proportion", column, proportion, min_value=at_least, max_value=at_most
    )


def row_count(**bounds: object) -> Rule:
    """Require the row count to be within the bounds.

    Throughout this module, ``bounds`` takes either ``equals`` or the arguments of ``rules.between``.
    """
    return _build_bounds_rule("row_count", None, F.count("*"), **bounds)


def distinct_count(column: Expression, **bounds: object) -> Rule:
    """Require the exact count of distinct non-null values to be within the bounds."""
    return _build_bounds_rule(
        "distinct_count", column, F.count_distinct(as_column(column)), **bounds
    )


def unique_proportion(column: Expression, **bounds: object) -> Rule:
    """Require the ratio of distinct values to non-null values to be within the bounds."""
    proportion = F.try_divide(
        F.count_distinct(as_column(column)), F.count(as_column(column))
    )
    return _build_bounds_rule("unique_proportion", column, proportion, **bounds)


def statistic(column: Expression, kind: str, **bounds: object) -> Rule:
    """Require the ``mean``, sample ``stdev``, ``min``, ``max`` or ``sum`` to be within the bounds.

    Medians and other quantiles are not simple aggregates; see ``distributions.quantile_outside``.
    """
    if kind not in STATISTICS:
        raise ValueError(f"kind must be one of {list(STATISTICS)}, not {kind!r}")
    return _build_bounds_rule(
        kind, column, STATISTICS[kind](as_column(column)), **bounds
    )


def multicolumn_sum(columns: Sequence[Expression], **bounds: object) -> Rule:
    """Require the total of the column sums to be within the bounds."""
    total = reduce(operator.add, [F.sum(as_column(column)) for column in columns])
    return _build_bounds_rule("multicolumn_sum", None, total, **bounds)


def recency_threshold(
    datepart: str,
    interval: int,
    as_of: times.TimestampLike | None = None,
    whole_days: bool = False,
) -> Column:
    """Return the earliest timestamp considered recent, cast to a date if ``whole_days`` is set."""
    threshold = times.add_periods(times.now(as_of=as_of), -interval, datepart)
    return threshold.cast("date") if whole_days else threshold


def recency(
    column: Expression,
    datepart: str,
    interval: int,
    as_of: times.TimestampLike | None = None,
    whole_days: bool = False,
) -> Rule:
    """Require the latest value to be at most ``interval`` periods old. Empty or all-null input passes."""
    threshold = recency_threshold(datepart, interval, as_of, whole_days)
    return _build_bounds_rule(
        "recency", column, F.max(as_column(column)), min_value=threshold
    )


def null_unless_recent(
    column: Expression,
    datepart: str,
    interval: int,
    as_of: times.TimestampLike | None = None,
) -> Column:
    """Return the timestamp if it is in the ``interval`` periods up to ``as_of`` (bounds inclusive), else null."""
    timestamp = as_column(column)
    return F.when(
        timestamp.between(
            recency_threshold(datepart, interval, as_of), times.now(as_of=as_of)
        ),
        timestamp,
    )


def freshness(
    column: Expression,
    datepart: str,
    interval: int,
    as_of: times.TimestampLike | None = None,
) -> Rule:
    """Require at least one recent value.

    Unlike ``recency``, this fails on empty or all-null input and ignores future timestamps.
    """
    return _build_bounds_rule(
        "freshness",
        column,
        F.count(null_unless_recent(column, datepart, interval, as_of)),
        min_value=1,
    )


def _build_bounds_rule(
    name: str,
    subject: Expression | None,
    aggregate: Column,
    equals: object = None,
    **bounds: object,
) -> Rule:
    rule = (
        between(aggregate, **bounds)
        if equals is None
        else between(aggregate, equals, equals, **bounds)
    )
    return replace(rule, name=name, subject=subject)
