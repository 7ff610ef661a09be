"""Outlier and anomaly checks. All standard deviations are sample standard deviations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import times
from candleworks.operators.quantiles import exact_quantiles
from candleworks.operators.ranking import top_n_per_group
from candleworks.quality.rules import between
from candleworks.scratch import materialize


def quantile_outside(
    df: DataFrame,
    column: str,
    quantile: float = 0.5,
    group_by: Sequence[str] = (),
    **bounds: object,
) -> DataFrame:
    """Return the groups whose exact quantile is outside the ``rules.between`` bounds. Supports any group size."""
    quantiles_df = exact_quantiles(df, column, {"observed": quantile}, group_by)
    return quantiles_df.where(between("observed", **bounds).broken)


def sigma_outliers(
    df: DataFrame, column: str, group_by: Sequence[str] = (), threshold: float = 3
) -> DataFrame:
    """Return the rows whose absolute z-score exceeds ``threshold``, with the z-score as ``sigma``.

    If ``group_by`` is given, the check runs on the per-group sums.
    """
    value = F.col(column)
    values_df = (
        materialize(df.groupBy(*group_by).agg(F.sum(value).alias(column)))
        if group_by
        else df
    )
    mean, stddev = map(F.lit, values_df.agg(F.avg(value), F.stddev_samp(value)).first())
    return values_df.withColumn("sigma", F.try_divide(value - mean, stddev)).where(
        F.abs("sigma") > threshold
    )


def moving_anomalies(
    df: DataFrame,
    column: str,
    date_column: str,
    group_by: Sequence[str] = (),
    datepart: str = "day",
    lookback_periods: int = 1,
    trend_periods: int = 7,
    test_periods: int = 14,
    sigma_lower: float = -3,
    sigma_upper: float = 3,
    take_logs: bool = True,
    take_diffs: bool = True,
    as_of: times.TimestampLike | None = None,
) -> DataFrame:
    """Return recent periods whose total changed anomalously, based on a rolling z-score.

    ``change`` is the period's sum, optionally log-transformed and differenced at lag ``lookback_periods``.
    ``sigma`` is its z-score against the ``moving_mean`` and ``moving_stdev`` of the preceding
    ``trend_periods`` changes. Only the ``test_periods`` periods before the one containing ``as_of`` are
    tested. Periods with a null sum or log are skipped; an incomplete or zero-variance window passes.
    """
    current_period = times.truncate_to_period(times.now(as_of=as_of), datepart)
    level = F.ln(F.sum(column)) if take_logs else F.sum(column)
    levels_df = (
        df.where(F.col(date_column) < current_period)
        .groupBy(
            *group_by,
            times.truncate_to_period(date_column, datepart).alias(date_column),
        )
        .agg(level.alias("_level"))
        .where(F.col("_level").isNotNull())
    )
    # Keep only the periods the check needs, to avoid running window functions over the full history.
    required_periods = test_periods + trend_periods + lookback_periods
    levels_df = top_n_per_group(
        levels_df, group_by, [F.desc(date_column)], required_periods, place="_age"
    )

    series_window = Window.partitionBy(*group_by).orderBy(date_column)
    trend_window = series_window.rowsBetween(-trend_periods, -1)
    baseline = (
        F.lag("_level", lookback_periods).over(series_window) if take_diffs else 0
    )
    has_full_window = F.count("change").over(trend_window) == trend_periods
    return (
        levels_df.withColumn("change", F.col("_level") - baseline)
        .withColumns(
            {
                "moving_mean": F.avg("change").over(trend_window),
                "moving_stdev": F.when(
                    has_full_window, F.stddev_samp("change").over(trend_window)
                ),
            }
        )
        .withColumn(
            "sigma",
            F.try_divide(F.col("change") - F.col("moving_mean"), "moving_stdev"),
        )
        .where(
            times.periods_between(date_column, current_period, datepart) <= test_periods
        )
        .where(between("sigma", sigma_lower, sigma_upper).broken)
        .drop("_level", "_age")
    )


def find_outliers_iteratively(
    df: DataFrame, column: str, group_by: Sequence[str], threshold: float = 3
) -> DataFrame:
    """Return the rows removed by sigma clipping each series until no outliers remain.

    A large outlier inflates the standard deviation and masks smaller ones until it is removed.
    ``removed_in_round`` is the 1-based iteration number. All iterations run after a single shuffle on
    an array of the series' values, so each series must be bounded in size (e.g. one row per calendar day).
    """

    # Defined locally so it is pickled by value for the executors. Vectorized to clip thousands of series at once.
    @F.arrow_udf("array<int>")
    def compute_removal_rounds(series: pa.Array) -> pa.Array:
        values = series.flatten().to_numpy()
        series_ids = series.value_parent_indices().to_numpy()
        removal_rounds = np.zeros(len(values), np.int32)
        active_indices = np.arange(len(values))
        round_number = 0
        while active_indices.size:
            round_number += 1
            x = values[active_indices]
            active_series = series_ids[active_indices]
            n = np.bincount(active_series)[active_series]
            # Cross-multiply to avoid sqrt and division rounding, so an integer exactly at the threshold is kept.
            scaled_squares = (n * x - np.bincount(active_series, x)[active_series]) ** 2
            is_outlier = (
                scaled_squares * (n - 1)
                > threshold**2
                * np.bincount(active_series, scaled_squares)[active_series]
            )
            removal_rounds[active_indices[is_outlier]] = round_number
            active_indices = active_indices[
                ~is_outlier & np.isin(active_series, active_series[is_outlier])
            ]
        return pa.ListArray.from_arrays(series.offsets, removal_rounds)

    non_key_columns = [name for name in df.columns if name not in group_by]
    removal_rounds = compute_removal_rounds(
        F.col("_rows")[column].cast("array<double>")
    )
    return (
        df.where(F.col(column).isNotNull())
        .repartition(*group_by)
        .groupBy(*group_by)
        .agg(F.collect_list(F.struct(*non_key_columns)).alias("_rows"))
        .select(
            *group_by,
            F.inline(F.arrays_zip("_rows", removal_rounds)).alias(
                "_row", "removed_in_round"
            ),
        )
        .where(F.col("removed_in_round") > 0)
        .select(*group_by, "_row.*", "removed_in_round")
    )
