"""Exponential moving averages, without leaving the JVM."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_ROWS = 128


def with_exponential_averages(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    column: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Add one average per named span, over the whole history of each series.

    An average starts at the first value; each later value moves it by ``2 / (span + 1)`` of the
    difference. Unrolled, this recursion is a running sum with geometric weights. The weights would
    overflow along a long series, so the sum restarts in blocks, and each block adds what is left of
    those before it. A series is one window partition and must have one non-null value per step.
    """
    if any(span < 2 for span in spans.values()):
        raise ValueError("A span must be at least 2")
    series = Window.partitionBy(*group_by).orderBy(order_by)
    block = Window.partitionBy(*group_by, "_block").orderBy(order_by)
    numbered = df.withColumn("_row", F.row_number().over(series) - 1).withColumns(
        {
            "_block": F.floor(F.col("_row") / BLOCK_ROWS),
            "_step": F.col("_row") % BLOCK_ROWS,
        }
    )
    gains = {name: 2 / (span + 1) for name, span in spans.items()}
    return (
        numbered.withColumns(
            {
                name: _within_block_ema(F.col(column), gain, block)
                for name, gain in gains.items()
            }
        )
        .withColumns(
            {
                name: F.col(name)
                + _prior_blocks_contribution(F.col(name), gain, series)
                for name, gain in gains.items()
            }
        )
        .drop("_row", "_block", "_step")
    )


def _within_block_ema(value: Column, gain: float, block: WindowSpec) -> Column:
    decay = F.pow(F.lit(1 - gain), "_step")
    term = F.when(F.col("_row") == 0, value).otherwise(gain * value)
    return decay * F.sum(term / decay).over(
        block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _prior_blocks_contribution(
    own_block: Column, gain: float, series: WindowSpec
) -> Column:
    block_end = F.when(F.col("_step") == BLOCK_ROWS - 1, own_block)
    ends = F.collect_list(block_end).over(
        series.rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = F.aggregate(
        ends, F.lit(0.0), lambda carry, end: carry * (1 - gain) ** BLOCK_ROWS + end
    )
    return carried * F.pow(F.lit(1 - gain), F.col("_step") + 1)
