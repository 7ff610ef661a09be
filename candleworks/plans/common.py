"""Shared query helpers for reading inputs, combining results and loading equivalent SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.operators.candles import get_current_candles
from candleworks.operators.columns import union_all
from candleworks.sources.inputs import read_input

Query = Callable[[SparkSession, str], DataFrame]


def read_candles(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Read the current candles from the landing table with the given measures (default: all)."""
    return get_current_candles(read_input(spark, data_dir, "landing_ohlcv"), *measures)


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same columns, prepending each one's mapping key as a label column."""
    return union_all(
        [
            df.select(F.lit(label).alias(label_column), "*")
            for label, df in dfs_by_label.items()
        ]
    )


def load_equivalent_sql(query: Query) -> str | None:
    """Load the DuckDB SQL that reproduces the query's rows from the input tables, or return None if there is none.

    Each ``{{name}}`` placeholder expands to the shared subquery ``name.sql`` in this package.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    def render_subquery(placeholder: re.Match) -> str:
        return f"(\n{_render_sql_template(Path(__file__).with_name(placeholder[1] + '.sql'))})"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, path.read_text(encoding="utf-8"))
