"""Schema checks that return error messages. They read no rows and match column names case-insensitively."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from candleworks.operators.columns import columns_except


def has_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Check that all of the columns exist."""
    existing_columns = {name.lower() for name in df.columns}
    return [
        f"{name} is missing" for name in columns if name.lower() not in existing_columns
    ]


def lacks_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Check that none of the columns exist."""
    allowed_columns = columns_except(df, columns)
    return [
        f"{name} is forbidden" for name in df.columns if name not in allowed_columns
    ]


def columns_match(
    df: DataFrame, columns: Sequence[str], ordered: bool = False
) -> list[str]:
    """Check that the table has exactly these columns, in the given order if ``ordered`` is set."""
    if not ordered:
        return has_columns(df, columns) + [
            f"{name} is unexpected" for name in columns_except(df, columns)
        ]
    return [
        f"column {position} is {actual or 'absent'}, not {expected or 'absent'}"
        for position, (actual, expected) in enumerate(
            zip_longest(df.columns, columns, fillvalue=""), start=1
        )
        if actual.lower() != expected.lower()
    ]


def column_count(
    df: DataFrame, min_value: int = 0, max_value: float = float("inf")
) -> list[str]:
    """Check that the column count is within the inclusive bounds."""
    count = len(df.columns)
    return (
        []
        if min_value <= count <= max_value
        else [f"{count} columns, not {min_value} to {max_value}"]
    )


def same_column_count(df: DataFrame, other: DataFrame) -> list[str]:
    """Check that both tables have the same number of columns."""
    return column_count(df, len(other.columns), len(other.columns))


def column_type(df: DataFrame, column: str, types: Sequence[str]) -> list[str]:
    """Check that the column exists and has one of the given SQL types."""
    if errors := has_columns(df, [column]):
        return errors
    actual_type = next(
        field.dataType for field in df.schema if field.name.lower() == column.lower()
    )
    if actual_type in map(DataType.fromDDL, types):
        return []
    return [f"{column} is {actual_type.simpleString()}, not {' or '.join(types)}"]
