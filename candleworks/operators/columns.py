"""Schema-driven projections and unions. Column names are matched case-insensitively."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from candleworks.functions.core import Expression, named


def columns_except(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the column names that are not in ``exclude``, in schema order."""
    excluded = _lowercase_names(exclude)
    return [name for name in df.columns if name.lower() not in excluded]


def select_except(
    df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in ``exclude``, adding ``prefix`` and ``suffix`` to their names."""
    return df.select(
        [
            named(name).alias(prefix + name + suffix)
            for name in columns_except(df, exclude)
        ]
    )


def blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings with null in the given string columns (default: all). Whitespace is not trimmed."""
    selected = _lowercase_names(df.columns if columns is None else columns)
    string_columns = [
        c.name
        for c in df.schema
        if isinstance(c.dataType, StringType) and c.name.lower() in selected
    ]
    return df.withColumns(
        {name: F.nullif(named(name), F.lit("")) for name in string_columns}
    )


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names.

    The unions form a balanced tree, which keeps plan analysis fast for thousands of shards.
    """
    if not tables:
        raise ValueError("There are no tables to stack")
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    return union_all(tables[:middle]).unionByName(union_all(tables[middle:]))


def union_tables(
    tables: Mapping[str, DataFrame],
    include: Iterable[str] = (),
    exclude: Iterable[str] = (),
    types: Mapping[str, DataType | str] | None = None,
    source_column: str | None = "source_relation",
    where: Expression | None = None,
) -> DataFrame:
    """Union tables with different schemas, recording each row's source table in ``source_column``.

    Columns are ordered by first occurrence, and missing columns are filled with null. Each column is
    cast to the type of its first occurrence unless ``types`` overrides it. ``where`` filters every
    table before the union.
    """
    included = _lowercase_names(include)
    excluded = _lowercase_names(exclude)
    if included and excluded:
        raise ValueError("Give either an include list or an exclude list, not both")
    overrides = {name.lower(): dtype for name, dtype in (types or {}).items()}
    merged_schema = {}
    for table in tables.values():
        for column in table.schema:
            key = column.name.lower()
            if key not in excluded and (not included or key in included):
                merged_schema.setdefault(
                    key, (column.name, overrides.get(key, column.dataType))
                )

    def align_schema(source: str, table: DataFrame) -> DataFrame:
        columns = {name.lower(): named(name) for name in table.columns}
        label = [F.lit(source).alias(source_column)] if source_column else []
        values = [
            columns.get(key, F.lit(None)).cast(dtype).alias(name)
            for key, (name, dtype) in merged_schema.items()
        ]
        return (table if where is None else table.where(where)).select(*label, *values)

    return union_all([align_schema(source, table) for source, table in tables.items()])


def _lowercase_names(names: Iterable[str]) -> set[str]:
    return {name.lower() for name in names}
