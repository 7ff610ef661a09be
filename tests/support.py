"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import lru_cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candleworks.sources.inputs import INPUT_SCHEMAS


def make_arrow_table(schema: StructType, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or from dicts, where missing columns become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


@lru_cache(maxsize=1)
def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            if table_name in sql:
                connection.read_parquet(f"{data_dir}/{table_name}.parquet").create(
                    table_name
                )
        return pa.table(connection.sql(sql))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Floats use a tolerance because summation order affects rounding."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, column types and rows match the result of running ``sql`` in DuckDB."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, sql)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual_table, expected_table)
    )
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}, expected {expected_schema}"
    assert_rows_equal(actual_table, collect_sorted_rows(expected_table))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    exact_keys = [(value is not None, _to_comparable(value)) for value in row]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else float(f"{v:.8e}"))
        for v in row
        if isinstance(v, float)
    ]
    return exact_keys, float_keys


def _to_comparable(value: object) -> object:
    if value is None or isinstance(value, float):
        return 0
    return repr(value) if isinstance(value, (dict, list)) else value


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, (float, int)):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    if isinstance(ours, tuple) and isinstance(theirs, tuple):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    return ours == theirs
