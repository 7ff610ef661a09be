"""Table discovery by name pattern.

Patterns are case-insensitive and must match the full name. As in SQL ``LIKE``, ``%`` matches any
sequence of characters and ``_`` matches a single character, so use ``prefix + "%"`` to match by prefix.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from candleworks.sources.files import HadoopFileSystem

_WILDCARDS = {"%": ".*", "_": "."}


def name_matches(name: str, pattern: str) -> bool:
    """Return whether a name matches a wildcard pattern."""
    regex = "".join(_WILDCARDS.get(char, re.escape(char)) for char in pattern)
    return re.fullmatch(regex, name, re.IGNORECASE | re.DOTALL) is not None


def find_folder_tables(
    spark: SparkSession, directory: str, pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return the Parquet tables directly under ``directory`` that match ``pattern`` but not ``exclude``."""
    entries = {
        entry.removesuffix(".parquet"): entry
        for entry in HadoopFileSystem(spark, directory).names()
    }
    return {
        name: spark.read.parquet(f"{directory}/{entry}")
        for name, entry in entries.items()
        if name_matches(name, pattern) and not name_matches(name, exclude)
    }


def find_catalog_tables(
    spark: SparkSession, schema_pattern: str, pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return matching tables and non-temporary views in the current catalog, keyed by ``schema.table``."""
    return {
        f"{schema.name}.{table.name}": spark.table(f"`{schema.name}`.`{table.name}`")
        for schema in spark.catalog.listDatabases()
        if name_matches(schema.name, schema_pattern)
        for table in spark.catalog.listTables(schema.name)
        if not table.isTemporary
        and name_matches(table.name, pattern)
        and not name_matches(table.name, exclude)
    }
