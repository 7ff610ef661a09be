"""Null-safe joins with handling for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from candleworks.functions.core import all_of, named
from candleworks.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024
HOT_KEYS = 10_000
HOT_KEY_SAMPLE = 0.001


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    used_names = {name.lower() for name in (*left.columns, *right.columns)}
    key_aliases = dict(
        zip(keys, (f"_right_{i}" for i in count() if f"_right_{i}" not in used_names))
    )
    join_condition = all_of(
        named(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with one row per key, using ``null_safe_join``.

    The lookup table is materialized and measured first. If it fits in ``broadcast_bytes``, it is
    broadcast to avoid a shuffle. Otherwise only the entries for hot keys are broadcast, and the
    remaining, evenly distributed keys use a shuffle join.
    """
    lookup, size_bytes = _materialize_and_measure(lookup)
    if size_bytes <= broadcast_bytes:
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    hot_keys = F.broadcast(_sample_hot_keys(rows, keys))
    hot_lookup = F.broadcast(null_safe_join(lookup, hot_keys, keys, "semi"))
    broadcast_joined = null_safe_join(
        null_safe_join(rows, hot_keys, keys, "semi"), hot_lookup, keys, how
    )
    shuffle_joined = null_safe_join(
        null_safe_join(rows, hot_keys, keys, "anti"), lookup, keys, how
    )
    return broadcast_joined.unionByName(shuffle_joined)


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows of ``changes`` plus the ``stored`` rows whose keys are not in ``changes``."""
    return null_safe_join(stored, changes.select(*keys), keys, "anti").unionByName(
        changes
    )


def _materialize_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its JSON size in bytes, which approximates its size in memory."""
    observation = Observation()
    row_json = F.to_json(
        F.struct(*map(named, df.columns)), {"ignoreNullFields": "false"}
    )
    materialized = materialize(
        df.observe(observation, F.sum(F.octet_length(row_json)).alias("bytes"))
    )
    return materialized, observation.get["bytes"] or 0


def _sample_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys in a sample. Sampling affects only the join strategy, never the result."""
    counts = (
        rows.select(*keys)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_n"))
    )
    return materialize(counts.orderBy(F.desc("_n")).limit(HOT_KEYS).drop("_n"))
