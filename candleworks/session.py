"""Spark session creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session that takes its master and resources from ``spark-submit``."""
    builder = SparkSession.builder.appName("candleworks")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**local_settings, **(settings or {})})


def apply_table_settings(spark: SparkSession) -> None:
    """Apply defaults for heavily partitioned tables without overriding existing session settings.

    They are set once and never restored, so jobs sharing the session cannot interfere with each other.
    """
    defaults = {
        # By default, partition discovery launches one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        # A write task's duration depends on how many files it opens, so even small writes benefit from parallelism.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a runtime setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
